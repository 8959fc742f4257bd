"""The order job: decode order messages, enrich them, append per-currency
payment history, publish one stock update per accepted order and quarantine
rejects, in batch (backfill) or as a Structured Streaming query.

One micro-batch is classified once, cached, and fanned out to every sink
inside ``foreachBatch``. Each sink write overwrites only the batch's own
partition, so replaying a batch after a crash (even one that stopped between
two sink writes) leaves every sink as if the batch ran once. The checkpoint
records consumed input, so a restart neither loses nor repeats messages.

Redelivered messages are dropped by ``streaming.dedup.drop_redeliveries``:
the checkpoint's state holds every message id seen, so a redelivery is
recognised after any delay and no first delivery is treated as late.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersmith import schemas
from ordersmith.operators import decode, enrich, routing, stock
from ordersmith.options import CANONICAL, OrderOptions
from ordersmith.session import settings
from ordersmith.sources import files, sinks
from ordersmith.sources.tables import DEFAULT_FILES_PER_TRIGGER, read_stream
from ordersmith.streaming.dedup import DISK_STATE, drop_redeliveries

SinkHook = Callable[[str, str], None]


@dataclass(frozen=True)
class OrderJobConfig:
    """Where the job reads and writes.

    source: folder (or file) of landed order messages.
    source_format, source_options: how Spark reads the source, if it isn't Parquet.
    output_root: folder holding the payment tables, the stock-update topic,
        the quarantine and the checkpoint.
    database: also register the payment tables in this catalog database.
    checkpoint_location: the stream's checkpoint; by default under output_root.
        Separate streams writing into the same tables need separate checkpoints.
    table_names: other names for the payment tables, by their usual ones.
    stock_format, stock_options: a Spark sink that takes one JSON text per stock update
        in ``value``, such as a message bus. Such a sink gets a replayed batch twice; the
        default, a topic folder of text files, does not.
    """

    source: str
    output_root: str
    options: OrderOptions = CANONICAL
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
    database: str | None = None
    checkpoint_location: str | None = None
    table_names: dict[str, str] = field(default_factory=dict)
    source_format: str = "parquet"
    source_options: dict[str, str] = field(default_factory=dict)
    stock_format: str | None = None
    stock_options: dict[str, str] = field(default_factory=dict)

    @property
    def tables_root(self) -> str:
        return files.join(self.output_root, "tables")

    @property
    def stock_topic(self) -> str:
        return files.join(self.output_root, "stock_updates")

    @property
    def rejects_path(self) -> str:
        return files.join(self.output_root, "rejects")

    @property
    def checkpoint(self) -> str:
        return self.checkpoint_location or files.join(self.output_root, "_checkpoint")


def payment_tables(spark: SparkSession, config: OrderJobConfig) -> sinks.PaymentTables:
    tables = config.options.currency_tables.values()
    return sinks.PaymentTables(spark, config.tables_root, config.database, config.table_names, tables)


def read_config(text: str) -> OrderJobConfig:
    """The job's configuration from a JSON object with the fields of ``OrderJobConfig``;
    its ``options`` are an object with those of ``OrderOptions``. Unknown fields are an error."""
    fields = json.loads(text)
    return OrderJobConfig(**fields | {"options": OrderOptions(**fields.get("options", {}))})


def process_orders(
    spark: SparkSession,
    batch: DataFrame,
    batch_key: str,
    config: OrderJobConfig,
    payload: str = "value",
    reject_columns: tuple[str, ...] = ("message_id", "value"),
    on_sink_written: SinkHook | None = None,
) -> None:
    """Classify one batch of messages and write it to every sink."""
    options = config.options
    classified = decode.classify_orders(batch, options, payload)
    # Only rejects keep their raw bytes; accepted rows drop the payload before
    # the batch is cached, since it is usually the largest column by far.
    raw = {payload, *reject_columns} & {"value", "line", "payload"}
    masked = [
        F.when(F.col("reject_reason").isNotNull(), F.col(c)).alias(c) if c in raw else F.col(c)
        for c in classified.columns
    ]
    classified = classified.select(*masked).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if classified.isEmpty():
            # No-data batches only advance the watermark; there is nothing to write.
            return
        tables = payment_tables(spark, config)
        tables.create_if_missing()
        accepted = decode.accepted(classified)
        if options.require_customer_time:
            # The payments-only variants require the key, then drop it unread.
            accepted = accepted.drop("customer_time")
        routed = enrich.enrich_orders(routing.route_by_currency(accepted, options.currency_tables), options)
        for table in tables.tables:
            tables.write(table, routed.where(F.col("target") == table), batch_key)
            if on_sink_written:
                on_sink_written(table, batch_key)
        if options.stock_updates:
            updates = stock.encode_stock_updates(stock.extract_item_ids(accepted).drop("message_id"))
            if config.stock_format:
                updates.select("value").write.format(config.stock_format).options(**config.stock_options).mode(
                    "append"
                ).save()
            else:
                sinks.write_stock_updates(updates, config.stock_topic, batch_key)
            if on_sink_written:
                on_sink_written("stock_updates", batch_key)
        rejects = decode.rejected(classified).select(*reject_columns, "reject_reason")
        sinks.write_rejects(rejects, config.rejects_path, batch_key)
        if on_sink_written:
            on_sink_written("rejects", batch_key)
    finally:
        classified.unpersist()


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """A stable id of the stream behind ``checkpoint``, kept beside it.

    Batch ids restart at 0 with a new checkpoint; prefixing partitions with
    this id keeps a new stream from overwriting an old one's batches.
    """
    path = checkpoint.rstrip("/") + ".stream_id"
    if not files.exists(spark, path):
        files.write_text(spark, path, uuid.uuid4().hex[:16])
    found = (files.read_text(spark, path) or "").strip()
    if not found:
        # A new id here would make replayed batches add rows instead of replacing them.
        raise RuntimeError(f"{path} is empty; put back the id that starts the stream's batch keys")
    return found


def start_order_job(
    spark: SparkSession,
    config: OrderJobConfig,
    available_now: bool = True,
    on_sink_written: SinkHook | None = None,
    messages: DataFrame | None = None,
) -> StreamingQuery:
    """Start the streaming order job; with ``available_now`` it stops once the
    source is consumed. ``messages`` is a stream to read in place of the config's folder,
    such as a message bus, with columns message_id, publish_time, ordering_key and value."""
    payment_tables(spark, config).create_if_missing()
    sid = stream_id(spark, config.checkpoint)
    messages = messages or read_stream(
        spark,
        config.source,
        schemas.ORDER_MESSAGES,
        config.max_files_per_trigger,
        config.source_format,
        config.source_options,
    )
    messages = drop_redeliveries(messages)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        process_orders(
            spark, batch, f"{sid}-{batch_id:012d}", config, on_sink_written=on_sink_written
        )

    writer = (
        messages.writeStream.queryName(f"order_job_{sid}")
        .option("checkpointLocation", config.checkpoint)
        .foreachBatch(each_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with settings(spark, DISK_STATE):
        return writer.start()


def run_order_job(spark: SparkSession, config: OrderJobConfig, **kwargs) -> None:
    """Run the job until the source is consumed."""
    query = start_order_job(spark, config, available_now=True, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_payment_history(spark: SparkSession, config: OrderJobConfig) -> DataFrame:
    return payment_tables(spark, config).read_all()


def read_stock_updates(spark: SparkSession, config: OrderJobConfig) -> DataFrame:
    return sinks.read_published_stock_updates(spark, config.stock_topic)

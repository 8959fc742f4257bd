"""Consume the stock-update topic as a stream of typed rows.

Each message id counts once (redeliveries are dropped,
see ``streaming.dedup``); well-formed messages become (message_id, publish_time, order_id,
items_list) rows and malformed ones are set aside with their bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType, TimestampType

from ordersmith import schemas
from ordersmith.operators import stock
from ordersmith.sources import files, sinks
from ordersmith.sources.tables import DEFAULT_FILES_PER_TRIGGER, read_stock_message_stream
from ordersmith.streaming.dedup import drop_redeliveries

READBACK = StructType(
    [
        StructField("message_id", LongType()),
        StructField("publish_time", TimestampType()),
        StructField("order_id", LongType()),
        StructField("items_list", ArrayType(LongType())),
    ]
)

MALFORMED = StructType(
    [
        StructField("message_id", LongType()),
        StructField("publish_time", TimestampType()),
        StructField("value", schemas.STOCK_MESSAGES["value"].dataType),
    ]
)


def deduplicated_stock_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    return drop_redeliveries(read_stock_message_stream(spark, source, max_files_per_trigger))


def run_stock_readback(spark: SparkSession, source: str, output_root: str) -> tuple[str, str]:
    """Stream the topic into a typed table and a quarantine; returns both paths."""
    typed_path = files.join(output_root, "stock_updates")
    bad_path = files.join(output_root, "malformed")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = stock.decode_stock_messages(batch).persist()
        try:
            if decoded.isEmpty():
                return
            key = f"{batch_id:012d}"
            sinks.write_batch(decoded.where("well_formed").select(*READBACK.fieldNames()), typed_path, key)
            sinks.write_batch(decoded.where(~F.col("well_formed")).select(*MALFORMED.fieldNames()), bad_path, key)
        finally:
            decoded.unpersist()

    query = (
        deduplicated_stock_stream(spark, source)
        .writeStream.option("checkpointLocation", files.join(output_root, "_checkpoint"))
        .foreachBatch(each_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return typed_path, bad_path


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_folder(spark, path, READBACK)


def item_occurrences(decoded: DataFrame) -> DataFrame:
    """One row per (well-formed message, item id): the id and how often it occurs."""
    ids = F.filter("items_list", lambda x: x.isNotNull())
    per_item = F.transform(
        F.array_distinct(ids), lambda x: F.struct(x.alias("item_id"), F.size(F.filter(ids, lambda y: y == x)).alias("n"))
    )
    return decoded.where("well_formed").select(F.inline(per_item))


def run_item_running_counts(spark: SparkSession, source: str, output_root: str) -> str:
    """Keep running slots and message counts per item over the whole topic.

    State is one row per item, so it is bounded by the item master's size. The
    query runs in update mode: every micro-batch writes the new totals of the
    items it touched into its own partition of a change log; the newest row
    per item is the current count.
    """
    changes = files.join(output_root, "item_counts")
    counts = item_occurrences(stock.decode_stock_messages(deduplicated_stock_stream(spark, source))).groupBy(
        "item_id"
    ).agg(F.sum("n").cast("bigint").alias("slots"), F.count(F.lit(1)).cast("bigint").alias("messages"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.withColumn("batch_id", F.lit(batch_id)), changes, f"{batch_id:012d}")

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", files.join(output_root, "_checkpoint"))
        .foreachBatch(each_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return changes


def current_item_counts(spark: SparkSession, changes: str) -> DataFrame:
    """The newest count of every item in the change log."""
    if not files.exists(spark, changes):
        return spark.createDataFrame([], "item_id bigint, slots bigint, messages bigint")
    log = spark.read.parquet(changes)
    newest = log.groupBy("item_id").agg(F.max_by(F.struct("slots", "messages"), "batch_id").alias("c"))
    return newest.select("item_id", "c.slots", "c.messages")

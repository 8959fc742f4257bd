"""Event-time streaming aggregations over the order stream.

Each query keeps one watermark: state for a message id, a window or a session
is dropped once the watermark passes it, so state stays bounded however long
the stream runs. Aggregations run in append mode: a window reaches the sink
once, when the watermark has passed its end and no more rows can change it.

A bounded run (``availableNow``) ends with the newest windows still open. The
result of such a run is therefore the finished windows from the sink plus the
open ones read from the checkpoint's state store (Spark's ``statestore`` data
source); read in one pass, that equals the batch aggregation.

Redeliveries are dropped with ``dropDuplicatesWithinWatermark`` on message_id
under the same watermark: copies are identical, so they share the event time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from ordersmith.functions import event_time as et
from ordersmith.operators import decode, enrich
from ordersmith.options import CANONICAL
from ordersmith.session import settings
from ordersmith.sources import files
from ordersmith.sources.tables import read_order_message_stream

# State-store operators that save window and session aggregation state.
WINDOW_OPERATOR = "stateStoreSave"
SESSION_OPERATOR = "sessionWindowStateStoreSaveExec"

HOUR = "1 hour"
ORDER_TIME_DELAY = "4 days"
PUBLISH_TIME_DELAY = "1 day"


def spread_by_message(messages: DataFrame) -> DataFrame:
    """Hash-partition messages on message_id before they are parsed.

    Parsing then runs in parallel however few input splits a micro-batch has,
    and the partitioning is exactly the one the message-id deduplication
    state needs, so that operator adds no shuffle of its own.
    """
    return messages.repartition(F.col("message_id"))


def accepted_with_event_time(messages: DataFrame, delay: str = ORDER_TIME_DELAY) -> DataFrame:
    """Accepted orders that have an event time, watermarked on it, each message once."""
    orders = decode.accepted(decode.classify_orders(spread_by_message(messages), CANONICAL))
    timed = orders.withColumn("event_time", et.event_time(F.col("customer_time"))).where(
        F.col("event_time").isNotNull()
    )
    return timed.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["message_id"])


def run_to_end(aggregated: DataFrame, output_root: str) -> tuple[StreamingQuery, str, str]:
    """Run an append-mode aggregation over the available input; returns the
    query, the sink folder and the checkpoint folder."""
    sink = files.join(output_root, "windows")
    checkpoint = files.join(output_root, "_checkpoint")
    query = (
        aggregated.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query, sink, checkpoint


def open_windows(spark: SparkSession, checkpoint: str, columns: Sequence[str]) -> DataFrame:
    """Groups still held in the aggregation's state, with their values so far.

    The buffers of count, sum, min and max hold the running result. Window
    aggregations keep the grouping key and those buffers; session windows keep
    the whole output row. Either way the state flattens to the output columns.
    """
    meta = spark.read.format("state-metadata").load(checkpoint).collect()
    ops = {r.operatorName: r.operatorId for r in meta}
    if SESSION_OPERATOR in ops:
        state = spark.read.format("statestore").option("operatorId", ops[SESSION_OPERATOR]).load(checkpoint)
        parts = ["value"]
    elif WINDOW_OPERATOR in ops:
        state = spark.read.format("statestore").option("operatorId", ops[WINDOW_OPERATOR]).load(checkpoint)
        parts = ["key", "value"]
    else:
        raise RuntimeError(f"no aggregation state among operators {sorted(ops)}")
    # Buffers of several aggregates can share a field name (count, count), so
    # fields are taken by position.
    fields = []
    for part in parts:
        for i, f in enumerate(state.schema[part].dataType.fields):
            fields.append(F.col(part).cast(_positional(state.schema[part].dataType))[f"_{i}"])
    return state.select(*[c.alias(n) for c, n in zip(fields, columns)])


def _positional(struct: StructType) -> StructType:
    return StructType([StructField(f"_{i}", f.dataType, f.nullable) for i, f in enumerate(struct.fields)])


def finished_and_open(spark: SparkSession, aggregated: DataFrame, output_root: str) -> DataFrame:
    _, sink, checkpoint = run_to_end(aggregated, output_root)
    done = spark.read.schema(aggregated.schema).parquet(sink).select(*aggregated.columns)
    return done.unionByName(open_windows(spark, checkpoint, aggregated.columns))


def _start(window: Column) -> Column:
    return window.getField("start").alias("window_start")


def hourly_order_counts(spark: SparkSession, source: str, output_root: str) -> DataFrame:
    """Accepted orders and routed orders per UTC hour of order time."""
    orders = accepted_with_event_time(read_order_message_stream(spark, source))
    agg = orders.groupBy(F.window("event_time", HOUR).alias("window")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(decode.is_routed(F.col("order_currency")), F.lit(1))).alias("routed"),
    )
    rows = finished_and_open(spark, agg, output_root)
    return rows.select(_start(F.col("window")), "orders", "routed")


def windowed_currency_totals(spark: SparkSession, source: str, output_root: str) -> DataFrame:
    """Orders and rounded revenue per UTC hour of order time and payment currency."""
    orders = accepted_with_event_time(read_order_message_stream(spark, source))
    routed = enrich.order_total(orders.where(decode.is_routed(F.col("order_currency"))), CANONICAL)
    agg = routed.groupBy(F.window("event_time", HOUR).alias("window"), F.col("order_currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("cost_total").alias("revenue")
    )
    rows = finished_and_open(spark, agg, output_root)
    return rows.select(_start(F.col("window")), "currency", "orders", "revenue")


def windowed_reject_rate(spark: SparkSession, source: str, output_root: str) -> DataFrame:
    """Messages, rejected messages and their share per UTC hour of publish time."""
    messages = (
        read_order_message_stream(spark, source)
        .withWatermark("publish_time", PUBLISH_TIME_DELAY)
        .dropDuplicatesWithinWatermark(["message_id"])
    )
    classified = decode.classify_orders(messages, CANONICAL)
    agg = classified.groupBy(F.window("publish_time", HOUR).alias("window")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reject_reason").isNotNull(), F.lit(1))).alias("rejected"),
    )
    rows = finished_and_open(spark, agg, output_root)
    return rows.select(
        _start(F.col("window")), "messages", "rejected", F.try_divide("rejected", "messages").alias("share")
    )


def streaming_order_dedup(spark: SparkSession, source: str, output_root: str) -> DataFrame:
    """Pass each accepted order id once; re-publications within a day of
    publish time are dropped. Orders without an id are not part of this output."""
    orders = decode.accepted(
        decode.classify_orders(spread_by_message(read_order_message_stream(spark, source)), CANONICAL)
    )
    first = (
        orders.where(F.col("order_id").isNotNull())
        .withWatermark("publish_time", PUBLISH_TIME_DELAY)
        .dropDuplicatesWithinWatermark(["order_id"])
        .select("order_id", "message_id", "publish_time")
    )
    _, sink, _ = run_to_end(first, output_root)
    return spark.read.schema(first.schema).parquet(sink)


MERGE_LOCALLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def customer_order_sessions(spark: SparkSession, source: str, output_root: str, gap: str = "30 minutes") -> DataFrame:
    """Per account, sessions of messages separated by at least ``gap`` of silence.

    Sessions are merged within each input partition before the shuffle, so one
    very busy account reaches the state store as a few partial sessions per
    task instead of every one of its messages.
    """
    messages = (
        read_order_message_stream(spark, source)
        .withWatermark("publish_time", PUBLISH_TIME_DELAY)
        .dropDuplicatesWithinWatermark(["message_id"])
        .where(F.col("ordering_key").isNotNull())
    )
    agg = messages.groupBy("ordering_key", F.session_window("publish_time", f"{gap} -1 microseconds").alias("session")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    with settings(spark, {MERGE_LOCALLY: "true"}):
        rows = finished_and_open(spark, agg, output_root)
    # a silence of exactly the gap ends a session, so the window is a microsecond shorter
    return rows.select(
        "ordering_key",
        F.col("session.start").alias("session_start"),
        (F.col("session.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"),
        "messages",
    )

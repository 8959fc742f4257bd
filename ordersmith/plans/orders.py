"""Batch views of the order job over a tables directory.

Each function takes a SparkSession and the directory holding the landed tables
and returns a DataFrame. All of them start from the same plan: read the order
messages, parse and classify the payload, and keep each message id once. Copies of a
message are identical, so they are dropped last, when only the columns that a query
needs are left to shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordersmith.operators import decode, enrich, routing, stock
from ordersmith.options import CANONICAL, OrderOptions
from ordersmith.schemas import PAYMENT_COLUMNS
from ordersmith.sources import sinks
from ordersmith.sources.tables import read_order_messages
from ordersmith.session import run_dir


def delivered_messages(spark: SparkSession, tables_dir: str, options: OrderOptions = CANONICAL) -> DataFrame:
    """Every delivery, redelivered copies included, with reject reason and decoded fields."""
    return decode.classify_orders(read_order_messages(spark, tables_dir), options)


def each_once(deliveries: DataFrame, *columns: str | Column) -> DataFrame:
    """message_id and these columns of every message (by default all but its payload)."""
    kept = deliveries.select("message_id", *columns) if columns else deliveries.drop("value")
    return decode.dedup_messages(kept)


def classified_messages(
    spark: SparkSession, tables_dir: str, options: OrderOptions = CANONICAL, columns: Sequence[str | Column] = ()
) -> DataFrame:
    """Distinct order messages with their reject reason and decoded fields."""
    return each_once(delivered_messages(spark, tables_dir, options), *columns)


def accepted_orders(
    spark: SparkSession, tables_dir: str, options: OrderOptions = CANONICAL, columns: Sequence[str | Column] = ()
) -> DataFrame:
    return each_once(decode.accepted(delivered_messages(spark, tables_dir, options)), *columns)


def routed_orders(spark: SparkSession, tables_dir: str, *columns: str | Column) -> DataFrame:
    """Orders that reach a payment table: message_id, currency, rounded cost_total and these columns."""
    orders = decode.accepted(delivered_messages(spark, tables_dir))
    orders = enrich.order_total(orders.where(decode.is_routed(F.col("order_currency"))), CANONICAL)
    return each_once(orders, F.col("order_currency").alias("currency"), "cost_total", *columns)


def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order rows, one per accepted message."""
    return accepted_orders(spark, tables_dir).select(
        "message_id", "publish_time", *decode.DECODED_COLUMNS
    )


def order_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: rejected messages with their bytes and first reason,
    written to their own folder and read back from it."""
    rejects = each_once(decode.rejected(delivered_messages(spark, tables_dir)), "value", "reject_reason")
    path = run_dir(spark, "order_rejects")
    sinks.write_rejects(rejects, path)
    return sinks.read_rejects(spark, path)


def split_customer_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.split_customer_name(accepted_orders(spark, tables_dir)).select(
        "message_id", "customer_name", "customer_firstname", "customer_lastname"
    )


def parse_order_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.parse_order_address(accepted_orders(spark, tables_dir)).select(
        "message_id",
        "order_address",
        "order_building_no",
        "order_street_name",
        "order_city",
        "order_state_code",
        "order_zip_code",
    )


def _total(spark: SparkSession, tables_dir: str, options: OrderOptions) -> DataFrame:
    return enrich.order_total(accepted_orders(spark, tables_dir), options).select(
        "message_id", "order_id", "cost_total"
    )


def order_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded left-to-right item-price sum per accepted message."""
    return _total(spark, tables_dir, OrderOptions(round_total=False))


def order_total_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item-price sum rounded to cents; the payment-history default."""
    return _total(spark, tables_dir, CANONICAL)


def order_total_with_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items plus shipping plus tax, rounded to cents."""
    return _total(spark, tables_dir, OrderOptions(include_charges=True))


def extract_item_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.extract_item_ids(accepted_orders(spark, tables_dir, columns=("order_id", "items_list")))


def encode_stock_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.encode_stock_updates(extract_item_ids(spark, tables_dir))


def payment_history(
    spark: SparkSession, tables_dir: str, currency: str, options: OrderOptions = CANONICAL
) -> DataFrame:
    """One six-column row per accepted message in exactly this currency."""
    orders = decode.accepted(delivered_messages(spark, tables_dir, options))
    enriched = enrich.enrich_orders(routing.filter_currency(orders, currency), options)
    return enrich.project_payment_history(each_once(enriched, *PAYMENT_COLUMNS))


def usd_payment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_history(spark, tables_dir, "USD")


def eur_payment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_history(spark, tables_dir, "EUR")


def gbp_payment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_history(spark, tables_dir, "GBP")


def payment_history_rows(
    spark: SparkSession, tables_dir: str, options: OrderOptions = CANONICAL
) -> DataFrame:
    """All routed payment rows with their target table, in one pass."""
    orders = routing.route_by_currency(decode.accepted(delivered_messages(spark, tables_dir, options)))
    routed = enrich.enrich_orders(orders.where(F.col("target").isNotNull()), options)
    return each_once(routed, "target", *PAYMENT_COLUMNS).drop("message_id")


def unrouted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted orders whose currency is not exactly USD, EUR or GBP."""
    return routing.unrouted(accepted_orders(spark, tables_dir, columns=("order_id", "order_currency")))


# What order_message_dedup returns, as SQL over the order_messages table.
ORDER_MESSAGE_DEDUP_SQL = """
SELECT DISTINCT message_id, publish_time, ordering_key, value
FROM order_messages
"""


def order_message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message id, written as a table and read back."""
    messages = decode.dedup_messages(read_order_messages(spark, tables_dir))
    path = run_dir(spark, "order_messages_dedup")
    messages.write.parquet(path)
    return spark.read.parquet(path)


def routing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per outcome (usd, eur, gbp, unrouted, rejected), always all five."""
    outcome = (
        F.when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
        .when(F.col("order_currency") == "USD", F.lit("usd"))
        .when(F.col("order_currency") == "EUR", F.lit("eur"))
        .when(F.col("order_currency") == "GBP", F.lit("gbp"))
        .otherwise(F.lit("unrouted"))
    )
    counts = (
        classified_messages(spark, tables_dir, columns=("reject_reason", "order_currency"))
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("reject_reason").isNull(), F.lit(1))).alias("stock_updates"),
        )
    )
    outcomes = spark.createDataFrame(
        [(o,) for o in ("usd", "eur", "gbp", "unrouted", "rejected")], "outcome string"
    )
    return outcomes.join(F.broadcast(counts), "outcome", "left").select(
        "outcome",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("stock_updates", F.lit(0)).cast("bigint").alias("stock_updates"),
    )


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per reason and their share of all distinct messages."""
    classified = classified_messages(spark, tables_dir, columns=("reject_reason",))
    # One row per reason plus one for accepted messages: at most nine rows,
    # so the grand total is a window over that small result.
    counts = classified.groupBy("reject_reason").agg(F.count(F.lit(1)).alias("messages"))
    all_messages = F.sum("messages").over(Window.partitionBy())
    return (
        counts.select("*", all_messages.alias("all_messages"))
        .where(F.col("reject_reason").isNotNull())
        .select(
            "reject_reason",
            F.col("messages").cast("bigint").alias("messages"),
            (F.col("messages") / F.col("all_messages")).alias("share"),
        )
    )


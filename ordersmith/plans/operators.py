"""Each building block of the order job run on its own over the whole order
table: the stream source, the sinks, the projections and filters, the three
address shapes and the currency fan-out. Useful to inspect one step's output
and plan in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import address as addr
from ordersmith.operators import decode, enrich, routing, stock
from ordersmith.options import CANONICAL, CURRENCY_TABLES, PAYMENTS_ONLY
from ordersmith.plans.orders import accepted_orders, payment_history_rows
from ordersmith.schemas import ADDRESS_FIELDS, ORDER_MESSAGES, PAYMENT_COLUMNS
from ordersmith.session import run_dir
from ordersmith.sources import files, sinks
from ordersmith.sources.tables import DEFAULT_FILES_PER_TRIGGER, read_order_message_stream, table_path


def read_order_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed order messages read as a stream into a file sink and read back."""
    out = run_dir(spark, "order_stream")
    query = (
        read_order_message_stream(spark, table_path(tables_dir, "order_messages"))
        .writeStream.format("parquet")
        .option("checkpointLocation", files.join(out, "_checkpoint"))
        .trigger(availableNow=True)
        .start(files.join(out, "messages"))
    )
    query.awaitTermination()
    return spark.read.schema(ORDER_MESSAGES).parquet(files.join(out, "messages"))


def write_payment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the three payment tables if missing, append the routed rows, read them back."""
    tables = sinks.PaymentTables(spark, run_dir(spark, "payment_tables"))
    tables.create_if_missing()
    rows = payment_history_rows(spark, tables_dir).persist()
    try:
        for table in CURRENCY_TABLES.values():
            tables.write(table, rows.where(F.col("target") == table), "batch")
    finally:
        rows.unpersist()
    return tables.read_all()


def publish_stock_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one JSON message per accepted order to a topic folder; the messages as published."""
    topic = run_dir(spark, "stock_topic")
    encoded = stock.encode_stock_updates(stock.extract_item_ids(accepted_orders(spark, tables_dir)).drop("message_id"))
    sinks.write_stock_updates(encoded, topic, "batch")
    return spark.read.text(topic).select("value")


def read_stock_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stock updates, then consume the topic folder as a typed stream."""
    topic = run_dir(spark, "stock_topic")
    encoded = stock.encode_stock_updates(stock.extract_item_ids(accepted_orders(spark, tables_dir)).drop("message_id"))
    sinks.write_stock_updates(encoded, topic, "batch")
    out = run_dir(spark, "stock_topic_read")
    typed = (
        spark.readStream.schema("value string")
        .option("maxFilesPerTrigger", DEFAULT_FILES_PER_TRIGGER)
        .text(topic)
        .select(F.from_json("value", "order_id bigint, items_list array<bigint>").alias("m"))
        .select("m.*")
    )
    query = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", files.join(out, "_checkpoint"))
        .trigger(availableNow=True)
        .start(files.join(out, "rows"))
    )
    query.awaitTermination()
    return spark.read.schema("order_id bigint, items_list array<bigint>").parquet(files.join(out, "rows"))


def drop_customer_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded orders of the payments-only rules (customer_time required), without customer_time."""
    orders = accepted_orders(spark, tables_dir, PAYMENTS_ONLY)
    return orders.select("message_id", "publish_time", *[c for c in decode.DECODED_COLUMNS if c != "customer_time"])


def project_payment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted order, routed or not, as the six payment-history columns."""
    return enrich.project_payment_history(enrich.enrich_orders(accepted_orders(spark, tables_dir), CANONICAL))


def select_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """order_id and order_items of every accepted order."""
    return accepted_orders(spark, tables_dir).select("message_id", "order_id", "order_items")


def _decoded_in(spark: SparkSession, tables_dir: str, code: str) -> DataFrame:
    orders = routing.filter_currency(accepted_orders(spark, tables_dir), code)
    return orders.select("message_id", "publish_time", *decode.DECODED_COLUMNS)


def filter_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded accepted orders whose currency is exactly USD."""
    return _decoded_in(spark, tables_dir, "USD")


def filter_eur(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded accepted orders whose currency is exactly EUR."""
    return _decoded_in(spark, tables_dir, "EUR")


def filter_gbp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded accepted orders whose currency is exactly GBP."""
    return _decoded_in(spark, tables_dir, "GBP")


def _addresses_where(spark: SparkSession, tables_dir: str, shape) -> DataFrame:
    orders = accepted_orders(spark, tables_dir).where(shape(F.col("order_address")))
    return enrich.parse_order_address(orders).select("message_id", "order_address", *ADDRESS_FIELDS)


def parse_address_street(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted three-part addresses with their five fields."""
    return _addresses_where(spark, tables_dir, addr.is_three_part)


def parse_address_two_part(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted two-part addresses with their five fields."""
    return _addresses_where(spark, tables_dir, addr.is_two_part)


def parse_address_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted address as the one-element record array of the payment table."""
    orders = enrich.parse_order_address(accepted_orders(spark, tables_dir), nested=True)
    return orders.select("message_id", "order_address")


def route_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted orders fanned out to their payment table; unrouted orders have none."""
    routed = routing.route_by_currency(accepted_orders(spark, tables_dir))
    return enrich.enrich_orders(routed, CANONICAL).select("message_id", "target", *PAYMENT_COLUMNS)

"""What orders were, version by version: their history, the demand each version changed,
their lines, and how soon their stock update followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions.event_time import utc_hour
from ordersmith.operators import stock
from ordersmith.operators.sequence import in_sequence, next_events
from ordersmith.plans.orders import accepted_orders, each_once
from ordersmith.session import run_dir
from ordersmith.sources import files, sinks
from ordersmith.sources.tables import read_item_catalog, read_stock_messages

TIME_ORDER = ["publish_time", "message_id"]


def order_versions(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Accepted messages with an order id: message_id, publish_time, order_id and these columns."""
    orders = accepted_orders(spark, tables_dir, columns=("publish_time", "order_id", *columns))
    return sinks.stored(orders.where("order_id is not null"), "order_versions")


def order_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each version of an order was current, and what it changed."""
    contents = {"address_changed": "order_address", "currency_changed": "order_currency", "items_changed": "order_items"}
    versions = order_versions(spark, tables_dir, *contents.values())
    history = in_sequence(versions, "order_id", TIME_ORDER, ["publish_time", *contents.values()])
    changed = [
        F.when(F.col("previous").isNotNull(), ~F.col(c).eqNullSafe(F.col("previous")[c])).alias(name)
        for name, c in contents.items()
    ]
    return sinks.stored(
        history.select(
            "order_id",
            F.col("position").alias("version"),
            "message_id",
            F.col("publish_time").alias("valid_from"),
            F.col("next.publish_time").alias("valid_to"),
            *changed,
        ),
        "order_version_history",
    )


def demand_changes(versions: DataFrame) -> DataFrame:
    """How each version's item counts differ from those of the version before.

    versions has message_id, publish_time, order_id and items_list. Every version counts
    its items for itself and against the next one, so that one sum gives the difference
    without putting two lists side by side.
    """
    message = ["message_id", "publish_time"]
    followed = in_sequence(versions, "order_id", TIME_ORDER, message)
    own = F.struct(*message, F.lit(1).cast("bigint").alias("sign"))
    after = F.struct(*[F.col("next")[c].alias(c) for c in message], F.lit(-1).cast("bigint").alias("sign"))
    counted = followed.select("order_id", "items_list", F.explode(F.array(own, after)).alias("m")).where("m.message_id is not null")
    items = counted.select("m.message_id", F.explode("items_list").alias("item_id"), "order_id", "m.publish_time", "m.sign")
    changes = items.where("item_id is not null").groupBy("message_id", "item_id", "order_id", "publish_time")
    return changes.agg(F.sum("sign").alias("change")).where("change != 0")


def stock_adjustment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand changes of all order versions, published as one stock message each."""
    changes = sinks.stored(demand_changes(order_versions(spark, tables_dir, "items_list")), "stock_adjustments")
    topic = files.join(run_dir(spark, "stock_adjustment_topic"), "stock_adjustments")
    sinks.write_stock_updates(changes.select(F.to_json(F.struct("order_id", "message_id", "item_id", "change")).alias("value")), topic, "batch")
    return changes


def order_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every accepted order, with category and list price from the catalog.

    The catalog is small, so Spark sends it to every task; if it outgrows that limit, lines of
    a popular item are split over several tasks by adaptive execution.
    """
    orders = accepted_orders(spark, tables_dir, columns=("publish_time", "order_id", "order_currency", "order_items"))
    lines = orders.select("*", F.posexplode("order_items").alias("at", "item")).select(
        "message_id",
        (F.col("at") + 1).alias("line_number"),
        "publish_time",
        "order_id",
        "order_currency",
        F.col("item.id").alias("item_id"),
        F.col("item.price").alias("price"),
    )
    catalog = read_item_catalog(spark, tables_dir).select("item_id", "category", "list_price")
    joined = lines.join(catalog, "item_id", "left")
    return sinks.stored(joined.select(*lines.columns, "category", "list_price"), "order_lines")


def stock_update_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of publication: orders, those with a stock update at or after it, and the time it took."""
    versions = order_versions(spark, tables_dir)
    topic = stock.decode_stock_messages(read_stock_messages(spark, tables_dir)).where("well_formed")
    updates = sinks.stored(each_once(topic, "order_id", "publish_time"), "stock_update_times")
    followed = next_events(versions, updates, "order_id", "publish_time")
    lag = (F.unix_micros("next_time") - F.unix_micros("publish_time")) / 1_000_000
    return followed.groupBy(utc_hour(F.col("publish_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("next_time").alias("updated"),
        F.avg(lag).alias("avg_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )

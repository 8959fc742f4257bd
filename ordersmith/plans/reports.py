"""Reports over the order stream: reconciliation, revenue, customers, items,
data quality and late data. Each function takes a SparkSession and a tables
directory and returns a DataFrame.

Money is summed per currency without conversion. Totals are the rounded
payment-history totals unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.functions import address as addr
from ordersmith.functions import event_time as et
from ordersmith.functions import names
from ordersmith.functions import payload as pl
from ordersmith.operators import decode, items, stock, versions
from ordersmith.operators.archive import is_blank, line_payload, starts_with_bom
from ordersmith.operators.graph import ensure_checkpoint_dir
from ordersmith.options import CANONICAL, CURRENCY_TABLES
from ordersmith.plans.orders import (
    accepted_orders,
    classified_messages,
    delivered_messages,
    each_once,
    routed_orders,
)
from ordersmith.schemas import ORDER_KEYS
from ordersmith.sources.tables import read_item_catalog, read_order_archive, read_stock_messages

CURRENCIES = tuple(CURRENCY_TABLES)


def _fixed(spark: SparkSession, name: str, values: tuple[str, ...]) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def _top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first k rows by ``order`` with their rank: a distributed top-k (each
    partition keeps k rows), then ranks over those k rows only."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def latest_order_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order_id: newest accepted message, its currency, and how many it had."""
    orders = accepted_orders(spark, tables_dir, columns=("order_id", "publish_time", "order_currency"))
    newest = F.max(F.struct("publish_time", "message_id", "order_currency"))
    per_order = orders.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        newest.alias("newest"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_order.select("order_id", "newest.message_id", "newest.publish_time", "versions", "newest.order_currency")


def currency_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and revenue per payment table, all three always present."""
    sums = routed_orders(spark, tables_dir).groupBy("currency").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("cost_total").alias("revenue")
    )
    return _fixed(spark, "currency", CURRENCIES).join(sums, "currency", "left").select(
        "currency",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        (F.col("revenue") / F.col("orders")).alias("average"),
    )


def daily_currency_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per UTC day of order time and currency."""
    routed = routed_orders(spark, tables_dir, "customer_time")
    day = et.utc_date(et.event_time(F.col("customer_time")))
    return routed.groupBy(day.alias("day"), "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("cost_total").alias("revenue")
    )


def customer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publishing account: routed orders, spend per currency, first and last publish."""
    routed = routed_orders(spark, tables_dir, "ordering_key", "publish_time").where("ordering_key is not null")

    def spend(code: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("currency") == code, F.col("cost_total"))), F.lit(0.0)
        ).alias(f"{code.lower()}_spend")

    return routed.groupBy("ordering_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        *[spend(c) for c in CURRENCIES],
        F.min("publish_time").alias("first_publish"),
        F.max("publish_time").alias("last_publish"),
    )


def top_customers_by_spend(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k accounts with the highest spend per currency; ties to the smaller key."""
    spend = (
        routed_orders(spark, tables_dir, "ordering_key")
        .where(F.col("ordering_key").isNotNull())
        .groupBy("currency", "ordering_key")
        .agg(F.sum("cost_total").alias("spend"))
    )
    # Spark keeps k rows per currency in every task before it ranks them.
    best_first = Window.partitionBy("currency").orderBy(F.col("spend").desc(), "ordering_key")
    ranked = spend.withColumn("rank", F.row_number().over(best_first).cast("int")).where(F.col("rank") <= k)
    return ranked.select("currency", "rank", "ordering_key", "spend")


def unrouted_currency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency codes that reach no table, and whether they would after trimming and upper-casing."""
    unrouted = accepted_orders(spark, tables_dir, columns=("order_currency",)).where(~decode.is_routed(F.col("order_currency")))
    cleaned = F.upper(F.regexp_replace("order_currency", r"(?U)^\s+|\s+$", ""))
    return unrouted.groupBy("order_currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.first(cleaned.isin(*CURRENCIES)).alias("near_match"),
    )


def duplicate_order_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders published more than once with differing content.

    Content is the payload as a canonical JSON value: VARIANT sorts object keys, so key
    order, spacing and escapes vanish; numbers are compared by value (1, 1.0 and 1e0 agree).
    """
    accepted = decode.accepted(delivered_messages(spark, tables_dir)).where(F.col("order_id").isNotNull())
    parsed = pl.with_parsed(accepted, pl.payload_text(F.col("value")), "_json")
    content = F.sha2(pl.canonical_json(F.variant_get("_json", "$[0]", "variant")), 256)
    per_order = each_once(parsed, "order_id", content.alias("content")).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.countDistinct("content").cast("bigint").alias("contents"),
    )
    return per_order.where(F.col("contents") >= 2)


def item_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots and orders per item from the stock updates, named from the catalog."""
    counts = items.item_counts(accepted_orders(spark, tables_dir, columns=("items_list",)))
    catalog = read_item_catalog(spark, tables_dir).select("item_id", "item_name", "discontinued")
    return counts.join(catalog, "item_id", "left").select("item_id", "slots", "orders", "item_name", "discontinued")


def top_items(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k items with the most slots; ties to the smaller id."""
    counts = items.item_counts(accepted_orders(spark, tables_dir, columns=("items_list",)))
    return _top_k(counts, k, [F.col("slots").desc(), F.col("item_id").asc()]).select("rank", "item_id", "slots")


def item_pair_cooccurrence(spark: SparkSession, tables_dir: str, min_orders: int = 5) -> DataFrame:
    """Item pairs bought together in at least ``min_orders`` orders."""
    ensure_checkpoint_dir(spark)
    baskets = accepted_orders(spark, tables_dir, columns=("items_list",)).checkpoint()
    return items.pair_counts(baskets, min_orders)


def address_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per address shape, all six shapes always present."""
    reason = F.col("reject_reason")
    shape = (
        F.when(reason.isin("bad_address", "missing_address"), reason)
        .when(reason.isNotNull(), F.lit("other_reject"))
        .otherwise(addr.address_shape(F.col("order_address")))
    )
    counts = classified_messages(spark, tables_dir, columns=(shape.alias("shape"),)).groupBy("shape").agg(
        F.count(F.lit(1)).alias("messages")
    )
    shapes = ("three_part", "two_part", "unparsed", "bad_address", "missing_address", "other_reject")
    return _fixed(spark, "shape", shapes).join(counts, "shape", "left").select(
        "shape", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")
    )


def state_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed orders and revenue per extracted state code and currency (three-part addresses)."""
    routed = routed_orders(spark, tables_dir, "order_address").where(addr.is_three_part(F.col("order_address")))
    state = addr.address_fields(F.col("order_address"))[3]
    return routed.groupBy(state.alias("order_state_code"), "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"), F.sum("cost_total").alias("revenue")
    )


def price_deviation_from_catalog(spark: SparkSession, tables_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Per catalog item: order slots, slots off the list price, largest deviation."""
    slots = (
        accepted_orders(spark, tables_dir, columns=("order_items",))
        .select(F.explode("order_items").alias("it"))
        .select(F.col("it.id").alias("item_id"), F.col("it.price").alias("price"))
        .where(F.col("item_id").isNotNull() & F.col("price").isNotNull())
        # A popular item has few prices: it meets the catalog as a few rows.
        .groupBy("item_id", "price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    catalog = read_item_catalog(spark, tables_dir).where(F.col("list_price").isNotNull())
    diff = F.abs(F.col("price") - F.col("list_price"))
    return (
        slots.join(catalog.select("item_id", "list_price"), "item_id")
        .groupBy("item_id")
        .agg(
            F.first("list_price").alias("list_price"),
            F.sum("n").cast("bigint").alias("slots"),
            F.sum(F.when(diff > tolerance, F.col("n")).otherwise(0)).cast("bigint").alias("off_list"),
            F.max(diff).alias("max_abs_diff"),
        )
    )


def unknown_item_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item ids in orders that the catalog does not know."""
    orders = accepted_orders(spark, tables_dir, columns=("items_list", "publish_time"))
    per_message = items.item_slots(orders, "publish_time").groupBy("message_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("publish_time").alias("t")
    )
    per_item = per_message.groupBy("item_id").agg(
        F.sum("n").cast("bigint").alias("slots"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.min("t").alias("first_seen"),
    )
    return per_item.join(read_item_catalog(spark, tables_dir).select("item_id"), "item_id", "left_anti")


def stock_update_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each order's newest published item list with its newest version."""
    orders = accepted_orders(spark, tables_dir, columns=("order_id", "publish_time", "items_list"))
    newest = versions.newest_by(
        orders.where(F.col("order_id").isNotNull()), "order_id", F.struct("publish_time", "message_id")
    )
    expected = newest.select("order_id", F.col("items_list").alias("expected"))
    topic = stock.decode_stock_messages(decode.dedup_messages(read_stock_messages(spark, tables_dir)))
    well_formed = topic.where("well_formed").select("order_id", "publish_time", "message_id", "items_list")
    observed = versions.newest_by(well_formed, "order_id", F.struct("publish_time", "message_id")).select(
        "order_id", F.col("items_list").alias("observed")
    )
    both = expected.join(observed, "order_id", "full_outer")
    status = (
        F.when(F.col("observed").isNull(), F.lit("missing_in_topic"))
        .when(F.col("expected").isNull(), F.lit("unknown_order"))
        .when(F.to_json("expected") == F.to_json("observed"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select("order_id", status.alias("status"))


def _with_event_time(orders: DataFrame) -> DataFrame:
    return orders.withColumn("event_time", et.event_time(F.col("customer_time")))


def late_order_report(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Accepted orders published more than max_lag after their order time."""
    orders = _with_event_time(
        accepted_orders(spark, tables_dir, columns=("order_id", "publish_time", "customer_time"))
    ).where(F.col("event_time").isNotNull())
    lag = (F.unix_micros("publish_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return orders.select("message_id", "order_id", "event_time", "publish_time", lag.alias("lag_seconds")).where(
        F.col("lag_seconds") > max_lag_seconds
    )


def customer_time_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages per customer_time format, all six formats always present."""
    t = F.col("customer_time_json_type")
    text = F.col("customer_time")
    fmt = (
        F.when(t.isNull(), F.lit("absent"))
        .when(t == "VOID", F.lit("null"))
        .when(pl.is_number_type(t), F.lit("number"))
        .when((t == "STRING") & et.is_plain_time(text), F.lit("plain"))
        .when((t == "STRING") & et.is_iso_time(text) & et.event_time(text).isNotNull(), F.lit("iso"))
        .otherwise(F.lit("other"))
    )
    counts = accepted_orders(spark, tables_dir, columns=(fmt.alias("format"),)).groupBy("format").agg(F.count(F.lit(1)).alias("messages"))
    formats = ("plain", "iso", "number", "absent", "null", "other")
    return _fixed(spark, "format", formats).join(counts, "format", "left").select(
        "format", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload keys outside the declared schema, per key."""
    objects = delivered_messages(spark, tables_dir).where(
        F.coalesce(F.col("reject_reason") != "bad_payload", F.lit(True))
    )
    keys = objects.select(
        "message_id", "publish_time", F.explode(F.json_object_keys(pl.payload_text(F.col("value")))).alias("key_name")
    ).where(~F.col("key_name").isin(*ORDER_KEYS))
    return keys.groupBy("key_name").agg(
        F.countDistinct("message_id").cast("bigint").alias("messages"), F.min("publish_time").alias("first_seen")
    )


def items_per_order_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted orders per basket size (every element counts)."""
    size = F.coalesce(F.size("order_items"), F.lit(0)).cast("int")
    return accepted_orders(spark, tables_dir, columns=(size.alias("items"),)).groupBy("items").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))


def order_value_histogram(spark: SparkSession, tables_dir: str, width: float = 10.0) -> DataFrame:
    """Routed orders per currency and value bucket of the given width."""
    routed = routed_orders(spark, tables_dir)
    finite = ~F.isnan("cost_total") & (F.abs("cost_total") != F.lit(float("inf")))
    # floor() yields a bigint; beyond 2**53 every double is already whole, so
    # the quotient is its own floor and no value overflows the bigint.
    q = F.col("cost_total") / F.lit(width)
    bucket = F.when(F.abs(q) < F.lit(float(2**53)), F.floor(q).cast("double")).otherwise(q) * F.lit(width)
    return routed.where(finite).groupBy("currency", bucket.alias("bucket_low")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders")
    )


def name_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per number of space-separated name tokens (string names in JSON objects)."""
    objects = delivered_messages(spark, tables_dir).where(
        F.coalesce(F.col("reject_reason") != "bad_payload", F.lit(True))
        & (F.col("customer_name_json_type") == "STRING")
    )
    tokens = names.name_token_count(F.col("customer_name"))
    return each_once(objects, tokens.alias("tokens")).groupBy("tokens").agg(F.count(F.lit(1)).cast("bigint").alias("messages"))


def archive_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived file: lines, blank lines, accepted and rejected lines, and a leading BOM."""
    lines = read_order_archive(spark, tables_dir).distinct()
    blank = is_blank(F.col("line"))
    classified = decode.classify_orders(
        lines.withColumn("payload", F.when(~blank, line_payload(F.col("line")))), CANONICAL, "payload"
    )
    outcome_accepted = ~blank & F.col("reject_reason").isNull()
    return classified.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(blank, F.lit(1))).cast("bigint").alias("blank"),
        F.count(F.when(outcome_accepted, F.lit(1))).cast("bigint").alias("accepted"),
        F.count(F.when(~blank & F.col("reject_reason").isNotNull(), F.lit(1))).cast("bigint").alias("rejected"),
        F.coalesce(F.max(F.when(F.col("line_number") == 1, starts_with_bom(F.col("line")))), F.lit(False)).alias("bom"),
    )


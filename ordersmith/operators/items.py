"""Item-level views of accepted orders: demand, co-occurrence and frequent sets.

The item ids of an order are its stock-update items_list without nulls. Item
popularity is skewed (one item can sit in a large share of all slots), so
per-item counts first aggregate (message, item) pairs, which spreads a hot
item over many tasks, and only then group by item with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_slots(orders: DataFrame, *extra: str) -> DataFrame:
    """One row per (message, non-null item id) occurrence."""
    return orders.select("message_id", *extra, F.explode("items_list").alias("item_id")).where(
        F.col("item_id").isNotNull()
    )


def item_counts(orders: DataFrame) -> DataFrame:
    """item_id, slots (occurrences) and orders (messages holding it)."""
    per_message = item_slots(orders).groupBy("message_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    return per_message.groupBy("item_id").agg(
        F.sum("n").cast("bigint").alias("slots"), F.count(F.lit(1)).cast("bigint").alias("orders")
    )


def baskets(orders: DataFrame) -> DataFrame:
    """Each message's distinct non-null item ids, sorted; empty baskets dropped."""
    items = F.array_sort(F.array_distinct(F.filter("items_list", lambda x: x.isNotNull())))
    return orders.select("message_id", items.alias("items")).where(F.size("items") > 0)


def pair_counts(orders: DataFrame, min_orders: int) -> DataFrame:
    """Pairs a < b of items with the number of baskets holding both, kept when
    at least ``min_orders``.

    A pair can only reach the threshold if both items do, so baskets are first
    cut down to items held by at least ``min_orders`` baskets (the A-Priori
    pruning); pairs are then formed inside each pruned basket.
    """
    b = baskets(orders)
    singles = b.select("message_id", F.explode("items").alias("item"))
    frequent = singles.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    pruned = (
        singles.join(frequent.select("item"), "item", "left_semi")
        .groupBy("message_id")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
    )
    pairs = pruned.select(F.posexplode("items").alias("i", "item_a"), "items").select(
        "item_a", F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("item_b")
    )
    return (
        pairs.groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
        .where(F.col("orders") >= min_orders)
    )

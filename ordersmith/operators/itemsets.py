"""Frequent item sets by level-wise A-Priori, as joins and aggregations.

Level 1 counts single items; baskets are then cut down to their frequent
items. From then on a row is a set that a basket holds, with the basket's later
items. Each level lengthens the sets by one of those items, keeps the candidates and
counts them. Candidates of size k come from joining the frequent sets of size k-1 that
share their first k-2 items (a set can only be frequent if its subsets are). Levels
stop when no set is frequent.

Few items are frequent, and each sits in many baskets, so baskets are never
shuffled by item: candidates go to the baskets. A task then keeps one count per candidate,
however many baskets it reads.

The sets of each level are checkpointed to the session's shared folder: the next
level reads them twice, and the plan of a deep level stays short. Only the pairs
are formed anew instead, as most of them are no candidates' beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.session import shared_dir

# Sets up to which they are sent to every task; more are shuffled, and then no set holds a large share.
BROADCAST_SETS = 100_000


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def _only(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose key is among the wanted ones."""
    small = wanted.count() <= BROADCAST_SETS
    return rows.join(F.broadcast(wanted) if small else wanted, key, "left_semi")


def _longer(held: DataFrame) -> DataFrame:
    """Every set with one of its basket's later items added, and the items after that one."""
    return held.select("items", F.posexplode("later").alias("i", "item"), "later").select(
        F.concat("items", F.array("item")).alias("items"),
        F.slice("later", F.col("i") + 2, F.size("later")).alias("later"),
    )


def _frequent(sets: DataFrame, min_count: int) -> DataFrame:
    return sets.groupBy("items").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_count).checkpoint()


def frequent_itemsets(spark: SparkSession, baskets: DataFrame, min_count: int) -> DataFrame:
    """baskets(message_id, items: distinct ids) -> (items sorted ascending, orders)."""
    _ensure_checkpoint_dir(spark)
    singles = baskets.select("message_id", F.explode("items").alias("item"))
    level = _frequent(singles.select(F.array("item").alias("items")), min_count)
    found = [level]
    # Baskets cut down to items that are frequent on their own.
    kept = _only(singles, level.select(F.col("items")[0].alias("item")), "item")
    pruned = kept.groupBy("message_id").agg(F.array_sort(F.collect_list("item")).alias("later")).checkpoint()
    # Level 2: all pairs inside a cut-down basket.
    held = _longer(_longer(pruned.select(F.array().cast("array<bigint>").alias("items"), "later")))
    level = _frequent(held.select("items"), min_count)
    k = 2
    while not level.isEmpty():
        found.append(level)
        k += 1
        # Candidates of size k: two frequent (k-1)-sets with the same first k-2 items.
        a, b = level.alias("a"), level.alias("b")
        candidates = (
            a.join(b, F.slice(F.col("a.items"), 1, k - 2) == F.slice(F.col("b.items"), 1, k - 2))
            .where(F.element_at(F.col("a.items"), -1) < F.element_at(F.col("b.items"), -1))
            .select(F.concat(F.col("a.items"), F.array(F.element_at(F.col("b.items"), -1))).alias("items"))
            .checkpoint()
        )
        held = _only(_longer(held), candidates, "items").checkpoint()
        level = _frequent(held.select("items"), min_count)
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out.select("items", F.col("orders").cast("bigint").alias("orders"))

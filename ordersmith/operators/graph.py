"""Connected components by contracting the graph to stars.

Each round links every node's neighbours to the smallest node next to them, first
upwards and then downwards in node order. Paths shorten by a constant factor per
round, so a long chain needs few rounds and none is given up. A node with very many
neighbours is reduced by map-side minima; the joins back split skewed nodes.

Links are checkpointed to the session's shared checkpoint folder every round, so the
plan does not grow with the number of rounds and a lost executor repeats one round.
The driver only loops and compares two totals per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.session import shared_dir


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def _state(links: DataFrame) -> tuple:
    """A total that changes whenever the set of links does."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def linked_components(links: DataFrame) -> DataFrame:
    """links(a, b) -> (node, component) for every linked node: the smallest node of
    its component. Nodes linked only to themselves are left out, as are nulls."""
    ensure_checkpoint_dir(links.sparkSession)
    links = (
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct().checkpoint()
    )
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select("low", "high")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        upwards = (
            both.join(least, "node").where("next > node")
            .select(F.col("next").alias("node"), F.col("least").alias("next")).distinct()
        )
        least = upwards.groupBy("node").agg(F.min("next").alias("least"))
        downwards = upwards.join(least, "node").where("next <> least").select("next", "least")
        links = downwards.union(least).toDF("high", "low").distinct().checkpoint()
        before, now = now, _state(links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct()
    )


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """nodes(node) and edges(node, link) -> (node, component): the smallest node of
    each node's component, where nodes are joined through shared links."""
    ensure_checkpoint_dir(spark)
    edges = edges.select("node", "link").distinct().checkpoint()
    first = edges.groupBy("link").agg(F.min("node").alias("a"))
    joined = linked_components(edges.join(first, "link").select("a", F.col("node").alias("b")))
    return nodes.select("node").distinct().join(joined, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )

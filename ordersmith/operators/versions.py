"""Versions of an order and the newest one.

A version is an accepted publication of an order: a live message or an
archived line. Archived versions are older than every live one; among
archived lines a later (source_file, line_number) is newer; among live
messages a later publish_time is newer, ties going to the larger message_id.
The newest version per order_id is an aggregation (``max_by`` over the version
order) rather than a window: it combines map-side, so an order id published an
enormous number of times still reaches the shuffle as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.operators import enrich, routing
from ordersmith.options import CANONICAL, OrderOptions
from ordersmith.schemas import PAYMENT_COLUMNS

VERSION_ORDER = ("_live", "publish_time", "message_id", "source_file", "line_number")


def live_versions(accepted_messages: DataFrame) -> DataFrame:
    return accepted_messages.where(F.col("order_id").isNotNull()).select(
        "*",
        F.lit(1).alias("_live"),
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("int").alias("line_number"),
    )


def archive_versions(accepted_lines: DataFrame) -> DataFrame:
    return accepted_lines.where(F.col("order_id").isNotNull()).select(
        "*",
        F.lit(0).alias("_live"),
        F.lit(None).cast("timestamp").alias("publish_time"),
        F.lit(None).cast("bigint").alias("message_id"),
    )


def version_order() -> Column:
    """Larger is newer. Struct comparison goes field by field with NULL lowest:
    live above archived, then publish_time and message_id for live messages,
    then source_file and line_number for archived lines."""
    return F.struct(*[F.col(c) for c in VERSION_ORDER])


def newest_by(df: DataFrame, key: str, order: Column) -> DataFrame:
    """One row per ``key``: the row with the largest ``order``."""
    others = [c for c in df.columns if c != key]
    newest = df.groupBy(key).agg(F.max_by(F.struct(*others), order).alias("_row"))
    return newest.select(key, *[F.col("_row")[c].alias(c) for c in others])


def newest_version(versions: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per key: its newest version."""
    return newest_by(versions, key, version_order())


def payment_versions(versions: DataFrame, options: OrderOptions = CANONICAL) -> DataFrame:
    """Payment rows of all versions: the target table and six columns, target NULL when
    the version routes nowhere (a tombstone), plus the version columns by which
    the newest is found. Payload and items, most of a version's bytes, end here."""
    enriched = enrich.enrich_orders(routing.route_by_currency(versions), options)
    return enriched.select("target", *PAYMENT_COLUMNS, *VERSION_ORDER)


def merge_current(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Newest wins per order_id across the current rows and incoming ones.

    Idempotent: merging the same incoming rows again changes nothing.
    """
    both = current.unionByName(incoming.select(*current.columns))
    return newest_version(both)

"""Comparing the rows that tables should hold with those found in them.

Both sides are multisets of keys. They are put under each other and counted by key in one
aggregation, so nothing is joined, and equal rows, however many, are added up before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compare_counts(expected: DataFrame, found: DataFrame, keys: list[str], *details: str) -> DataFrame:
    """Each key of either side with ``expected`` (0 or 1), ``found`` (a number of rows) and
    these columns of the expected row.

    Copies of an expected row are one row. Every found row counts.
    """
    due = expected.select(*keys, F.lit(1).alias("_due"), F.lit(0).alias("_there"), *details)
    there = found.select(*keys, F.lit(0).alias("_due"), F.lit(1).alias("_there"))
    return (
        due.unionByName(there, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.max("_due").cast("bigint").alias("expected"),
            F.sum("_there").cast("bigint").alias("found"),
            *[F.first(c, ignorenulls=True).alias(c) for c in details],
        )
    )


def missing() -> Column:
    """Expected rows of a key that are not there."""
    return F.greatest(F.col("expected") - F.least("found", F.lit(1)), F.lit(0))


def surplus() -> Column:
    """Rows of a key beyond the expected one."""
    return F.greatest(F.col("found") - F.col("expected"), F.lit(0))


def without_surplus(found: DataFrame, removals: DataFrame, keys: list[str], age: str) -> DataFrame:
    """The found rows less ``rows`` of each key in removals, the youngest first.

    Only rows of those keys are numbered; all others pass as they are.
    """
    marked = found.join(removals.select(*keys, F.col("rows").alias("_rows")), keys, "left")
    newest = Window.partitionBy(*keys).orderBy(F.desc(age))
    touched = marked.where("_rows is not null").withColumn("_nth", F.row_number().over(newest))
    kept = touched.where("_nth > _rows").select(*found.columns)
    return marked.where("_rows is null").select(*found.columns).unionByName(kept)

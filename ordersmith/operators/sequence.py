"""Neighbours in time: the rows before and after a row of the same key, and the next event.

A window over one key puts all its rows into one task. Here rows are numbered within one
day of a key; a summary per key and day carries numbers and neighbours over from day to day. A
key with a very large share of the rows is thereby spread over as many tasks as it has days.

The input is read several times: hand in a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.functions.event_time import utc_date, utc_hour


def in_sequence(rows: DataFrame, key: str, order: list[str], carried: list[str]) -> DataFrame:
    """rows with their ``position`` (from 1) among those of their key, and the carried columns
    of their neighbours as structs ``previous`` and ``next``, NULL at either end.

    ``order`` starts with a timestamp and tells rows of a key apart.
    """
    dated = rows.select("*", utc_date(F.col(order[0])).alias("_day"), F.struct(*carried).alias("_own"))
    in_day = Window.partitionBy(key, "_day").orderBy(*order)
    numbered = dated.select(
        "*",
        F.row_number().over(in_day).alias("_nth"),
        F.lag("_own").over(in_day).alias("_before"),
        F.lead("_own").over(in_day).alias("_after"),
    )
    place = F.struct(*order)
    days = dated.groupBy(key, "_day").agg(
        F.count(F.lit(1)).alias("_rows"), F.min_by("_own", place).alias("_first"), F.max_by("_own", place).alias("_last")
    )
    along = Window.partitionBy(key).orderBy("_day")
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        key,
        "_day",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.lag("_last").over(along).alias("_day_before"),
        F.lead("_first").over(along).alias("_day_after"),
    )
    return numbered.join(days, [key, "_day"]).select(
        *rows.columns,
        (F.col("_offset") + F.col("_nth")).alias("position"),
        F.coalesce("_before", "_day_before").alias("previous"),
        F.coalesce("_after", "_day_after").alias("next"),
    )


def next_events(asked: DataFrame, events: DataFrame, key: str, time: str) -> DataFrame:
    """asked with ``next_time``, the time of the first event of the same key at the same time
    or later; NULL if there is none.

    Both sides are sorted together by time within an hour of a key; no pairs are made.
    """
    asks = asked.select("*", F.lit(None).cast("timestamp").alias("_event"))
    both = asks.unionByName(events.select(key, time, F.col(time).alias("_event")).distinct(), allowMissingColumns=True)
    both = both.withColumn("_hour", utc_hour(F.col(time)))
    from_here = Window.partitionBy(key, "_hour").orderBy(time).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    both = both.withColumn("_next", F.min("_event").over(from_here)).where("_event is null")
    hours = events.select(key, time, utc_hour(F.col(time)).alias("_hour")).unionByName(
        asked.select(key, F.lit(None).cast("timestamp").alias(time), utc_hour(F.col(time)).alias("_hour"))
    )
    later = Window.partitionBy(key).orderBy("_hour").rowsBetween(1, Window.unboundedFollowing)
    hours = hours.groupBy(key, "_hour").agg(F.min(time).alias("_first"))
    hours = hours.select(key, "_hour", F.min("_first").over(later).alias("_later"))
    return both.join(hours, [key, "_hour"]).select(*asked.columns, F.coalesce("_next", "_later").alias("next_time"))

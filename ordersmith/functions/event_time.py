"""Event time of an order, read from its customer_time text.

Two forms are read, always as UTC and independent of the session time zone:

* plain: ``yyyy-MM-dd HH:mm:ss``;
* iso: ``yyyy-MM-ddTHH:mm:ss``, optional fraction, then ``Z`` or ``+hh:mm``/``-hh:mm``.

Anything else (date only, day-first, epoch numbers, ``N/A``) has no event time.
Impossible dates such as February 30 have none either.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


def _group(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i)


def _make(text: Column, pattern: str, fraction: Column | None, zone: Column) -> Column:
    seconds = _group(text, pattern, 6).cast("decimal(16,6)")
    if fraction is not None:
        seconds = seconds + F.coalesce(
            F.concat(F.lit("0"), F.substring(fraction, 1, 7)).try_cast("decimal(16,6)"),
            F.lit(0).cast("decimal(16,6)"),
        )
    return F.try_make_timestamp(
        _group(text, pattern, 1).cast("int"),
        _group(text, pattern, 2).cast("int"),
        _group(text, pattern, 3).cast("int"),
        _group(text, pattern, 4).cast("int"),
        _group(text, pattern, 5).cast("int"),
        seconds.cast("decimal(8,6)"),
        zone,
    )


def is_plain_time(text: Column) -> Column:
    return F.regexp_like(text, F.lit(PLAIN_PATTERN))


def is_iso_time(text: Column) -> Column:
    return F.regexp_like(text, F.lit(ISO_PATTERN))


def event_time(text: Column) -> Column:
    """customer_time as a UTC timestamp, or NULL when it is in neither form."""
    iso_zone = _group(text, ISO_PATTERN, 8)
    zone = F.when(iso_zone == "Z", F.lit("UTC")).otherwise(iso_zone)
    fraction = _group(text, ISO_PATTERN, 7)
    return F.when(is_plain_time(text), _make(text, PLAIN_PATTERN, None, F.lit("UTC"))).when(
        is_iso_time(text), _make(text, ISO_PATTERN, fraction, zone)
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(time: Column) -> Column:
    """Start of the UTC hour that holds a timestamp, whatever the session's time zone."""
    return F.timestamp_micros(F.unix_micros(time) - F.pmod(F.unix_micros(time), F.lit(3_600_000_000)))


"""Archived JSON-lines order files as candidate order messages.

A line that is empty or only white space is no message. Otherwise a leading
byte-order mark and white space (space, tab, carriage return, newline) around
the JSON are removed and the rest is the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters trimmed around an archived JSON line.
LINE_WHITESPACE = " \t\r\n"
BOM = "﻿"


def _trim(c: Column) -> Column:
    return F.call_function("btrim", c, F.lit(LINE_WHITESPACE))


def line_payload(line: Column) -> Column:
    """The JSON text of an archived line."""
    return _trim(F.regexp_replace(_trim(line), f"^{BOM}", ""))


def is_blank(line: Column) -> Column:
    return _trim(line) == F.lit("")


def starts_with_bom(line: Column) -> Column:
    return F.startswith(line, F.lit(BOM))


def archive_candidates(archive: DataFrame) -> DataFrame:
    """Non-blank archive lines with their payload; each (file, line) once."""
    lines = archive.distinct()
    return lines.where(~is_blank(F.col("line"))).withColumn("payload", line_payload(F.col("line")))

"""Compaction of the append-only payment tables.

Streaming appends leave many small files, one set per micro-batch. Compaction
rewrites a table's rows into a few files sized near ``target_file_bytes`` in
a new folder and points the catalog table at it in one ALTER TABLE, so a
reader sees either the old or the new version.

The stream may go on meanwhile. Only batches that its checkpoint has committed are
merged, since those are never replayed. All others move to the new folder as they are,
the ones that arrived during the rewrite included, and a replay replaces them there.
Writers wait for that last, short step (see ``PaymentTables.held``).
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from ordersmith import schemas
from ordersmith.sources import files, sinks

DEFAULT_TARGET_FILE_BYTES = 256 * 1024 * 1024
MERGED = "compacted-"


def committed_batches(tables: sinks.PaymentTables, checkpoint: str, stream: str) -> set[str]:
    """Batch keys of the stream's committed micro-batches."""
    names = files.list_names(tables.spark, files.join(checkpoint, "commits"))
    return {f"{stream}-{int(n):012d}" for n in names if n.isdigit()}


def _batches(tables: sinks.PaymentTables, folder: str) -> set[str]:
    prefix = f"{sinks.BATCH_KEY}="
    return {n.removeprefix(prefix) for n in files.list_names(tables.spark, folder) if n.startswith(prefix)}


def _rows(tables: sinks.PaymentTables, folder: str, batches: set[str]) -> DataFrame:
    schema = StructType([*schemas.PAYMENT_HISTORY.fields, StructField(sinks.BATCH_KEY, StringType())])
    paths = [files.join(folder, f"{sinks.BATCH_KEY}={b}") for b in sorted(batches)]
    return tables.spark.read.schema(schema).option("basePath", folder).parquet(*paths)


def compact_table(
    tables: sinks.PaymentTables,
    table: str,
    committed: set[str],
    target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES,
) -> str:
    """Merge a table's committed batches into fewer files and swap them in; returns the
    folder that holds the table afterwards."""
    spark, old = tables.spark, tables.location(table)
    merged = {b for b in _batches(tables, old) if b in committed or b.startswith(MERGED)}
    if not merged:
        return old
    size = sum(files.total_bytes(spark, files.join(old, f"{sinks.BATCH_KEY}={b}")) for b in merged)
    new = files.join(tables.root, f"{table}-{MERGED}{uuid.uuid4().hex[:12]}")
    rows = _rows(tables, old, merged).drop(sinks.BATCH_KEY)
    sinks.write_batch(rows.repartition(max(1, math.ceil(size / target_file_bytes))), new, MERGED + uuid.uuid4().hex[:8])
    with tables.held(table):
        others = _batches(tables, old) - merged
        if others:
            _rows(tables, old, others).write.mode("append").partitionBy(sinks.BATCH_KEY).parquet(new)
        spark.sql(f"ALTER TABLE {tables.name(table)} SET LOCATION '{new}'")
        spark.catalog.refreshTable(tables.name(table))
    return new


def compact_payment_tables(
    tables: sinks.PaymentTables, checkpoint: str, stream: str, target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES
) -> dict[str, str]:
    """Compact all payment tables that the stream with this checkpoint and id writes."""
    if not tables.database:
        raise ValueError("compaction swaps catalog locations; give the tables a database")
    committed = committed_batches(tables, checkpoint, stream)
    return {t: compact_table(tables, t, committed, target_file_bytes) for t in tables.tables}

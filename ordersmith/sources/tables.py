"""Readers of the landed tables, in batch and as streams.

Tables are Parquet, one folder or file per table under a tables directory.
Streams use Spark's file source with the declared schema, so a folder that
keeps receiving new files is consumed incrementally; ``max_files_per_trigger``
bounds a micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordersmith import schemas
from ordersmith.sources import files

# Files per micro-batch when a stream starts on a backlog: bounds the size of a
# batch (and of its cache) while availableNow still drains the whole backlog.
DEFAULT_FILES_PER_TRIGGER = 1000

TABLE_SCHEMAS = {
    "order_messages": schemas.ORDER_MESSAGES,
    "stock_messages": schemas.STOCK_MESSAGES,
    "order_archive": schemas.ORDER_ARCHIVE,
    "item_catalog": schemas.ITEM_CATALOG,
    "payment_rows": schemas.PAYMENT_ROWS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table under a tables directory (``name.parquet`` or ``name``)."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    if "://" in tables_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(_nullable(schema)) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))


def read_order_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_messages")


def read_stock_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stock_messages")


def read_order_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_archive")


def read_payment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payment_rows")


def read_item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "item_catalog")


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Incremental read of a landed folder (or file) as a stream.

    ``fmt`` and ``options`` pass through to ``spark.readStream``, so any file
    format, or a connector whose rows carry the same columns, can feed the jobs.
    """
    reader = spark.readStream.format(fmt).schema(_nullable(schema)).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(files.stream_source_path(spark, path))


def read_order_message_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """The order subscription as landed messages: message_id, publish_time, ordering_key, value."""
    return read_stream(spark, source, schemas.ORDER_MESSAGES, max_files_per_trigger)


def read_stock_message_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    return read_stream(spark, source, schemas.STOCK_MESSAGES, max_files_per_trigger)


def _nullable(schema: StructType) -> StructType:
    # File sources read every column as nullable; declaring NOT NULL here would
    # only be dropped, so the declared schema is applied as nullable.
    return StructType([f.__class__(f.name, f.dataType, True, f.metadata) for f in schema.fields])

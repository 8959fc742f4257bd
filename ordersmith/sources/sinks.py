"""Sinks: the per-currency payment-history tables, the stock-update topic and
the quarantine of rejected messages.

Every sink is a Parquet (or text) folder partitioned by ``batch_key``, the id
of the stream plus the micro-batch id. A micro-batch overwrites only its own
partition (dynamic partition overwrite), so a batch replayed after a failure
replaces what its first attempt wrote instead of adding to it; other batches'
partitions are untouched, which makes each write an append.

Payment tables can also be registered in the session catalog. The catalog
entry's location is then the table's current version, which lets compaction
swap a rewritten copy in with one atomic ``ALTER TABLE ... SET LOCATION``.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersmith import schemas
from ordersmith.options import CURRENCY_TABLES
from ordersmith.session import run_dir
from ordersmith.sources import files

BATCH_KEY = "batch_key"
_HELD: defaultdict[str, threading.RLock] = defaultdict(threading.RLock)


def write_batch(df: DataFrame, path: str, batch_key: str, fmt: str = "parquet") -> None:
    """Write one batch's rows into its own partition of the folder at ``path``."""
    (
        df.withColumn(BATCH_KEY, F.lit(batch_key))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_KEY)
        .format(fmt)
        .save(path)
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a folder of their own and read back: computed once, however
    often they are used, and safe from lost executors."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_folder_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table folder with the schema if nothing is there yet."""
    if files.exists(spark, path):
        return
    empty = spark.createDataFrame([], schema).withColumn(BATCH_KEY, F.lit("created"))
    empty.write.mode("append").partitionBy(BATCH_KEY).parquet(path)


def read_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a sink folder without its batch partitioning."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_rejects(rejects: DataFrame, path: str, batch_key: str = "batch") -> None:
    write_batch(rejects, path, batch_key)


def read_rejects(spark: SparkSession, path: str, schema: StructType = schemas.REJECT) -> DataFrame:
    return read_folder(spark, path, schema)


def _sql_schema(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class PaymentTables:
    """The payment-history tables of one job under ``root``, usually three.

    With ``database`` set, each table is also a catalog table whose location
    is the folder currently holding its rows. ``names`` gives tables other names
    than their usual ones, which callers keep using.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        names: dict[str, str] | None = None,
        tables: Iterable[str] = CURRENCY_TABLES.values(),
    ):
        self.spark = spark
        self.root = root
        self.database = database
        self.names = names or {}
        self.tables = tuple(dict.fromkeys(tables))

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{self.names.get(table, table)}`"

    def folder(self, table: str) -> str:
        return files.join(self.root, self.names.get(table, table))

    def held(self, table: str) -> threading.RLock:
        """Held while a batch is written and while the table moves to another folder, so
        that no batch lands in a folder just left. It binds one application: compact
        tables in the one that writes them."""
        return _HELD[self.folder(table)]

    def create_if_missing(self) -> None:
        if self.database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        for table in self.tables:
            path = self.folder(table)
            ensure_folder_table(self.spark, path, schemas.PAYMENT_HISTORY)
            if self.database:
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_sql_schema(schemas.PAYMENT_HISTORY)}) "
                    f"USING parquet LOCATION '{path}'"
                )

    def location(self, table: str) -> str:
        if not self.database:
            return self.folder(table)
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}")
        return rows.where(F.col("col_name") == "Location").first()["data_type"]

    def write(self, table: str, rows: DataFrame, batch_key: str) -> None:
        with self.held(table):
            write_batch(rows.select(*schemas.PAYMENT_COLUMNS), self.location(table), batch_key)
            if self.database:
                self.spark.catalog.refreshTable(self.name(table))

    def read(self, table: str) -> DataFrame:
        if self.database:
            return self.spark.table(self.name(table)).select(*schemas.PAYMENT_COLUMNS)
        return read_folder(self.spark, self.location(table), schemas.PAYMENT_HISTORY)

    def read_all(self) -> DataFrame:
        """Rows of all tables, ``target`` naming each row's table."""
        out = None
        for table in self.tables:
            part = self.read(table).select(F.lit(table).alias("target"), *schemas.PAYMENT_COLUMNS)
            out = part if out is None else out.unionByName(part)
        return out


def write_stock_updates(encoded: DataFrame, path: str, batch_key: str) -> None:
    """Publish stock updates to a topic folder: one JSON text line per message."""
    write_batch(encoded.select("value"), path, batch_key, fmt="text")


def read_published_stock_updates(spark: SparkSession, path: str) -> DataFrame:
    """The published messages as typed rows (order_id, items_list)."""
    if not files.exists(spark, path):
        return spark.createDataFrame([], schemas.STOCK_UPDATE)
    text = spark.read.text(path).select("value")
    return text.select(F.from_json("value", schemas.STOCK_UPDATE).alias("m")).select("m.*")

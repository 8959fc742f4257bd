"""Keep one current payment row per order: merge re-published and backfilled
versions instead of appending every message.

State is one table of current rows keyed by order_id, including tombstones
(target NULL) for orders whose newest version routes nowhere. It is split into
a fixed number of hash buckets of order_id, each a partition of a catalog
table. A batch of versions touches some buckets; only those are read, merged
with the batch (newest wins), written to a new folder and swapped in with one
ALTER TABLE ... PARTITION ... SET LOCATION each. The cost of a batch is
therefore that of the buckets it touches, which for a sizeable batch are all of them,
and a reader sees every bucket either before or after the batch, never half a
bucket. The three payment tables are views over the state. A replayed batch
merges the same versions again, which leaves the state unchanged.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ordersmith import schemas
from ordersmith.operators import decode, versions
from ordersmith.operators.archive import archive_candidates
from ordersmith.options import CANONICAL, CURRENCY_TABLES, OrderOptions
from ordersmith.sources import files
from ordersmith.sources.tables import read_order_message_stream
from ordersmith.streaming.dedup import drop_redeliveries

STATE = StructType(
    [StructField("target", StringType())]
    + list(schemas.PAYMENT_HISTORY.fields)
    + [
        StructField("_live", IntegerType()),
        StructField("publish_time", TimestampType()),
        StructField("message_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line_number", IntegerType()),
    ]
)

# Hash buckets of the upsert state; size so that one bucket stays a few hundred MB.
DEFAULT_BUCKETS = 16
# The table property that keeps their number.
BUCKETS = "ordersmith.buckets"


def bucket_of(order_id, buckets: int):
    return F.pmod(F.xxhash64(order_id), F.lit(buckets)).cast("int")


class UpsertTables:
    def __init__(self, spark: SparkSession, root: str, database: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root
        self.database = database
        self.buckets = buckets
        self.state = f"`{database}`.`payment_state`"

    def create_if_missing(self) -> None:
        spark = self.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STATE.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.state} ({cols}, bucket INT) USING parquet "
            f"PARTITIONED BY (bucket) LOCATION '{files.join(self.root, 'state')}' "
            f"TBLPROPERTIES ('{BUCKETS}' = '{self.buckets}')"
        )
        kept = spark.sql(f"SHOW TBLPROPERTIES {self.state} ('{BUCKETS}')").first()["value"]
        if kept != str(self.buckets):
            raise ValueError(f"{self.state} has {kept} buckets, not {self.buckets}: an order would be in two of them")
        for table in CURRENCY_TABLES.values():
            spark.sql(
                f"CREATE OR REPLACE VIEW `{self.database}`.`{table}` AS "
                f"SELECT {', '.join(schemas.PAYMENT_COLUMNS)} FROM {self.state} WHERE target = '{table}'"
            )

    def apply(self, incoming: DataFrame) -> None:
        """Merge incoming versions into the buckets they touch and swap those in.

        An order may have several versions among them: one aggregation finds the newest of
        these and the current row."""
        spark = self.spark
        rows = incoming.select(*STATE.fieldNames()).withColumn("bucket", bucket_of(F.col("order_id"), self.buckets))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # At most `buckets` values: the list of partitions to rewrite.
            touched = sorted(r.bucket for r in rows.select("bucket").distinct().collect())
            if not touched:
                return
            current = spark.table(self.state).where(F.col("bucket").isin(touched))
            merged = versions.newest_by(current.unionByName(rows), "order_id", versions.version_order())
            version = files.join(self.root, f"v-{uuid.uuid4().hex[:12]}")
            merged.write.partitionBy("bucket").parquet(version)
        finally:
            rows.unpersist()
        existing = {int(r.partition.split("=", 1)[1]) for r in spark.sql(f"SHOW PARTITIONS {self.state}").collect()}
        new = [b for b in touched if b not in existing]
        if new:
            specs = " ".join(
                f"PARTITION (bucket={b}) LOCATION '{files.join(version, f'bucket={b}')}'" for b in new
            )
            spark.sql(f"ALTER TABLE {self.state} ADD IF NOT EXISTS {specs}")
        for b in touched:
            if b in existing:
                path = files.join(version, f"bucket={b}")
                spark.sql(f"ALTER TABLE {self.state} PARTITION (bucket={b}) SET LOCATION '{path}'")
        spark.catalog.refreshTable(self.state)

    def read_all(self) -> DataFrame:
        out = None
        for table in CURRENCY_TABLES.values():
            part = self.spark.table(f"`{self.database}`.`{table}`").select(
                F.lit(table).alias("target"), *schemas.PAYMENT_COLUMNS
            )
            out = part if out is None else out.unionByName(part)
        return out


def archive_rows(archive: DataFrame, options: OrderOptions = CANONICAL) -> DataFrame:
    lines = decode.accepted(decode.classify_orders(archive_candidates(archive), options, "payload"))
    return versions.payment_versions(versions.archive_versions(lines), options)


def live_rows(messages: DataFrame, options: OrderOptions = CANONICAL) -> DataFrame:
    accepted = decode.accepted(decode.classify_orders(messages, options))
    return versions.payment_versions(versions.live_versions(accepted), options)


def run_upsert(
    spark: SparkSession,
    archive: DataFrame,
    message_source: str,
    output_root: str,
    database: str,
    options: OrderOptions = CANONICAL,
    buckets: int = DEFAULT_BUCKETS,
) -> UpsertTables:
    """Merge the archive, then stream the live messages into the state."""
    tables = UpsertTables(spark, files.join(output_root, "tables"), database, buckets)
    tables.create_if_missing()
    tables.apply(archive_rows(archive, options))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tables.apply(live_rows(batch, options))

    query = (
        drop_redeliveries(read_order_message_stream(spark, message_source))
        .writeStream.option("checkpointLocation", files.join(output_root, "_checkpoint"))
        .foreachBatch(each_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return tables

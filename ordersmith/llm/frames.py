"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.session import run_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared folder and read back, so that lost
    executors cost a read and not the work above it."""
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One row of docs for each doc_id in ids, and every row without a doc_id.

    Rows that share a doc_id are one document. A row without one cannot be named
    in a decision, so none removes it.
    """
    named = docs.join(ids.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


#: Rows up to which a lookup table is sent to every task; a larger one is shuffled.
BROADCAST_ROWS = 100_000


def lookup(frame: DataFrame, rows: int) -> DataFrame:
    """A join side of a counted number of rows, broadcast only while it is small."""
    return F.broadcast(frame) if rows <= BROADCAST_ROWS else frame

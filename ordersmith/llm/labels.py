"""Labelled documents for the classifiers, and how their scores are laid out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.frames import table

#: Labelled documents that a classifier is fitted on at most.
TRAINING_DOCUMENTS = 8_000
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """The fold of documents whose labels no classifier sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_documents(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """text, n_chars and label (0 or 1) of labelled documents outside the held-out fold,
    at most TRAINING_DOCUMENTS, chosen by hash."""
    labels = table(spark, folder, "labels").where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    chosen = labels.select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    docs = table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    return docs.join(F.broadcast(chosen), "doc_id").select("text", "n_chars", "label")


def judged(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from the threshold on) of every document."""
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.select("*", (F.col("score") >= threshold).cast("int").alias("predicted"))

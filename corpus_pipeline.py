"""From raw documents to packed training sequences.

Each stage takes all documents the one before kept. Low quality goes first, then
exact copies, then near copies, so that the mix of sources is weighed on what is
worth training on; packing comes last, on the documents as often as the mix takes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersmith.llm.exact import without_copies
from ordersmith.llm.frames import table, written
from ordersmith.llm.mixing import mixed_documents
from ordersmith.llm.packing import packed_documents
from ordersmith.llm.quality import good_documents
from ordersmith.llm.simhash import without_near_copies


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labels of sf_dir, doesn't reject."""
    return good_documents(spark, docs, sf_dir)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, the one with the smallest doc_id."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest doc_id."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of sf_dir, each written and read back."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

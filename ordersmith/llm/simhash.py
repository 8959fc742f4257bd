"""Near-duplicates by SimHash fingerprints of word shingles.

Fingerprints are cut into blocks. Two that differ in few bits agree on most blocks,
so joining on every choice of so many blocks finds all close pairs, which are then
checked by Hamming distance. A key that very many fingerprints share is not joined
with itself: its fingerprints meet at the bit patterns half way between them, which
gives the same components without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.frames import rows_of, table, written
from ordersmith.operators.graph import linked_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BITS = 64
#: Blocks beyond the number of differing bits; so many must agree. More make keys longer.
AGREEING_BLOCKS = 3
#: Fingerprints of one key up to which they are joined with each other.
CROWD = 64


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z count as a-z and words end at ASCII white space. A text shorter than a shingle
    is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(words, len(parts))
    spans = zip(starts[: len(parts) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in spans], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint of every row of docs (doc_id, text)."""

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select("doc_id", of_texts("text").alias("fingerprint"))


def _block_masks(max_bits: int) -> list[int]:
    """The bits of each choice of blocks that must agree, as signed numbers."""
    edges = np.linspace(0, BITS, max_bits + AGREEING_BLOCKS + 1).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(choice) for choice in combinations(blocks, AGREEING_BLOCKS)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _flips(bits: int) -> list[int]:
    """All patterns of up to so many set bits, as signed numbers."""
    patterns = [sum(1 << b for b in choice) for n in range(bits + 1) for choice in combinations(range(BITS), n)]
    return [p - (1 << BITS) if p >> (BITS - 1) else p for p in patterns]


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (fingerprint) of at most
    max_bits differing bits into the right components. max_bits must be even."""
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = F.array(*[F.lit(m) for m in _block_masks(max_bits)])
    keys = distinct.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
        "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")
    )
    shared = keys.groupBy("choice", "key").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    keys = written(keys.join(shared, ["choice", "key"]), "simhash-keys")
    few = keys.where(F.col("crowd") <= CROWD)
    other = few.select("choice", "key", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = few.join(other, ["choice", "key"]).where((F.col("fingerprint") < F.col("b")) & near)
    pairs = pairs.select(F.col("fingerprint").alias("a"), "b")
    # both ends reach a common pattern by half of the bits each, and only close ones do
    flips = F.explode(F.array(*[F.lit(f) for f in _flips(max_bits // 2)])).alias("flip")
    crowded = keys.where(F.col("crowd") > CROWD).select("fingerprint").distinct().select("fingerprint", flips)
    half_way = crowded.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("pattern"))
    meeting = half_way.agg(F.collect_list("fingerprint").alias("all")).where(F.size("all") > 1)
    return pairs.union(meeting.select(F.array_min("all").alias("a"), F.explode("all").alias("b")))


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, fingerprint and component_id, the
    smallest doc_id that close fingerprints lead to. Null and blank texts are alike."""
    marked = written(fingerprints(docs, words), "simhash")
    groups = written(
        marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")),
        "simhash-groups",
    )
    linked = linked_components(close_links(groups, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = groups.join(linked, "fingerprint", "left").where("component is not null or n > 1")
    linked = linked.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = linked.join(smallest, "component").select(F.col("fingerprint").alias("f"), "component_id")
    return marked.join(known, F.col("fingerprint") == F.col("f"), "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    marked = near_copies(table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.select("doc_id", digits.alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The row of docs with the smallest doc_id of each group of near copies."""
    return rows_of(docs, near_copies(docs).where("doc_id = component_id"))

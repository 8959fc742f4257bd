"""Exact deduplication against the texts seen before.

The distinct digests of the history are kept as shards. Each shard is a minimal
perfect hash: a cascade of bit arrays that gives every digest of the shard a slot of its
own, without gaps. A slot holds the full digest and the locator of the row that won
it, so a lookup compares all bytes and never trusts the hash alone. Digests that
the history does not hold are grouped among themselves.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.frames import WHITE_SPACE, rows_of, table, written

#: Distinct digests for which one shard is meant (44 bytes each in memory).
SHARD_DIGESTS = 200_000
DIGEST_BYTES = 32
#: Stands for a missing doc_id while winners are compared.
NO_ID = (1 << 63) - 1
#: Bits of a cascade level per digest still without a slot.
LOAD = 2

INDEX = "shard int, levels array<int>, bits binary, digests binary, winners array<long>, sizes array<long>"
FOUND = "digest binary, keep_id long, group_size long, known boolean"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in which every run of ASCII white space is one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ").cast("binary"), 256))


def _keys(digests: np.ndarray) -> np.ndarray:
    """Two 64-bit words of each digest, from which all its hashes derive."""
    return digests.view("<u8").reshape(len(digests), -1)[:, :2]


def _spot(keys: np.ndarray, level: int, width: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        mixed = keys[:, 0] + np.uint64(2 * level + 1) * keys[:, 1]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed >> np.uint64(17)) % np.uint64(width)).astype(np.int64)


def build_slots(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level widths, all levels' bits, and the slot of each distinct digest."""
    keys = _keys(digests)
    left, widths, levels = np.arange(len(digests)), [], []
    place = np.zeros(len(digests), np.int64)
    while len(left):
        width = LOAD * len(left) + 1
        spot = _spot(keys[left], len(widths), width)
        alone = np.bincount(spot, minlength=width) == 1
        settled = alone[spot]
        place[left[settled]] = sum(widths) + spot[settled]
        widths.append(width)
        levels.append(alone)
        left = left[~settled]
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    return widths, bits, (np.cumsum(bits) - 1)[place] if len(digests) else place


def find_slots(widths: list[int], bits: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """The slot that each digest would have; -1 if it has none."""
    keys, rank = _keys(digests), np.cumsum(bits) - 1
    slot, left, start = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, width in enumerate(widths):
        spot = start + _spot(keys[left], level, width)
        hit = bits[spot]
        slot[left[hit]] = rank[spot[hit]]
        left, start = left[~hit], start + width
    return slot


def _bytes(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, DIGEST_BYTES)


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    digests = _bytes(rows.digest)
    widths, bits, slot = build_slots(digests)
    order = np.argsort(slot)
    return pd.DataFrame(
        {
            "shard": [rows["shard"].iloc[0]],
            "levels": [widths],
            "bits": [np.packbits(bits).tobytes()],
            "digests": [digests[order].tobytes()],
            "winners": [rows.first_id.to_numpy()[order]],
            "sizes": [rows.n.to_numpy()[order]],
        }
    )


def _look_up(index: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """Members with the history's winner and all copies counted; nonmembers;
    and the slots that no row asked for."""
    asked = _bytes(rows.digest)
    first, n = rows.first_id.to_numpy(np.int64), rows.n.to_numpy(np.int64)
    if index.empty:
        return pd.DataFrame({"digest": list(rows.digest), "keep_id": first, "group_size": n, "known": False})
    shard = index.iloc[0]
    held = np.frombuffer(shard.digests, np.uint8).reshape(-1, DIGEST_BYTES)
    winners, sizes = np.array(shard.winners, np.int64), np.array(shard.sizes, np.int64)
    widths = [int(w) for w in shard.levels]
    bits = np.unpackbits(np.frombuffer(shard.bits, np.uint8), count=sum(widths)).astype(bool)
    slot = find_slots(widths, bits, asked)
    member = slot >= 0
    member[member] = (held[slot[member]] == asked[member]).all(axis=1)
    np.add.at(sizes, slot[member], n[member])
    np.minimum.at(winners, slot[member], first[member])
    return pd.DataFrame(
        {
            "digest": [d.tobytes() for d in held] + [d.tobytes() for d in asked[~member]],
            "keep_id": np.concatenate([winners, first[~member]]),
            "group_size": np.concatenate([sizes, n[~member]]),
            "known": np.repeat([True, False], [len(held), int((~member).sum())]),
        }
    )


def _distinct(digested: DataFrame, shards: int) -> DataFrame:
    """Distinct digests with their smallest doc_id and number of rows; copies are
    counted before the shuffle, so a text that fills a third of all rows is one."""
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")
    return (
        digested.groupBy("digest")
        .agg(F.coalesce(F.min("doc_id"), F.lit(NO_ID)).alias("first_id"), F.count(F.lit(1)).alias("n"))
        .withColumn("shard", shard)
    )


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """The index of a history of (doc_id, digest) rows, one row per shard. It can be
    kept as a table and asked again for every later batch."""
    return _distinct(history, shards).groupBy("shard").applyInPandas(_index_shard, INDEX)


def look_up(index: DataFrame, batch: DataFrame, shards: int) -> DataFrame:
    """The groups of equal texts of history and batch together: digest, keep_id,
    group_size and whether the history knew the digest."""
    asked = _distinct(batch, shards)
    return index.groupBy("shard").cogroup(asked.groupBy("shard")).applyInPandas(_look_up, FOUND)


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, keep_id, group_size, kept, digest.

    Rows up to the middle of the doc_id range are the history, later ones the batch
    that is looked up in it. Null texts are empty texts, and equal. The smallest
    doc_id of equal texts stays; rows without a doc_id go last.
    """
    digested = written(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    low, high, rows = digested.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    middle = ((low or 0) + (high or 0)) // 2
    shards = rows // SHARD_DIGESTS + 1
    old = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    groups = look_up(build_index(digested.where(old), shards), digested.where(~old), shards)
    repeated = groups.where("group_size > 1").select(F.col("digest").alias("d"), F.expr(f"nullif(keep_id, {NO_ID})").alias("keep_id"), "group_size")
    keep = F.coalesce("keep_id", "doc_id")
    return digested.join(repeated, F.col("digest") == F.col("d"), "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(keep == F.col("doc_id"), F.lit(False)).alias("kept"),
        "digest",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for every document, with the digest of its text."""
    marked = mark_copies(table(spark, folder, "documents"))
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of docs whose text no smaller doc_id has."""
    return rows_of(docs, mark_copies(docs).where("kept"))

"""Removal of long passages that occur more than once in a corpus.

Which strings of MIN_BYTES repeat is read from a Burrows-Wheeler transform: intervals of
suffixes with a common prefix are extended backwards, breadth first, so the lengths
of common prefixes appear in increasing order and the search stops at MIN_BYTES.

The corpus is brought to blocks that fit a task. Each string of MIN_BYTES is named by the
smallest hash among its grams, so equal strings have equal names, and neighbouring
strings mostly share one. The text under one name is a segment; equal segments are
counted, names that occur once are done, and the segments of the other names are transformed
block by block. A name with very many different segments is split by longer grams.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.frames import table, written

MIN_BYTES = 400
#: Grams that name a string, one after the other for crowded names; a string names itself last.
GRAMS = (64, 256, 368, 396, 400)
#: Different segments of one name beyond which it is split.
CROWD = 1_000
BLOCK_BYTES = 600_000
#: The transform is sorted by so many first bytes at once.
KEY_BYTES = 5
BASE = 0x9E3779B97F4A7C15

CUTS = "owner string, start int, strings int, name long, digest binary, again boolean, copies long"
SEGMENTS = "name long, digest binary, strings int, copies long, crowd long, text binary"
REPEATS = "digest binary, froms array<int>, tos array<int>"
RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


class Grams:
    """Hashes of all grams of a text, from sums of powers modulo 2 ** 64."""

    def __init__(self):
        self._powers = self._inverse = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        steps = np.full(size, BASE, np.uint64)
        steps[0] = 1
        self._powers = np.cumprod(steps)
        steps[1:] = pow(BASE, -1, 1 << 64)
        self._inverse = np.cumprod(steps)

    def of(self, text: bytes, gram: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            if len(text) >= len(self._powers):
                self._grow(2 * len(text) + 1)
            codes = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(11)
            sums = np.zeros(len(text) + 1, np.uint64)
            np.cumsum(codes * codes * self._powers[: len(text)], out=sums[1:])
            hashes = (sums[gram:] - sums[:-gram]) * self._inverse[: len(text) - gram + 1]
            return (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of width values."""
    count, known = len(values) - width + 1, 1
    while 2 * known <= width:
        values = np.minimum(values[:-known], values[known:])
        known *= 2
    return np.minimum(values[:count], values[width - known : width - known + count])


def cut(text: bytes, gram: int, grams: Grams) -> Iterator[tuple[int, int, int, bytes, bool]]:
    """Segments of a text: start, number of strings, name, digest, and whether the naming
    gram comes again inside, so that the segment may repeat itself."""
    from xxhash import xxh3_128_digest

    if len(text) < MIN_BYTES:
        return
    hashes, width = grams.of(text, gram), MIN_BYTES - gram + 1
    names = window_minima(hashes, width)
    starts = np.concatenate([[0], np.flatnonzero(names[1:] != names[:-1]) + 1])
    ends = np.append(starts[1:], len(names))
    signed = names[starts].view(np.int64)
    for start, end, name in zip(starts.tolist(), ends.tolist(), signed.tolist(), strict=True):
        first = start + hashes[start : start + width].argmin()
        again = first < end - 1 and first + 1 + hashes[first + 1 : end - 1 + width].argmin()
        again = bool(again) and hashes[again] == hashes[first]
        yield start, end - start, name, xxh3_128_digest(text[start : end + MIN_BYTES - 1]), bool(again)


def _sorted_pairs(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in order of the pairs (high, low), and where in it the pair changes.

    Both have at most bits bits, as positions do. Packed into one number with the position
    they sort several times faster than through an index.
    """
    if 3 * bits > 63:
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        return order, np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
    packed = np.sort((((high << bits) | low) << bits) | np.arange(len(high)))
    pair = packed >> bits
    return packed & ((1 << bits) - 1), np.concatenate([[True], pair[1:] != pair[:-1]])


def _prefix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in order of the MIN_BYTES bytes that follow, the text taken as a ring, and
    where in that order the first KEY_BYTES bytes change."""
    size = len(text)
    bits = max(size.bit_length(), 4 * KEY_BYTES)
    ring = np.concatenate([text, np.resize(text, KEY_BYTES)]).astype(np.int64)
    key = np.zeros(size, np.int64)
    for i in range(KEY_BYTES):
        key = (key << 8) | ring[i : i + size]
    order, changes = _sorted_pairs(key >> bits, key & ((1 << bits) - 1), bits)
    new, known = changes, KEY_BYTES
    while known < MIN_BYTES:
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(new) - 1
        further = min(known, MIN_BYTES - known)
        order, new = _sorted_pairs(rank, np.roll(rank, -further), bits)
        known += further
    return order, changes


def equal_prefixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in suffix order, and where in it a new prefix of MIN_BYTES bytes begins.

    An interval holds the suffixes with one prefix. Putting a byte before the prefix leads
    to the interval of the longer one, whose end divides suffixes that agree on no more
    than the old length. Only an interval with a new end can lead to further ones.
    """
    order, ends = _prefix_order(text)
    size = len(text)
    before = text[order - 1]
    step = np.empty(size, np.int64)  # from a suffix to the one that starts a byte earlier
    step[np.argsort(before, kind="stable")] = np.arange(size)
    ends = np.append(ends, True)
    low = np.flatnonzero(ends[:-1])
    high = np.append(low[1:], size)
    for _ in range(KEY_BYTES, MIN_BYTES):
        length = high - low
        one = length == 1
        first = last = step[low[one]]
        low, length = low[~one], length[~one]
        if len(low):
            interval = np.repeat(np.arange(len(low)), length)
            inside = np.arange(len(interval)) - np.repeat(np.cumsum(length) - length, length) + low[interval]
            group = interval * 256 + before[inside]
            sort = np.argsort(group, kind="stable")
            group, inside = group[sort], step[inside[sort]]
            edge = np.flatnonzero(group[1:] != group[:-1])
            first = np.concatenate([first, inside[np.concatenate([[0], edge + 1])]])
            last = np.concatenate([last, inside[np.append(edge, len(inside) - 1)]])
        new = ~ends[last + 1]
        low, high = first[new], last[new] + 1
        if not len(low):
            break
        ends[high] = True
    return order, ends[:-1]


def _repeats(segments: pd.DataFrame) -> pd.DataFrame:
    """Which strings of a block's segments occur at more than one place of the corpus."""
    text = np.frombuffer(b"".join(segments.text), np.uint8)
    sizes, strings = segments.text.map(len).to_numpy(), segments.strings.to_numpy()
    offset = np.cumsum(sizes) - sizes
    within = np.arange(len(text)) - np.repeat(offset, sizes)
    # bytes behind a segment's last string only complete it; their own strings are elsewhere
    places = np.where(within < np.repeat(strings, sizes), np.repeat(segments.copies.to_numpy(), sizes), 0)
    order, new = equal_prefixes(text)
    group = np.cumsum(new) - 1
    repeated = np.zeros(len(text) + 1, np.int8)
    repeated[order] = (np.bincount(group, places[order]) > 1)[group]
    repeated[:-1][places == 0] = 0
    change = np.diff(repeated, prepend=np.int8(0))
    begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    # runs of neighbouring segments touch only where a segment has no bytes behind, which none has
    owner = np.searchsorted(offset, begin, "right") - 1
    found = pd.DataFrame({"owner": owner, "froms": begin - offset[owner], "tos": end - offset[owner]})
    found = found.groupby("owner").agg(list)
    return pd.DataFrame({"digest": segments.digest.to_numpy()[found.index], "froms": found.froms, "tos": found.tos})


def repeated_strings(texts: DataFrame, level: int = 0) -> DataFrame:
    """Runs of string starts (owner, from, to) that repeat, in texts (owner, text, strings, copies).

    strings is how many starts of a text count, copies at how many places it stands."""
    gram = GRAMS[level]

    def cuts_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams = Grams()
        for batch in batches:
            rows = [
                (owner, *segment, copies)
                for owner, text, copies in zip(batch.owner, batch.text, batch.copies, strict=True)
                for segment in cut(text, gram, grams)
            ]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in CUTS.split(", ")])

    cuts = written(texts.select("owner", "text", "copies").mapInPandas(cuts_of, CUTS), "passage-cuts")
    segments = cuts.groupBy("name", "digest").agg(
        F.min(F.struct("owner", "start")).alias("sample"),
        F.first("strings").alias("strings"),
        F.sum("copies").alias("copies"),
        F.max("again").alias("again"),
    )
    crowds = segments.groupBy("name").agg(
        F.count(F.lit(1)).alias("crowd"), F.sum("copies").alias("places"), F.max("again").alias("name_again")
    )
    shared = segments.join(crowds.where("places > 1 or name_again"), "name")
    wanted = shared.groupBy("sample.owner").agg(
        F.collect_list(F.struct("sample.start", "strings", "name", "digest", "copies", "crowd")).alias("wanted")
    )
    take = F.explode("wanted").alias("w")
    found = texts.select("owner", "text").join(wanted, "owner").select("text", take)
    length = F.col("w.strings") + F.lit(MIN_BYTES - 1)
    segment = F.substring(F.col("text"), F.col("w.start") + 1, length)
    found = found.select("w.name", "w.digest", "w.strings", "w.copies", "w.crowd", segment.alias("text"))
    found = written(found, "passage-segments")
    calm = found.where((F.col("crowd") <= CROWD) | F.lit(gram == MIN_BYTES))
    size, crowded = found.agg(F.sum(F.length("text")), F.max(F.col("crowd") > CROWD)).first()
    block = F.pmod(F.xxhash64("name"), F.lit((size or 0) // BLOCK_BYTES + 1)).alias("block")
    repeats = calm.groupBy(block).applyInPandas(_repeats, REPEATS)
    runs = repeats.select("digest", F.explode(F.arrays_zip("froms", "tos")).alias("run"))
    runs = runs.select("digest", F.col("run.froms").alias("from"), F.col("run.tos").alias("to"))
    if crowded and gram < MIN_BYTES:
        rest = found.where(F.col("crowd") > CROWD).withColumn("owner", F.hex("digest"))
        deeper = repeated_strings(rest, level + 1)
        runs = runs.union(deeper.select(F.unhex("owner"), "from", "to"))
    return cuts.select("owner", "start", "digest").join(runs, "digest").select(
        "owner", (F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to")
    )


def without_runs(text: bytes, runs: list[tuple[int, int]]) -> tuple[list[bytes], int]:
    """What stays of a text without the strings that start in runs (from, to), and the
    number of gaps."""
    kept, at, gaps = [], 0, 0
    for start, end in sorted(runs):
        end += MIN_BYTES - 1
        if start > at or not gaps:
            kept.append(text[at:start])
            gaps += 1
        at = max(at, end)
    return [*kept, text[at:]], gaps


def _owner(doc_id: Column, text: Column) -> Column:
    """Rows that share doc_id and text are one owner with two places."""
    return F.concat_ws(":", doc_id.cast("string"), F.hex(F.xxhash64(text)))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text) without every byte under a string of MIN_BYTES bytes that also
    starts elsewhere: doc_id, the remaining bytes as kept, n_bytes, n_removed, n_spans
    and kept_sha256. Null texts are empty; shorter texts stay whole."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", text.alias("text")).withColumn("owner", _owner(F.col("doc_id"), F.col("text")))
    long = texts.where(F.length("text") >= MIN_BYTES).withColumn("copies", F.lit(1).cast("long"))
    runs = repeated_strings(long).groupBy("owner").agg(F.collect_set(F.struct("from", "to")).alias("runs"))

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def strip(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for bodies, all_runs in batches:
            rows = []
            for body, own in zip(bodies, all_runs, strict=True):
                kept, gaps = without_runs(body, [] if own is None else [(r["from"], r["to"]) for r in own])
                kept = b"".join(kept)
                rows.append((kept, len(body), len(body) - len(kept), gaps, hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return texts.join(runs, "owner", "left").select("doc_id", strip("text", "runs").alias("r")).select("doc_id", "r.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of the rest."""
    return remove_repeats(table(spark, folder, "documents")).drop("kept")

"""Packing of tokenised documents into training sequences of several lengths.

Every partition of the documents is packed on its own while it is read, so no token
is shuffled. A document longer than the longest window fills whole windows; its
rest and the shorter documents wait in tiers by length. Each tier has windows of its
own length. The longest tier is packed first and its gaps are filled from shorter ones;
the last gap gets a cut, if possible of a document that is cut already. The last tokens
of a partition go into windows of smaller powers of two, so no window needs padding.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.alignment import byte_of_symbol
from ordersmith.llm.frames import table

WINDOW = 1024
#: Documents wait by length in these tiers, which are also the lengths of their windows.
TIERS = (128, 256, 512, 1024)
END_ID = 0
#: Waiting documents a task keeps for gaps; it packs once there are twice as many.
WAITING = 2048
#: Sequences of one training step; each step gets the same mix of windows.
STEP_SEQUENCES = 64

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
    "offset long, tier int, step long"
)


#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteTokenizer:
    """Ids of texts as little-endian unsigned 32-bit integers, from a byte-level vocabulary file.

    An id is also the rank of its merge. Added tokens, such as the end of a text, are found in texts too.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        added = {token["content"]: token["id"] for token in stored["added_tokens"]}
        symbols = byte_of_symbol()
        vocabulary = stored["model"]["vocab"].items()
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocabulary if token not in added}
        self._encoding = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


class Packer:
    """Packs pieces of documents into the windows of their tiers.

    A piece is (doc_id, start, length, its own ids, tokens of its document).
    """

    def __init__(self, first_sequence: int):
        self.first = first_sequence
        # pieces by length: whole documents, and what is left of cut ones
        self.whole: list[list[tuple]] = [[] for _ in range(WINDOW + 1)]
        self.rests: list[list[tuple]] = [[] for _ in range(WINDOW + 1)]
        self.waiting = self.tokens = 0
        self.rows: list[tuple] = []
        self.closed: list[pd.DataFrame] = []
        self.tiers = array("i")  # of each closed window

    def add(self, doc_id, ids: bytes) -> None:
        total = len(ids) // 4
        whole = total - total % WINDOW
        for start in range(0, whole, WINDOW):
            self._close([(doc_id, start, WINDOW, ids[4 * start : 4 * (start + WINDOW)], total)], WINDOW)
        if whole < total:
            self._wait((doc_id, whole, total - whole, ids[4 * whole :], total))

    def _wait(self, piece: tuple) -> None:
        length, total = piece[2], piece[4]
        (self.whole if length == total else self.rests)[length].append(piece)
        self.waiting += 1
        self.tokens += length

    def _pop(self, pieces: list[tuple]) -> tuple:
        piece = pieces.pop()
        self.waiting -= 1
        self.tokens -= piece[2]
        return piece

    def _longest(self, room: int) -> int:
        """Length of the longest waiting piece that fits; 0 if none does."""
        return next((n for n in range(room, 0, -1) if self.rests[n] or self.whole[n]), 0)

    def _first(self, window: int) -> int:
        """Length of the longest piece of the window's tier that another one completes,
        else of the longest that fits."""
        for n in range(window, window // 2, -1):
            if (self.rests[n] or self.whole[n]) and (n == window or self.rests[window - n] or self.whole[window - n]):
                return n
        return self._longest(window)

    def _cut(self, room: int) -> tuple:
        """The start of the shortest piece longer than the room; its rest waits on."""
        longer = range(room + 1, WINDOW + 1)
        pieces = next(kind[n] for kind in (self.rests, self.whole) for n in longer if kind[n])
        doc_id, start, length, ids, total = self._pop(pieces)
        self._wait((doc_id, start + room, length - room, ids[4 * room :], total))
        return doc_id, start, room, ids[: 4 * room], total

    def _close(self, pieces: list[tuple], window: int) -> None:
        sequence, offset = self.first + len(self.tiers), 0
        tier = TIERS[bisect_left(TIERS, window)]
        for doc_id, start, length, ids, total in pieces:
            self.rows.append((doc_id, start, length, zlib.crc32(ids), total, sequence, offset, tier))
            offset += length
        self.tiers.append(tier)

    def _fill(self, window: int) -> None:
        pieces, room, length = [], window, self._first(window)
        while room:
            pieces.append(self._pop(self.rests[length] or self.whole[length]) if length else self._cut(room))
            room -= pieces[-1][2]
            length = self._longest(room)
        self._close(pieces, window)

    def pack(self, least: int) -> None:
        """Fills windows, those of the longest tier first, while more than this number
        of pieces wait."""
        while self.waiting > least:
            tier = TIERS[bisect_left(TIERS, self._longest(WINDOW))]
            self._fill(min(tier, 1 << (self.tokens.bit_length() - 1)))

    def store(self) -> None:
        """Keeps the rows so far in a compact form."""
        names = [c.split()[0] for c in PIECES.split(", ")][:-1]
        rows, self.rows = pd.DataFrame(self.rows, columns=names), []
        self.closed.append(rows.astype({"doc_id": "Int64", "tier": "int32"}))

    def leave(self) -> Iterator[pd.DataFrame]:
        """All rows, their windows dealt to training steps tier by tier, so that steps
        differ by one sequence at most, in all and in each tier."""
        self.store()
        count = len(self.tiers)
        step = np.empty(count, np.int64)
        step[np.argsort(self.tiers, kind="stable")] = np.arange(count) % max(-(-count // STEP_SEQUENCES), 1)
        for rows in self.closed:
            yield rows.assign(step=self.first + step[rows.sequence_id.to_numpy(np.int64) - self.first])


def pack(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row for each piece of a document: doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset, and its window's tier and training step.

    Steps are dealt over all windows of a partition, so its rows, a few hundredths of
    the text's size, leave at its end.

    docs has doc_id and text. Null and empty texts are documents of the end id alone;
    rows that share a doc_id are packed each on its own. The tokenizer file must be
    readable at this path on every executor.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = ByteTokenizer(tokenizer_path)
        packer = Packer(TaskContext.get().partitionId() << 32)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for doc_id, text in zip(batch.doc_id, batch.text, strict=True):
                packer.add(None if pd.isna(doc_id) else int(doc_id), tokenizer.encode(text or "") + end)
                if packer.waiting > 2 * WAITING:
                    packer.pack(WAITING)
            packer.store()
        packer.pack(0)
        yield from packer.leave()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, PIECES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return packed_documents(table(spark, folder, "documents"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """docs packed with the byte-level vocabulary of the folder in TOKENIZER_DIR."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

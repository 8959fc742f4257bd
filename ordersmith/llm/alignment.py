"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both tokenizers say which part of a text a token covers, one in characters, the other in
bytes. These spans are coarse: a token that ends within a character is reported with all of
it or with none. The bytes such tokens stand for put their ends right. Where tokens of both
end together, the text is cut into groups.

Words between single spaces are tokenized alike wherever they stand, so each task keeps
the groups of those it has seen. The links of all documents are then counted once over the
corpus. Of two linked tokens one is the end of the other, so the vocabularies, and
not the corpus, bound the number of different links; their counts are sent to every task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.frames import table, written

#: Words after which a task forgets those it knows, words tokenized at once, and texts.
KEPT_WORDS, LEARNT_WORDS, TEXTS = 300_000, 1_000, 500
SPACE = "▁"
#: A single space between other characters; neither tokenizer joins what it parts.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")

TOKENS = "doc_id long, groups array<struct<start: long, stop: long, a: array<int>, b: array<int>>>"
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, links binary, groups_sha256 string"


def byte_of_symbol() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for: printable Latin-1
    characters for themselves, and those from U+0100 on for the other bytes in order."""
    printable = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def exact_ends(starts: np.ndarray, stops: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end, from reported spans and the number of bytes of each token.

    A span is off if it covers nothing or reaches into the next one. Such a token's end is
    counted back, by the bytes of those between, from the next token whose span is right.
    """
    off = starts == stops
    off[:-1] |= starts[1:] < stops[:-1]
    off[-1:] = False
    right = np.where(off, len(off), np.arange(len(off)))
    right = np.minimum.accumulate(right[::-1])[::-1]
    covered = np.cumsum(sizes)
    return stops[right] - (covered[right] - covered)


class Aligner:
    """Aligns a byte-level vocabulary (a) with a sentence-piece model with byte fallback (b)."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_vocabulary)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_model)
        symbols = byte_of_symbol()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(symbols[c] for c in token) if all(c in symbols for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)
        ]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece reaches over a space, so that words cannot be tokenized on their own")
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # ids in digits with what follows them: within a group and at the end of its side
        self.a_digits, self.b_digits = (
            np.array([[f"{i}," for i in range(len(t))], [f"{i}{end}" for i in range(len(t))]], object)
            for t, end in ((self.a_bytes, "|"), (self.b_bytes, ";"))
        )
        # a link is kept as one number for both of its ids
        self.link = "<u4" if len(self.a_bytes) * len(self.b_bytes) <= 1 << 32 else "<u8"
        self.known: dict[str, tuple | None] = {}

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of both tokenizers over a space and the text; None if the tokens
        of one stand for other bytes."""
        spaced = " " + text
        whole = spaced.encode()
        found = self.a.encode(spaced, add_special_tokens=False)
        pieces = self.b.encode(text, return_type="proto").pieces
        parts = np.array([(p.id, p.begin, p.end) for p in pieces], np.int64).reshape(-1, 3)
        a, b = np.array(found.ids, np.int64), parts[:, 0]
        for ids, held in ((a, self.a_bytes), (b, self.b_bytes)):
            if b"".join([held[i] for i in ids.tolist()]) != whole:
                return None
        spans = np.array(found.offsets, np.int64).reshape(-1, 2)
        if len(whole) > len(spaced):  # from characters to bytes
            first = (np.frombuffer(whole, np.uint8) & 0xC0) != 0x80
            spans = np.append(np.nonzero(first)[0], len(whole))[spans]
        a_ends = exact_ends(spans[:, 0], spans[:, 1], self.a_sizes[a])
        return a, a_ends, b, exact_ends(parts[:, 1] + 1, parts[:, 2] + 1, self.b_sizes[b])

    def groups(self, text: str) -> list[tuple[int, list[int], list[int]]] | None:
        """Byte end, a's ids and b's ids of each group; None as in tokens()."""
        found = self.tokens(text)
        if found is None:
            return None
        a, a_ends, b, b_ends = found
        ends = np.intersect1d(a_ends, b_ends)
        a_parts = np.split(a, np.searchsorted(a_ends, ends, "right"))
        b_parts = np.split(b, np.searchsorted(b_ends, ends, "right"))
        return [(end, i.tolist(), j.tolist()) for end, i, j in zip(ends.tolist(), a_parts, b_parts, strict=False)]

    def _learn(self, words: list[str]) -> None:
        """Tokenizes words as one text and keeps what each of them gives."""
        found = self.tokens(" ".join(words))
        if found is None and len(words) > 1:
            middle = len(words) // 2
            self._learn(words[:middle])
            self._learn(words[middle:])
            return
        if found is None:
            self.known[words[0]] = None
            return
        a, a_ends, b, b_ends = found
        ends = np.intersect1d(a_ends, b_ends)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        a_last, b_last = ends[a_group] == a_ends, ends[b_group] == b_ends
        links = (a[a_last] * len(self.b_bytes) + b[b_last]).astype(self.link)
        # a's tokens of a group, then b's
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        digits = np.concatenate([self.a_digits[a_last.astype(int), a], self.b_digits[b_last.astype(int), b]])[order].tolist()
        word_ends = np.cumsum([1 + len(word.encode()) for word in words])
        stops = [np.searchsorted(e, word_ends, "right").tolist() for e in (a_ends, b_ends, ends)]
        i = j = k = 0
        for word, n_a, n_b, n in zip(words, *stops, strict=True):
            self.known[word] = n_a - i, n_b - j, links[k:n].tobytes(), "".join(digits[i + j : n_a + n_b])
            i, j, k = n_a, n_b, n

    def summaries(self, texts: list[str]) -> Iterator[tuple | None]:
        """For each text the numbers of a's and b's tokens, the codes of its links and its
        groups as text; None as in tokens()."""
        parted = [BETWEEN_WORDS.split(text) for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        new = {word for words in parted for word in words if word not in self.known}
        # white space at the ends of a text is not a single space between words
        plain = sorted(word for word in new if word and word == word.strip())
        for start in range(0, len(plain), LEARNT_WORDS):
            self._learn(plain[start : start + LEARNT_WORDS])
        for word in new.difference(plain):
            self._learn([word])
        for words in parted:
            found = [self.known[word] for word in words]
            if None in found:
                yield None
                continue
            a, b, links, groups = zip(*found, strict=True)
            yield sum(a), sum(b), np.sort(np.frombuffer(b"".join(links), self.link)), "".join(groups)[:-1]


def aligned_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """doc_id and groups of every row of docs (doc_id, text): the bytes of the text, preceded by a
    space, that a group covers, and the ids of both tokenizers. Texts that are null or
    empty, or that a tokenizer doesn't give back unchanged, have no groups."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(byte_vocabulary, piece_model)
        for batch in batches:
            rows = []
            for text in batch.text:
                start, groups = 0, []
                for stop, a, b in (aligner.groups(text) if text else None) or []:
                    groups.append({"start": start, "stop": stop, "a": a, "b": b})
                    start = stop
                rows.append(groups)
            yield pd.DataFrame({"doc_id": batch.doc_id.astype("Int64"), "groups": rows})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, TOKENS)


def _counted(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Numbers of tokens and groups, the links in ascending order, and a digest of the groups."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(byte_vocabulary, piece_model)
        names = [c.split()[0] for c in COUNTED.split(", ")]
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                part, rows = batch[start : start + TEXTS], []
                found = aligner.summaries([text or "" for text in part.text])
                for doc_id, text, summary in zip(part.doc_id, part.text, found, strict=True):
                    if not text or summary is None:
                        rows.append((doc_id, 0, 0, 0, b"", ""))
                        continue
                    n_a, n_b, links, groups = summary
                    rows.append((doc_id, n_a, n_b, len(links), links.tobytes(), hashlib.sha256(groups.encode()).hexdigest()))
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, COUNTED)


def link_strengths(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How the tokens of every document are linked, in numbers.

    One row per row of docs (doc_id, text): doc_id, n_a and n_b tokens, n_groups, n_links (pairs
    of tokens that end together), n_best (links that no other link of their b token outnumbers
    in the corpus), count_sum (how often the links occur in the corpus, added up) and
    groups_sha256, the digest of the groups written as `a1,a2|b1;a3|b2,b3`. Texts without groups, see
    aligned_tokens, have zeros and an empty digest.
    """
    counted = written(_counted(docs, byte_vocabulary, piece_model), "aligned")
    aligner = Aligner(byte_vocabulary, piece_model)
    link, pieces = aligner.link, len(aligner.b_bytes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                links = np.frombuffer(b"".join(batch.links[start : start + TEXTS]), link)
                codes, counts = np.unique(links, return_counts=True)
                yield pd.DataFrame({"code": codes.astype(np.int64), "n": counts})

    corpus = counted.select("links").mapInPandas(count, "code long, n long")
    totals = corpus.groupBy("code").agg(F.sum("n").alias("n")).orderBy("code").toPandas()
    codes, counts = totals.code.to_numpy(np.int64), totals.n.to_numpy(np.int64)
    of_b = codes % pieces
    highest = np.zeros(of_b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, of_b, counts)
    shared = counted.sparkSession.sparkContext.broadcast((codes.astype(link), counts, counts == highest[of_b]))

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, times, best = shared.value
        for batch in batches:
            places = [np.searchsorted(known, np.frombuffer(links, link)) for links in batch]
            yield pd.DataFrame({"n_best": [int(best[p].sum()) for p in places], "count_sum": [int(times[p].sum()) for p in places]})

    strength = F.pandas_udf(judge, "n_best long, count_sum long")
    return counted.withColumn("of", strength("links")).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "of.n_best", "of.count_sum", "groups_sha256"
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The links between the byte-level and the sentence-piece vocabulary of the folder in
    TOKENIZER_DIR over all documents."""
    home = os.environ["TOKENIZER_DIR"]
    return link_strengths(
        table(spark, folder, "documents"), os.path.join(home, "byte_bpe_50k.json"), os.path.join(home, "piece_bpe_32k.model")
    )

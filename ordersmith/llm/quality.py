"""Quality of documents by a factorisation machine.

A document is a few numbers about its structure and metadata and a set of hashed
words. The machine adds a weight for each and an interaction for each pair, where
pairs share low-rank factors; the sum over all pairs is half the difference between
the square of the sum and the sum of squares, so scoring takes linear time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.frames import table
from ordersmith.llm.labels import judged, training_documents

WORD_BUCKETS = 1 << 14
RANK = 8
THRESHOLD = 0.3
EPOCHS, RATE, DECAY = 6, 0.05, 1e-5
#: Words whose buckets a task remembers before it starts anew.
REMEMBERED = 200_000

UPPER, DIGIT = bytes(range(65, 91)), bytes(range(48, 58))
STOPS, MARKS = b".,;:?'\"()-\n", b"!#$%&*+/<=>@[\\]^_`{|}~"
STRUCTURE = ("bias", "repeated", "distinct", "upper", "digits", "stops", "marks", "lines", "length", "stated length")

FEATURES = "label int, structure array<float>, words array<int>"


def structure(raw: bytes, words: list[bytes], n_chars: float | None) -> list[float]:
    """Numbers from 0 to about 1 about a text, in the order of STRUCTURE."""
    size, count = max(len(raw), 1), max(len(words), 1)

    def share(chars: bytes) -> float:
        return (len(raw) - len(raw.translate(None, chars))) / size

    return [
        1.0,
        sum(map(eq, words, islice(words, 1, None))) / count,
        len(set(words)) / count**0.8,
        min(1.0, 2 * share(UPPER)),
        min(1.0, 4 * share(DIGIT)),
        min(1.0, 4 * share(STOPS)),
        min(1.0, 4 * share(MARKS)),
        min(1.0, 10 * raw.count(b"\n") / count),
        math.log1p(count) / 12,
        math.log1p(max(n_chars or 0, 0)) / 15,
    ]


class Reader:
    """Turns texts into structure numbers and the buckets of their distinct words."""

    def __init__(self):
        self._bucket: dict[bytes, int] = {}

    def read(self, text: str | None, n_chars: float | None) -> tuple[list[float], np.ndarray]:
        raw = (text or "").encode()
        words = raw.split()
        distinct = set(words)
        if len(self._bucket) > REMEMBERED:
            self._bucket = {}
        self._bucket.update((w, zlib.crc32(w) % WORD_BUCKETS) for w in distinct if w not in self._bucket)
        buckets = np.fromiter(map(self._bucket.__getitem__, distinct), np.int32, len(distinct))
        return structure(raw, words, None if pd.isna(n_chars) else n_chars), buckets


@dataclass
class FactorisationMachine:
    """Weights and factors; the first rows belong to STRUCTURE, the others to words."""

    weights: np.ndarray
    factors: np.ndarray

    def margin(self, numbers: np.ndarray, words: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
        """The score before the logistic function, with the active rows, their values
        and the factor sums that the gradient needs."""
        rows = np.concatenate([np.arange(len(STRUCTURE)), len(STRUCTURE) + words])
        values = np.concatenate([numbers, np.full(len(words), 1 / math.sqrt(max(len(words), 1)))])
        scaled = self.factors[rows] * values[:, None]
        total = scaled.sum(axis=0)
        pairs = 0.5 * float(total @ total - (scaled * scaled).sum())
        return float(self.weights[rows] @ values) + pairs, rows, values, total

    def score(self, numbers: list[float], words: np.ndarray) -> float:
        margin = self.margin(np.array(numbers), words)[0]
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, margin))))


def fit(labels: np.ndarray, numbers: list[np.ndarray], words: list[np.ndarray]) -> FactorisationMachine:
    """Logistic loss, gradient steps scaled by each weight's past gradients."""
    random = np.random.default_rng(1)
    size = len(STRUCTURE) + WORD_BUCKETS
    machine = FactorisationMachine(np.zeros(size), random.normal(0, 0.05, (size, RANK)))
    seen_w, seen_f = np.full(size, 1e-2), np.full((size, RANK), 1e-2)
    for _ in range(EPOCHS):
        for i in random.permutation(len(labels)):
            margin, rows, values, total = machine.margin(numbers[i], words[i])
            slope = 1 / (1 + math.exp(-max(-30.0, min(30.0, margin)))) - labels[i]
            own = machine.factors[rows]
            step_w = slope * values + DECAY * machine.weights[rows]
            step_f = slope * values[:, None] * (total - own * values[:, None]) + DECAY * own
            seen_w[rows] += step_w**2
            seen_f[rows] += step_f**2
            machine.weights[rows] -= RATE * step_w / np.sqrt(seen_w[rows])
            machine.factors[rows] -= RATE * step_f / np.sqrt(seen_f[rows])
    return machine


def train(labelled: DataFrame) -> FactorisationMachine:
    """Fits the machine to rows of text, n_chars and label. They are read where they lie;
    their numbers and buckets come to the driver, so the caller bounds their count."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader()
        for batch in batches:
            rows = [reader.read(t, n) for t, n in zip(batch.text, batch.n_chars, strict=True)]
            yield pd.DataFrame(
                {"label": batch.label, "structure": [r[0] for r in rows], "words": [r[1] for r in rows]}
            )

    rows = labelled.select("text", F.col("n_chars").cast("double"), "label").mapInPandas(read, FEATURES).toPandas()
    rows = rows.sort_values("label", kind="stable")
    numbers = [np.array(x, float) for x in rows.structure]
    return fit(rows.label.to_numpy(), numbers, [np.array(x, np.int64) for x in rows.words])


def quality_score(machine: FactorisationMachine, text: Column, n_chars: Column) -> Column:
    """Probability from 0 to 1 that a text is good. Null texts count as empty; an unknown
    length counts as 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        reader = Reader()
        for texts, lengths in batches:
            yield pd.Series(
                [machine.score(*reader.read(t, n)) for t, n in zip(texts, lengths, strict=True)], dtype="float64"
            )

    return score(text, n_chars.cast("double"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    machine = train(training_documents(spark, folder, "quality"))
    return judged(table(spark, folder, "documents"), quality_score(machine, F.col("text"), F.col("n_chars")), THRESHOLD)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of docs that the machine, trained on the folder's labels, doesn't reject."""
    machine = train(training_documents(spark, folder, "quality"))
    return docs.where(quality_score(machine, docs["text"], docs["n_chars"]) >= THRESHOLD)

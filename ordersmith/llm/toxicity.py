"""Toxicity of documents by a string-kernel support vector machine.

Two strings are alike as far as they share subsequences of ORDER letters; each letter
skipped inside one lowers its part, so an insult still matches with letters or marks
put into it. The kernel is approximated from landmark strings (Nyström), in which
a linear machine is trained. Its weights fold back into one table by subsequence, so a
word is scored by lookups. The worst word decides about a text.

Labels are known for whole texts only. The words that make one toxic are those that
toxic texts use in many different sentences, far more often than their share of all sentences;
a wrong label or a clean text that quotes an insult doesn't hide it. Copies of a text repeat its
sentences and so prove nothing.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.frames import table
from ordersmith.llm.labels import judged, training_documents

ORDER, SPAN, GAP_FACTOR = 3, 6, 0.6
#: Letters are numbered below LETTERS: a to z, then where a word starts and ends, then all others.
LETTERS = 48
START, END, OTHERS = 27, 28, 29
#: Longer words are scored in pieces of WIDTH letters that overlap by half.
WIDTH = 24
LANDMARKS = 160
CLEAN_WORDS = 15_000
#: Sightings of a clean word that count in training at most.
MOST_SEEN = 50
#: Clean words, the worst first, that are added where the machine still takes them for insults.
CORRECTIONS = 2_000
PENALTY = 10.0
#: The score is 0.5 at MIDDLE; insults in training lie at 1 or more, clean words at -1 or less.
STEEPNESS, MIDDLE = 6.0, 0.4
THRESHOLD = 0.5
#: Chance at which a harmless word may be taken for an insult in training.
CHANCE = 0.01
STEM = 4
#: Words whose scores a task remembers before it starts anew, and texts it reads at once.
REMEMBERED, TEXTS = 200_000, 32

COUNTS = "word binary, before binary, label int"
#: Marks that may be put into a word; they are dropped.
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SPACED = re.compile(rb"(?<!\S)(?:\w\s+){2,}\w(?!\S)")
STEPS = [(0, *later) for later in combinations(range(1, SPAN), ORDER - 1)]


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without marks, in UTF-8."""
    return (text or "").lower().encode().translate(None, MARKS).split()


def pieces_of(text: str | None) -> set[bytes]:
    """Distinct words, and letters written apart as one word."""
    words = words_of(text)
    found = set(words)
    if sum(len(w) == 1 for w in found) >= ORDER:
        found.update(m[0].replace(b" ", b"") for m in SPACED.finditer(b" ".join(words)))
    return found


def _letter(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else OTHERS + ord(c) % (LETTERS - OTHERS)


def _codes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letters as numbers below LETTERS, 0 behind the end, and the word of each row."""
    rows, owner = [], []
    for i, word in enumerate(words):
        letters = [START, *map(_letter, word.decode("utf-8", "replace")), END]
        for at in range(0, max(len(letters) - WIDTH // 2, 1), WIDTH // 2):
            rows.append(bytes(letters[at : at + WIDTH]).ljust(WIDTH + SPAN, b"\0"))
            owner.append(i)
    return np.frombuffer(b"".join(rows), np.uint8).reshape(-1, WIDTH + SPAN).astype(np.int32), np.array(owner, int)


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each way to skip letters, the subsequence at every position and its factor;
    0 where the word has ended."""
    for step in STEPS:
        number = np.zeros((len(codes), WIDTH), np.int32)
        for offset in step:
            number = number * LETTERS + codes[:, offset : offset + WIDTH]
        number[codes[:, step[-1] : step[-1] + WIDTH] == 0] = 0
        yield number, GAP_FACTOR ** (step[-1] - ORDER + 1)


def _scale(codes: np.ndarray) -> np.ndarray:
    """Makes long and short words comparable."""
    length = (codes > 0).sum(axis=1)
    total = sum(GAP_FACTOR ** (2 * (s[-1] - ORDER + 1)) * np.maximum(length - s[-1], 0) for s in STEPS)
    return 1 / np.sqrt(np.maximum(total, 1))


@dataclass
class StringMachine:
    """The weight of every subsequence, and the bias."""

    weights: np.ndarray
    bias: float

    def margins(self, words: list[bytes]) -> np.ndarray:
        """Above 0 for insults; long words by their worst piece."""
        codes, owner = _codes(words)
        sums = np.zeros(len(codes))
        for number, factor in _subsequences(codes):
            sums += factor * self.weights[number].sum(axis=1)
        worst = np.full(len(words), -np.inf)
        np.maximum.at(worst, owner, sums * _scale(codes) + self.bias)
        return worst


class Landmarks:
    """The kernel between words and landmark words."""

    def __init__(self, words: list[bytes]):
        codes, owner = _codes(words)
        self.table = np.zeros((LETTERS**ORDER, len(words)), np.float32)
        scale = _scale(codes)
        for number, factor in _subsequences(codes):
            np.add.at(self.table, (number, owner[:, None]), (factor * scale)[:, None])
        self.table[0] = 0
        inner = self.table.T @ self.table
        size, axes = np.linalg.eigh(inner.astype(float))
        keep = size > 1e-4 * size.max()
        self.root = axes[:, keep] / np.sqrt(size[keep])

    def features(self, words: list[bytes]) -> np.ndarray:
        codes, owner = _codes(words)
        sums = np.zeros((len(codes), self.table.shape[1]), np.float32)
        for number, factor in _subsequences(codes):
            for at in range(WIDTH):
                live = np.flatnonzero(number[:, at])
                sums[live] += np.float32(factor) * self.table[number[live, at]]
        first = np.searchsorted(owner, np.arange(len(words)))
        return (sums * _scale(codes)[:, None].astype(np.float32))[first] @ self.root


def _with_insertions(words: list[bytes], random: np.random.Generator) -> list[bytes]:
    """Each word with a letter put into it, to train for such disguise."""
    cut = [int(random.integers(1, max(len(w), 2))) for w in words]
    return [w[:c] + bytes([97 + int(random.integers(26))]) + w[c:] for w, c in zip(words, cut, strict=True)]


def fit(insults: list[bytes], seen: dict[bytes, int]) -> StringMachine:
    """A squared-hinge machine. seen holds clean words and how often each was met, which is
    what an error on it costs; those that the machine takes for insults join its training."""
    clean = list(seen)
    random = np.random.default_rng(1)
    if not insults or not clean:
        return StringMachine(np.zeros(LETTERS**ORDER), -1.0)

    def pick(words: list[bytes], n: int) -> list[bytes]:
        return [words[i] for i in random.permutation(len(words))[:n]]

    stems = pd.Series([_stem(w) for w in insults])
    by_stem = np.argsort(stems.groupby(stems).cumcount(), kind="stable")  # one of each stem comes first
    landmarks = Landmarks([insults[i] for i in by_stem[: LANDMARKS // 2]] + pick(clean, LANDMARKS // 2))
    toxic = insults + _with_insertions(insults, random)
    rare = (1 / stems.map(stems.value_counts()).to_numpy()).tolist() * 2
    others = pick(clean, CLEAN_WORDS)
    chosen = landmarks.features(others)
    positive = landmarks.features(toxic)
    for _ in range(3):
        inputs = np.vstack([positive, chosen])
        inputs = np.hstack([inputs, np.ones((len(inputs), 1))])
        sign = np.repeat([1.0, -1.0], [len(toxic), len(chosen)])
        harm = np.array([min(seen[w], MOST_SEEN) for w in others], float)
        cost = PENALTY * np.concatenate([np.array(rare) * len(chosen) / sum(rare) / 10, harm])
        weights = np.zeros(inputs.shape[1])
        for _ in range(25):
            active = sign * (inputs @ weights) < 1
            own = inputs[active] * cost[active, None]
            new = np.linalg.solve(own.T @ inputs[active] + np.eye(len(weights)), own.T @ sign[active])
            if np.allclose(new, weights, atol=1e-6):
                break
            weights = new
        folded = landmarks.table @ (landmarks.root @ weights[:-1]).astype(np.float32)
        machine = StringMachine(folded.astype(float), float(weights[-1]))
        parts = [clean[at : at + CLEAN_WORDS] for at in range(0, len(clean), CLEAN_WORDS)]
        margin = np.concatenate([machine.margins(part) for part in parts])
        wrong = [clean[i] for i in np.argsort(-margin)[:CORRECTIONS] if margin[i] > -0.5]
        if not wrong:
            break
        others += wrong
        chosen = np.vstack([chosen, landmarks.features(wrong)])
    return machine


def _stem(word: bytes) -> bytes:
    return word[:STEM]


def _excess(counts: pd.DataFrame, share) -> pd.Series:
    """Chernoff's bound, as a negative logarithm, of the chance that words of this toxic
    share are toxic as often as counted, for those that are so more often."""
    own = counts.toxic / (counts.toxic + counts.clean)
    bound = counts.toxic * np.log(own.clip(lower=1e-9) / share)
    bound += counts.clean * np.log((1 - own).clip(lower=1e-9) / (1 - share))
    return bound.where(own > share, 0.0)


def insult_words(counts: pd.DataFrame) -> list[bytes]:
    """Words (word, toxic, clean: different contexts in toxic and clean texts) that are mostly
    toxic, too often for chance, alone or with all words of their stem."""
    share = counts.toxic.sum() / max(counts.toxic.sum() + counts.clean.sum(), 1)
    if not 0 < share < 1:
        return []
    middle = (1 + share) / 2
    least = math.log(len(counts) / CHANCE)
    mostly = counts.toxic / (counts.toxic + counts.clean) > middle
    often = (_excess(counts, share) >= least) & (counts.toxic >= 3)
    stems = counts.groupby(counts.word.map(_stem))[["toxic", "clean"]].transform("sum")
    # one toxic text can inflect a harmless subject many times, so a stem that clean texts
    # use too has to be mostly toxic beyond chance
    by_stem = (_excess(stems, np.where(stems.clean == 0, share, middle)) >= least) & (stems.toxic >= 3)
    return sorted(counts.word[mostly & (often | by_stem)])


def train(labelled: DataFrame) -> StringMachine:
    """Fits the machine to rows of text and label (1: toxic). Counts of their words
    come to the driver, so the caller bounds the number of rows."""

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for text, label in zip(batch.text, batch.label, strict=True):
                words = words_of(text)
                pairs = zip([b"", *words], words, strict=False)
                found.update((w, before, label) for before, w in pairs if len(w) >= ORDER)
            yield pd.DataFrame(sorted(found), columns=["word", "before", "label"])

    seen = labelled.select("text", "label").mapInPandas(contexts, COUNTS)
    # a word's copies within copied texts follow the same word
    counts = seen.distinct().groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    counts = counts.toPandas()
    counts = counts.assign(word=counts.word.map(bytes)).sort_values("word", ignore_index=True)
    insults = insult_words(counts)
    clean = counts[(counts.clean > 0) & ~counts.word.isin(insults)]
    return fit(insults, dict(zip(clean.word, clean.clean.tolist(), strict=True)))


def toxicity_score(machine: StringMachine, text: Column) -> Column:
    """From 0 to 1, the higher the likelier toxic. Null, empty and blank texts get about 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, float] = {}
        for texts in batches:
            worst: list[float] = []
            for at in range(0, len(texts), TEXTS):
                parts = [pieces_of(t) for t in texts[at : at + TEXTS]]
                if len(known) > REMEMBERED:
                    known = {}
                new = list({w for words in parts for w in words if w not in known})
                if new:
                    known.update(zip(new, machine.margins(new).tolist(), strict=True))
                worst += [max(map(known.__getitem__, words), default=-math.inf) for words in parts]
            yield pd.Series([1 / (1 + math.exp(min(STEEPNESS * (MIDDLE - w), 700.0))) for w in worst], dtype="float64")

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    machine = train(training_documents(spark, folder, "toxic"))
    return judged(table(spark, folder, "documents"), toxicity_score(machine, F.col("text")), THRESHOLD)

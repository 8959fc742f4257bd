"""Mixing sources to target weights without sorting documents.

Each source gets a budget of words. Documents carry a hash; words are summed by
source and hash bucket, the bucket in which a source's budget runs out is found
from running sums, and only that bucket is summed again on finer hash digits.
What remains is a hash threshold per source, with further ones for documents small
enough for the words still missing, and taking the mix is a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.llm.frames import WORD, lookup, table, written

#: Hash digits of DIGIT_BITS bits each are refined one after the other.
DIGIT_BITS = 10
DIGITS = 4
#: No document is taken more often than this.
MAX_COPIES = 3
#: Share of a source's budget that may stay open, and the most rules to close it.
TOLERANCE = 0.002
RULES = 5
LARGEST = 2**62
SEED = 7


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def budgets(sizes: dict[str | None, int], weights: dict[str | None, float]) -> dict[str | None, float]:
    """Shares all words out by weight, at most MAX_COPIES times a source's own;
    what a full source cannot take goes to the others by weight."""
    target = {s: 0.0 for s in sizes}
    open_sources = {s for s, n in sizes.items() if n > 0 and weights.get(s, 0) > 0}
    left = float(sum(sizes.values()))
    while open_sources and left > 0:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] >= MAX_COPIES * sizes[s]}
        if not full:
            return target | {s: unit * weights[s] for s in open_sources}
        for s in full:
            target[s] = float(MAX_COPIES * sizes[s])
            left -= target[s]
        open_sources -= full
    return target


def cyclic_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, ... for the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(i % 3 + 1) for i, s in enumerate(ordered)}


def _hash(doc_id: Column) -> Column:
    return F.xxhash64(F.lit(SEED), doc_id)


def _prefix(number: Column, level: int) -> Column:
    """The first level + 1 digits of a hash as one number."""
    return F.shiftrightunsigned(number, 64 - DIGIT_BITS * (level + 1))


def _runs_out(sized: DataFrame, open_sources: list[tuple]) -> dict[str | None, tuple[int, float]]:
    """For each (source, words to take, hash start, largest size) the hash prefix at which
    the words run out, and the words still to take there.

    At most 2 ** DIGIT_BITS sums per source exist at any level. A level sums only the
    bucket in which the one before ran out, and none follows for a source once that is one
    document or all its documents fit.
    """
    found: dict[str | None, tuple[int, float]] = {}
    state = [(source, float(words), 0, start, size) for source, words, start, size in open_sources]
    running = Window.partitionBy("source").orderBy("digit")
    for level in range(DIGITS):
        edges = sized.sparkSession.createDataFrame(
            state, "edge_source string, rest double, prefix long, start long, largest long"
        )
        inside = sized.join(lookup(edges, len(state)), F.col("source").eqNullSafe(F.col("edge_source"))).where(
            (F.col("size") <= F.col("largest")) & (_prefix(F.col("hash"), DIGITS - 1) >= F.col("start"))
        )
        if level:
            inside = inside.where(_prefix(F.col("hash"), level - 1) == F.col("prefix"))
        digit = _prefix(F.col("hash"), level).bitwiseAND((1 << DIGIT_BITS) - 1)
        sums = inside.groupBy("source", "prefix", "rest", "start", "largest", digit.alias("digit")).agg(
            F.sum("size").alias("words"), F.count(F.lit(1)).alias("documents")
        )
        before = F.sum("words").over(running) - F.col("words")
        reached = sums.select("*", before.alias("before")).where(F.col("before") <= F.col("rest"))
        edge = reached.groupBy("source").agg(F.max_by(F.struct(*reached.columns[1:]), "digit").alias("e"))
        state, unread = [], DIGIT_BITS * (DIGITS - 1 - level)
        for source, e in edge.collect():  # one row per source
            prefix, left = (e.prefix << DIGIT_BITS) + e.digit, e.rest - e.before
            if e.words <= left:  # the last bucket fits whole
                found[source] = ((prefix + 1) << unread, left - e.words)
                continue
            found[source] = (max(prefix << unread, e.start), left)  # what lies before the start is taken already
            if e.documents > 1:
                state.append((source, left, prefix, e.start, e.largest))
        if not state:
            break
    return found


def _thresholds(sized: DataFrame, rest: dict[str | None, float]) -> dict[str | None, list[tuple[int, int]]]:
    """Nested rules (hash prefix, size) for each source: a document is taken if its
    hash is below and its size not above those of one rule.

    The first rule takes any size. While the words still missing are more than
    TOLERANCE of the budget, the next one goes on with documents that fit them.
    """
    rules: dict[str | None, list[tuple[int, int]]] = {source: [] for source in rest}
    open_sources = [(source, words, 0, LARGEST) for source, words in rest.items() if words >= 1]
    for _ in range(RULES):
        if not open_sources:
            break
        found = _runs_out(sized, open_sources)
        for source, _, _, largest in open_sources:
            if source in found:
                rules[source].append((found[source][0], largest))
        open_sources = [
            (source, left, prefix, int(left))
            for source, (prefix, left) in found.items()
            if left >= 1 and left > TOLERANCE * rest[source]
        ]
    return rules


def mix_plan(sized: DataFrame, weights) -> DataFrame:
    """One row per source: its words, its target, how often it is taken whole and
    by which rules its documents are taken once more."""
    spark = sized.sparkSession
    totals = {r.source: r.words for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    target = budgets(totals, weights(list(totals)))
    whole = {s: min(int(target[s] // n), MAX_COPIES) if n else 0 for s, n in totals.items()}
    rules = _thresholds(sized, {s: target[s] - whole[s] * n for s, n in totals.items() if whole[s] < MAX_COPIES})
    rows = [(s, n, target[s], whole[s], rules.get(s, [])) for s, n in totals.items()]
    plan = spark.createDataFrame(
        rows,
        "mix_source string, source_size long, target double, whole int, "
        "rules array<struct<below:long,largest:long>>",
    )
    return lookup(plan, len(rows))


def _sized(docs: DataFrame) -> DataFrame:
    doc_id = F.col("doc_id")
    sized = docs.select(doc_id, "source", word_count(F.col("text")).alias("size"), _hash(doc_id).alias("hash"))
    return written(sized, "mix-sizes")


def _copies(plan: DataFrame, number: Column, size: Column) -> Column:
    prefix = _prefix(number, DIGITS - 1)
    once_more = F.exists(plan["rules"], lambda r: (prefix < r["below"]) & (size <= r["largest"]))
    return plan["whole"] + once_more.cast("int")


def mix(docs: DataFrame, weights=cyclic_weights) -> DataFrame:
    """How often the mix takes each document.

    docs has doc_id, source and text; the result has one row for each of its rows:
    doc_id, source, size, source_size, target and copies. weights gives each source
    of a list its weight. Null texts have no words. The same rows always give the
    same mix, and rows that share a doc_id are taken equally often.
    """
    sized = _sized(docs)
    plan = mix_plan(sized, weights)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("mix_source"))).select(
        "doc_id", "source", "size", "source_size", "target", _copies(plan, F.col("hash"), F.col("size")).alias("copies")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes of every document, with its source's size and target."""
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", taken, "source", "copies"
    )


def mixed_documents(docs: DataFrame, weights=cyclic_weights) -> DataFrame:
    """The rows of docs, each as often as the mix takes it."""
    plan = mix_plan(_sized(docs), weights)
    chosen = docs.join(plan, docs["source"].eqNullSafe(plan["mix_source"]))
    copy = F.explode(F.array_repeat(F.lit(0), _copies(plan, _hash(docs["doc_id"]), word_count(docs["text"]))))
    return chosen.select(*[docs[c] for c in docs.columns], copy.alias("mix_copy")).drop("mix_copy")

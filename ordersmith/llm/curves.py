"""Approximate search of the vectors with the largest inner products, along space-filling curves.

Vectors are projected to a few dimensions, shifted, and put in the order of a Hilbert curve, so
that near ones tend to have near keys. Several curves, each with a projection and shift of
its own, make up for the places where one curve parts neighbours. Spark range-partitions
every order into blocks. A query is compared with all vectors of its own block and of
those around it, on every curve, and the best of all curves are kept. The window widens in
steps, each twice as wide as the one before, and a block sends on only vectors that
beat the best ones so far, so that what is merged hardly grows with the window.

How many blocks around its own a query needs depends on the data: little where vectors
cluster, nearly all where they point everywhere alike. It is measured: a bounded sample
of queries is compared with all vectors, and the window is made as wide as their true
neighbours ask for.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersmith.llm.frames import table, written

CURVES = 3
#: Projected dimensions of a curve and bits of each; together at most 62.
DIMENSIONS, BITS = 6, 10
#: Vectors of a block, and queries that meet it in one task.
BLOCK, QUERY_BLOCK = 4_096, 4_096
#: Vectors that the projections are fitted on, and queries that the window is measured with.
SAMPLE, TRIALS = 2_000, 200
#: Share of the true neighbours that the window must hold.
RECALL = 0.96

FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """vec_id and vector (doubles) of rows with an id and a vector that is neither null nor
    zero nor holds null or non-finite components."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists(v, lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & finite & some).select(F.col("vec_id").cast("long"), v.alias("vector"))


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of cells (rows of whole numbers below 2**bits).

    Coordinates are turned and mirrored from the highest bit down, so that each
    sub-cube is entered where the one before was left; their Gray code is the position.
    """
    x = cells.astype(np.int64).T.copy()
    size = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(size):
            high = (x[axis] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(high, low, swap)
            x[axis] ^= swap
    for axis in range(1, size):
        x[axis] ^= x[axis - 1]
    mirrored = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        mirrored ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= mirrored
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(size):
            key = (key << 1) | ((x[axis] >> bit) & 1)
    return key


class Curves:
    """The projections and shifts of all curves, fitted on a sample of vectors.

    Inner products ask for long vectors in the right direction. One more component, which
    fills every candidate up to the longest one's length and is zero for queries, turns
    the largest product into the smallest distance.
    """

    def __init__(self, sample: np.ndarray, longest: float, count: int = CURVES, seed: int = 7):
        random = np.random.default_rng(seed)
        self.longest = longest
        points = self.points(sample, np.zeros(len(sample), bool))
        centred = points - points.mean(axis=0)
        self.curves = []
        for _ in range(count):
            # random mixtures of vectors lean towards the directions in which they differ most
            mixtures = centred.T @ random.standard_normal((len(centred), DIMENSIONS))
            axes = np.linalg.qr(mixtures)[0]
            spread = (centred @ axes).std(axis=0) + 1e-12
            middle = points.mean(axis=0) @ axes
            self.curves.append((axes, middle, spread, random.uniform(-0.5, 0.5, axes.shape[1])))

    def points(self, vectors: np.ndarray, asks: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, np.where(asks, 0, rest)])

    def keys(self, vectors: np.ndarray, asks: np.ndarray) -> np.ndarray:
        """The key of every vector on every curve. Cells reach three spreads from the middle."""
        points, top = self.points(vectors, asks), (1 << BITS) - 1
        keys = []
        for axes, middle, spread, shift in self.curves:
            unit = ((points @ axes - middle) / spread + shift) / 7 + 0.5
            keys.append(hilbert_keys(np.clip(unit * top, 0, top).astype(np.int64), BITS))
        return np.column_stack(keys)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.to_list(), dtype=float)


def best(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of each query but itself, ties to the smaller vec_id. Queries may have
    a score, least, that others found before surpass."""
    floor = queries.least.fillna(-np.inf).to_numpy() if "least" in queries else np.full(len(queries), -np.inf)
    own, others = _matrix(queries.vector), _matrix(candidates.vector)
    ids, asked = candidates.vec_id.to_numpy(np.int64), queries.vec_id.to_numpy(np.int64)
    found = []
    for start in range(0, len(own), 256):
        scores = own[start : start + 256] @ others.T
        scores[asked[start : start + 256, None] == ids] = -np.inf
        keep = min(k, len(ids))
        least = np.partition(scores, len(ids) - keep, axis=1)[:, len(ids) - keep]
        least = np.maximum(least, floor[start : start + 256])
        # rounding depends on the place in the matrix: take what may tie, then score it alike
        slack = np.where(np.isfinite(least), 1e-9 * (1 + np.abs(least)), 0)
        near = np.isfinite(scores) & (scores >= (least - slack)[:, None])
        q, c = np.nonzero(near)
        exact = (own[start + q] * others[c]).sum(axis=1)
        order = np.lexsort((ids[c], -exact, q))
        q, c, exact = q[order], c[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        top = rank < k
        found.append(pd.DataFrame({"query_id": asked[start + q[top]], "vec_id": ids[c[top]], "score": exact[top]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def ranked(found: DataFrame, k: int) -> DataFrame:
    """query_id, rank from 1, vec_id and score of the k best of each query."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_neighbours(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The true neighbours of a few queries, which every task compares with its candidates."""
    asked = queries.select("vec_id", "vector").toPandas()

    def compare(batches):
        for batch in batches:
            if len(asked) and len(batch):
                yield best(asked, batch, k)

    return ranked(candidates.select("vec_id", "vector").mapInPandas(compare, FOUND), k)


def _placed(rows: DataFrame, curves: Curves) -> DataFrame:
    """Every row on every curve with the block that holds it: vec_id, vector, asks, curve, block."""

    @F.pandas_udf("array<long>")
    def keys(vector: pd.Series, asks: pd.Series) -> pd.Series:
        return pd.Series(list(curves.keys(_matrix(vector), asks.to_numpy(bool))) if len(vector) else [], dtype=object)

    blocks = rows.count() * len(curves.curves) // BLOCK + 1
    spread = rows.select("vec_id", "vector", "asks", F.posexplode(keys("vector", "asks")).alias("curve", "key"))
    in_order = spread.repartitionByRange(blocks, "curve", "key", "vec_id")
    placed = in_order.select("vec_id", "vector", "asks", "curve", F.spark_partition_id().alias("block"))
    return written(placed, "curve-blocks")


def _reach(placed: DataFrame, candidates: DataFrame, k: int, recall: float) -> int:
    """Blocks on either side of a query's own that hold this share of the true neighbours
    of TRIALS queries on at least one curve."""
    first = placed.where("asks and curve = 0").orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRIALS)
    trials = first.select("vec_id", "vector")
    true = exact_neighbours(trials, candidates, k)
    asks = placed.where("asks").select(F.col("vec_id").alias("query_id"), "curve", F.col("block").alias("at"))
    held = placed.where("not asks").select("vec_id", "curve", "block")
    apart = true.join(asks, "query_id").join(held, ["vec_id", "curve"]).groupBy("query_id", "vec_id")
    apart = apart.agg(F.min(F.abs(F.col("at") - F.col("block"))).alias("apart"))
    return math.ceil(apart.agg(F.percentile("apart", F.lit(recall))).first()[0] or 0)


def nearest(
    candidates: DataFrame, queries: DataFrame, k: int, recall: float = RECALL, count: int = CURVES
) -> DataFrame:
    """The k candidates found nearest to each query: query_id, rank, vec_id, score.

    Both frames have vec_id and vector, as usable() gives them, all of one length; ids are unique within each. A
    candidate with a query's own id is left out. Ties go to the smaller vec_id. A
    vector that very many candidates share is compared by its smallest ids only, as no
    others can be among the nearest. An empty side gives an empty result.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = candidates.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    rows = distinct.select("vec_id", "vector", F.lit(False).alias("asks"))
    rows = written(rows.union(queries.select("vec_id", "vector", F.lit(True))), "curve-vectors")
    held = rows.where("not asks")
    longest = held.agg(F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))).first()[0]
    sample = held.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()
    if sample.empty:
        return ranked(held.sparkSession.createDataFrame([], FOUND), k)
    placed = _placed(rows, Curves(_matrix(sample.vector), longest, count))
    reach = _reach(placed, held, k, recall)

    sizes = placed.groupBy("asks").count()
    asked = {r.asks: r["count"] for r in sizes.collect()}.get(True, 0)
    blocks = placed.agg(F.max("block")).first()[0] + 1
    found, low = None, 0
    while low <= reach:
        high = min(max(2 * low - 1, low), reach)
        ring = [n for n in range(-high, high + 1) if abs(n) >= low]
        parts = math.ceil(asked / blocks * len(ring) / QUERY_BLOCK) or 1
        more = _ring(placed, found, ring, blocks, parts, k)
        merged = (more if found is None else more.union(found.select("query_id", "vec_id", "score"))).distinct()
        found = written(ranked(merged, k), "curve-neighbours")
        low = high + 1
    return found


def _ring(placed: DataFrame, found: DataFrame | None, ring: list[int], blocks: int, parts: int, k: int) -> DataFrame:
    """The best of the blocks this far from each query's own that may be among the k best of all."""
    part: Column = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
    around = F.explode(F.array(*[F.col("block") + n for n in ring])).alias("block")
    asks = placed.where("asks").withColumn("least", F.lit(None).cast("double"))
    if found is not None:
        kth = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "score")
        asks = placed.where("asks").join(kth, "vec_id", "left").withColumnRenamed("score", "least")
    asking = asks.select("vec_id", "vector", "least", "curve", part, around)
    # both sides come from one table: new columns tell them apart
    asking = asking.where((F.col("block") >= 0) & (F.col("block") < blocks)).toDF(*asking.columns)
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    offered = placed.where("not asks").select("vec_id", "vector", "curve", "block", every)

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return best(left, right, k) if len(left) and len(right) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["curve", "block", "part"]
    return asking.groupBy(keys).cogroup(offered.groupBy(keys)).applyInPandas(compare, FOUND)


def neighbours_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors found with the largest inner products for every twentieth vector id."""
    vectors = usable(table(spark, folder, "embeddings"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)

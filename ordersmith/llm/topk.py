"""Exact search of the vectors with the largest inner products.

Queries and candidates are dealt into blocks. Each pair of blocks is searched in one
task by a cover tree over either side: a pair of nodes is left out if its best
possible product, from the nodes' centres and covering radii, is below the worst
kth score of the node's queries. The best of all blocks are merged by query.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordersmith.llm.frames import table, written

SCALE = 256
QUERY_BLOCK, CANDIDATE_BLOCK = 4_000, 40_000
LEAF, BRANCHES = 128, 16

FOUND = "query_id long, vec_id long, score long"


@dataclass
class Node:
    """Rows of a block with the vector at their centre and its covering radius."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def __post_init__(self):
        self.norm = float(np.sqrt(self.centre @ self.centre))


def cover_tree(
    vectors: np.ndarray, copies: int | None = None, rows: np.ndarray | None = None, centre: int | None = None
) -> Node:
    """A tree whose nodes cover their rows. Children have centres far from each other,
    each the row farthest from those before, until half the parent's radius covers.
    copies keeps so many rows, the first ones, of vectors that are all equal."""
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = int(rows[0]) if centre is None else centre
    own = vectors[rows]
    far = np.sqrt(((own - vectors[centre]) ** 2).sum(axis=1))
    node = Node(rows if far.any() else rows[:copies], vectors[centre], float(far.max()))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    centres, nearest = [centre], np.zeros(len(rows), int)
    while len(centres) < BRANCHES and far.max() > node.radius / 2:
        centres.append(int(rows[far.argmax()]))
        distance = np.sqrt(((own - vectors[centres[-1]]) ** 2).sum(axis=1))
        closer = distance < far
        nearest[closer], far = len(centres) - 1, np.minimum(far, distance)
    node.children = [cover_tree(vectors, copies, rows[nearest == i], c) for i, c in enumerate(centres)]
    return node


class Search:
    """The k best candidates of each query of a block, its own row left out."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.vectors, self.ids, self.k = queries, query_ids, vectors, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        # a first bound of each kth score; one more, as the query itself may be among them
        sample = np.sort(queries @ vectors[: 4 * LEAF].T, axis=1)
        self.floor = sample[:, -k - 1] if sample.shape[1] > k else np.full(len(queries), -np.inf)

    def run(self, queries: Node, candidates: Node) -> None:
        self._visit(queries, [candidates])

    def _worst(self, queries: Node) -> float:
        return float(np.maximum(self.scores[queries.rows, -1], self.floor[queries.rows]).min())

    def _bounds(self, queries: Node, nodes: list[Node]) -> np.ndarray:
        centres = np.array([n.centre for n in nodes])
        radius, norm = np.array([n.radius for n in nodes]), np.array([n.norm for n in nodes])
        return centres @ queries.centre + queries.radius * norm + (queries.norm + queries.radius) * radius + 1e-3

    def _visit(self, queries: Node, nodes: list[Node]) -> None:
        """Goes down whichever side is wider, best bound first."""
        bounds = self._bounds(queries, nodes)
        for at in np.argsort(-bounds, kind="stable"):
            node = nodes[at]
            if bounds[at] < self._worst(queries):
                break
            if queries.children and (not node.children or queries.radius >= node.radius):
                for child in queries.children:
                    self._visit(child, [node])
            elif node.children:
                self._visit(queries, node.children)
            else:
                self._compare(queries.rows, node.rows)

    def _compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        scores = self.queries[rows] @ self.vectors[others].T
        scores[self.query_ids[rows][:, None] == self.ids[others][None, :]] = -np.inf
        least = np.maximum(self.scores[rows, -1], self.floor[rows])
        row, other = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        if not len(row):
            return
        touched = np.unique(row)
        asked = np.concatenate([np.repeat(touched, self.k), row])
        score = np.concatenate([self.scores[rows[touched]].ravel(), scores[row, other]])
        found = np.concatenate([self.found[rows[touched]].ravel(), self.ids[others][other]])
        order = np.lexsort((found, -score, asked))
        first = np.searchsorted(asked[order], touched)
        best = order[first[:, None] + np.arange(self.k)]
        self.scores[rows[touched]], self.found[rows[touched]] = score[best], found[best]


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    full = np.zeros((len(column), width))
    for row, vector in zip(full, column, strict=True):
        row[: len(vector)] = vector
    return full


def quantised(vector: Column) -> Column:
    """Each component x as floor(SCALE * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True))


def _own(blocks: int) -> Column:
    """The block of a row."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")


def _all(blocks: int) -> Column:
    """A row for each block of the other side."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank,
    vec_id, score; ties go to the smaller vec_id.

    Both sides have vec_id and vector, an array of integers. A query's own vec_id is no
    candidate. Queries with fewer candidates get all of them; rows that share a vec_id
    take part once each.
    """
    query_blocks = queries.count() // QUERY_BLOCK + 1
    blocks = vectors.count() // CANDIDATE_BLOCK + 1
    left = queries.select("vec_id", "vector", _own(query_blocks).alias("query_block"), _all(blocks).alias("block"))
    right = vectors.select("vec_id", "vector", _all(query_blocks).alias("query_block"), _own(blocks).alias("block"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        held = held.sort_values("vec_id")
        width = max(asked.vector.map(len).max(), held.vector.map(len).max())
        found = Search(
            _matrix(asked.vector, width), asked.vec_id.to_numpy(), _matrix(held.vector, width), held.vec_id.to_numpy(), k
        )
        found.run(cover_tree(found.queries), cover_tree(found.vectors, k + 1))
        there = np.isfinite(found.scores)
        return pd.DataFrame(
            {
                "query_id": np.repeat(found.query_ids, there.sum(axis=1)),
                "vec_id": found.found[there],
                "score": found.scores[there].astype("int64"),
            }
        )

    keys = ["query_block", "block"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def nearest_vectors(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k best partners among all embeddings for every vec_id divisible by 50."""
    rows = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    rows = rows.where(usable(F.col("vector"))).select("vec_id", quantised(F.col("vector")).alias("vector"))
    rows = written(rows, "vectors")
    return top_products(rows.where(F.col("vec_id") % every == 0), rows, k)

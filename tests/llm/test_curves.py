"""Search along space-filling curves against comparing all pairs of small tables made up for the test."""

import numpy as np
import pytest

from ordersmith.llm import curves

SCHEMA = "vec_id long, embedding array<float>, key long, block string"


def clustered(count, size=12, seed=3):
    """Vectors of different lengths around a few centres."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((25, size)) * 3
    return centres[random.integers(0, 25, count)] + random.standard_normal((count, size)) * 0.3


def frame(spark, vectors, first=0):
    rows = [(first + i, None if v is None else [None if x is None else float(x) for x in v], 0, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def true_neighbours(vectors, query, k):
    scores = vectors.astype(np.float32).astype(float) @ vectors[query].astype(np.float32).astype(float)
    scores[query] = -np.inf
    return np.lexsort((np.arange(len(vectors)), -scores))[:k]


def test_neighbours_in_hilbert_order_are_one_step_apart():
    cells = np.array(np.meshgrid(*[range(8)] * 3, indexing="ij")).reshape(3, -1).T
    keys = curves.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_windows_find_at_least_nine_in_ten_neighbours(spark, monkeypatch):
    monkeypatch.setattr(curves, "BLOCK", 200)
    monkeypatch.setattr(curves, "QUERY_BLOCK", 50)
    reaches = []
    measured = curves._reach
    monkeypatch.setattr(curves, "_reach", lambda *args: reaches.append(measured(*args)) or reaches[-1])
    vectors = clustered(4_000)
    rows = curves.usable(frame(spark, vectors))
    found = curves.nearest(rows, rows.where("vec_id % 20 = 0"), 10).toPandas()
    assert reaches[0] < 10  # of 60 blocks: most are left out
    hits = 0
    for query, own in found.groupby("query_id"):
        assert own["rank"].tolist() == list(range(1, 11))
        assert own.score.is_monotonic_decreasing and query not in set(own.vec_id)
        hits += len(set(own.vec_id) & set(true_neighbours(vectors, query, 10)))
    assert len(found) == 2_000 and hits >= 0.9 * 2_000


def test_copies_are_ranked_by_id_and_odd_vectors_take_no_part(spark):
    odd = [None, [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], []]
    vectors = [*odd, *[[1.0, 2.0]] * 50, [2.0, 0.5], [-1.0, 0.0]]
    rows = curves.usable(frame(spark, vectors))
    assert rows.count() == 52
    found = curves.nearest(rows, rows.where("vec_id in (20, 57)"), 3).collect()
    result = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}
    assert [result[20, k] for k in (1, 2, 3)] == [(6, 5.0), (7, 5.0), (8, 5.0)]
    assert [result[57, k] for k in (1, 2, 3)] == [(6, -1.0), (7, -1.0), (8, -1.0)]


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_vectors_give_all_there_are(spark, count):
    rows = curves.usable(frame(spark, clustered(count) if count else []))
    assert curves.nearest(rows, rows, 5).count() == count * (count - 1)
    assert curves.nearest(rows, rows.limit(0), 5).count() == 0

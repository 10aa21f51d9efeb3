"""Nearest vectors against a full search."""

import numpy as np
import pytest

from ticketlens.llm import vector_search


def frame(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in vectors], "vec_id long, embedding array<float>").repartition(3)


def exact(vectors, asked, k):
    out = {}
    for q in asked:
        score = {i: float(np.dot(vectors[q].astype(np.float64), v.astype(np.float64))) for i, v in vectors.items() if i != q}
        out[q] = sorted(score, key=lambda i: (-score[i], i))[:k]
    return out


def test_recall_and_order(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 24))
    vectors = {i: (centres[i % 40] + 0.5 * rng.normal(size=24)).astype(np.float32) for i in range(8000)}
    table = frame(spark, [(i, v.tolist()) for i, v in vectors.items()])
    rows = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), 20).collect()
    want = exact(vectors, range(0, 8000, 20), 20)
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(float(np.dot(vectors[r.query_id].astype(float), vectors[r.vec_id].astype(float))), rel=1e-12)
    assert all(len(found[q]) == 20 for q in want)
    assert np.mean([len(set(found[q]) & set(want[q])) / 20 for q in want]) >= 0.9


def test_odd_vectors(spark):
    good = [(0, [1.0, 0.0]), (20, [0.0, 1.0]), (3, [1.0, 1.0]), (4, [1.0, 1.0]), (5, [-1.0, 0.5]), (3, [1.0, 1.0])]
    bad = [(6, None), (7, [0.0, 0.0]), (8, [float("nan"), 1.0]), (9, [float("inf"), 1.0]), (10, [None, 1.0]), (40, [0.0, 0.0]), (11, []), (12, [1.0]), (None, [1.0, 1.0])]
    table = frame(spark, good + bad)
    rows = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0"), 20).collect()
    found = {q: [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in {r.query_id for r in rows}}
    assert found == {0: [3, 4, 20, 5], 20: [3, 4, 5, 0]}
    assert vector_search.nearest_vectors(table.where("false"), table.where("false")).count() == 0


def test_many_equal_vectors(spark, monkeypatch):
    """Copies tie; the least ids come first, and no query finds itself. Small blocks split the lists."""
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(8)
    vectors = {i: np.array([3.0, 1.0, 0.0] if i % 3 else rng.normal(size=3), np.float32) for i in range(300)}
    table = frame(spark, [(i, v.tolist()) for i, v in vectors.items()])
    rows = vector_search.nearest_vectors(table, table.where("vec_id % 10 = 0"), 5).collect()
    found = {q: [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in range(0, 300, 10)}
    assert found == exact(vectors, range(0, 300, 10), 5)

"""Nearest vectors against all distances."""

from __future__ import annotations

import os

import numpy as np
import pytest

from corpuslens.llm import vector_search


def direct(queries, rows, k: int = 10) -> dict:
    """(vec_id, distance) of the k nearest other rows, by comparing all of them."""
    found = {}
    for q in queries:
        near = [(float(np.linalg.norm(np.array(v, float) - np.array(q[1], float))), i) for i, v in rows if i != q[0] and len(v) == len(q[1])]
        found[q[0]] = [(i, pytest.approx(d, abs=1e-12)) for d, i in sorted(near)[:k]]
    return found


def collected(frame) -> dict:
    found: dict = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


@pytest.mark.parametrize("sizes", [(1 << 19, 1 << 23, 1 << 20), (160, 1600, 64)])
def test_neighbours_equal_those_of_all_distances(spark, monkeypatch, sizes):
    for name, size in zip(("QUERY_VALUES", "STRIP_VALUES", "TILE"), sizes, strict=True):
        monkeypatch.setattr(vector_search, name, size)
    rng = np.random.default_rng(4)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 16)) * 10.0 ** rng.integers(-3, 3, size=(300, 1)))]
    close = rng.normal(size=16)
    rows += [(300 + i, (close + rng.normal(size=16) * 1e-5).tolist()) for i in range(100)]  # closer than the codes can tell
    rows += [(400 + i, rows[7][1]) for i in range(60)]  # equal vectors, one more than fit a result
    rows += [(500 + i, v.tolist()) for i, v in enumerate(rng.normal(size=(4, 3)))]
    unusable = [(600, None), (602, []), (604, [0.0] * 16), (606, [float("nan")] * 16), (608, [float("inf")] * 16), (610, [None] + [1.0] * 15), (None, rows[0][1])]
    columns = "vec_id long, embedding array<double>, query_id string, cell int"
    table = spark.createDataFrame([(*r, "clash", 9) for r in rows + unusable], columns).repartition(3)
    queries = [r for r in rows if r[0] % 5 == 0]
    assert collected(vector_search.nearest_vectors(table.filter("vec_id % 5 = 0"), table)) == direct(queries, rows)
    assert vector_search.nearest_vectors(table, table.limit(0)).count() == 0
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0


def test_neighbours_of_the_whole_table(spark, root):
    folder = os.path.join(root, "sf0.01")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    assert collected(vector_search.nearest_embeddings(spark, folder)) == direct([r for r in rows if r[0] % 100 == 0], rows)

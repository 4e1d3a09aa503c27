"""Vector links against all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from corpuslens.llm import vector_links


def direct(rows) -> dict:
    """n_links and component of each row, by comparing all pairs."""
    ids = [r.vec_id for r in rows]
    usable = [bool(r.embedding) and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding) and r.label is not None for r in rows]
    size = max(len(r.embedding or []) for r in rows)
    matrix = np.array([np.array(r.embedding, float) if u else np.zeros(size) for r, u in zip(rows, usable, strict=True)])
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
    labels = np.array([-1 if r.label is None else r.label for r in rows])
    near = (matrix @ matrix.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(near, False)
    low = np.array(ids)
    for _ in range(50):
        low = np.minimum(low, np.where(near, low[None, :], 1 << 60).min(axis=1))
    return dict(zip(ids, zip(near.sum(axis=1).tolist(), low.tolist(), strict=True), strict=True))


@pytest.mark.parametrize("block", [1000, 16])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rng = np.random.default_rng(6)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(rng.normal(size=(150, 32)))]
    for family in range(4):
        base = rng.normal(size=32)
        rows += [(len(rows) + i, (base + rng.normal(size=32) * 0.05 * (i % 4)).tolist(), family % 2) for i in range(40)]
    rows += [(1000, None, 1), (1001, [0.0] * 32, 1), (1002, [float("nan")] * 32, 1), (1003, [None] + [1.0] * 31, 1), (1004, rows[0][1], None), (1005, rows[0][1], rows[0][2])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    expected = direct(table.collect())
    found = vector_links.link_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert vector_links.link_vectors(table.limit(0)).count() == 0


def test_recall_on_the_whole_table(spark, root):
    folder = os.path.join(root, "sf0.1")
    expected = direct(spark.read.parquet(f"{folder}/embeddings.parquet").collect())
    found = {r.vec_id: r.n_links for r in vector_links.linked_embeddings(spark, folder).collect()}
    assert sum(found.values()) >= 0.999 * sum(n for n, _ in expected.values())


def test_cells_stay_small_as_tables_grow():
    assert vector_links.code_shape(5000, 0.98) == (14, 20)
    for vectors in (10**5, 10**7, 10**9):
        bits, tables = vector_links.code_shape(vectors, 0.98)
        assert vectors / 2**bits <= 1 and tables < 80
        assert (1 - (1 - np.arccos(0.98) / np.pi) ** bits) ** tables <= 5e-5

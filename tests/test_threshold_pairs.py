"""Pairs at a threshold against the cosines of all pairs."""

from __future__ import annotations

import os

import pytest

from corpuslens.operators.similarity import normalize_vectors, pair_cosines
from corpuslens.operators.threshold_pairs import candidates, threshold_pairs
from corpuslens.plans.corpus import Corpus
from corpuslens.plans.weights import key_vectors


@pytest.fixture(scope="module")
def vectors(spark, root):
    """Unit vectors of all members, and the cosine of each of their pairs."""
    unit = normalize_vectors(key_vectors(Corpus(spark, os.path.join(root, "sf0.01")), "member"), [], "member").cache()
    return unit, {(r["key_1"], r["key_2"]): r["cosine"] for r in pair_cosines(unit, "member", normalized=True).collect()}


@pytest.mark.parametrize("threshold", [0.02, 0.1, 0.2, 0.3, 0.5, 1.0])
def test_no_pair_at_the_threshold_is_lost(vectors, threshold):
    unit, exact = vectors
    found = {(r["key_1"], r["key_2"]): r["cosine"] for r in threshold_pairs(unit, "member", threshold).collect()}
    assert found == {k: pytest.approx(v) for k, v in exact.items() if v >= threshold}
    if threshold >= 0.2:  # most pairs are never measured
        assert candidates(unit, "member", threshold).count() <= len(exact) / 4


def test_equal_and_unrelated_vectors(spark):
    rows = [("a", "x", 2.0), ("a", "y", 1.0), ("b", "x", 4.0), ("b", "y", 2.0), ("c", "z", 1.0), ("d", "y", 0.0), ("e", "y", 1.0)]
    table = spark.createDataFrame(rows, "party string, term string, w double")
    assert [(r["key_1"], r["key_2"]) for r in threshold_pairs(table, "party", 0.9).collect()] == [("a", "b")]
    assert threshold_pairs(table, "party", 0.4).count() == 3
    assert threshold_pairs(table.limit(0), "party", 0.4).count() == 0
    with pytest.raises(ValueError, match="above 0"):
        threshold_pairs(table, "party", 0.0)

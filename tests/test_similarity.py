"""Pair cosines by blocked matrix products against a direct computation."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from corpuslens.operators import similarity as sim


def _brute(rows):
    vec = {}
    for k, t, w in rows:
        vec.setdefault(k, {})[t] = vec.setdefault(k, {}).get(t, 0.0) + w
    norms = {k: math.sqrt(sum(x * x for x in v.values())) for k, v in vec.items()}
    out = {}
    for a, b in itertools.combinations(sorted(k for k in vec if norms[k] > 0), 2):
        d = sum(w * vec[b].get(t, 0.0) for t, w in vec[a].items())
        if d > 0:
            out[(a, b)] = min(d / (norms[a] * norms[b]), 1.0)
    return out


def test_fixture_vectors(spark):
    rows = [("k1", "t1", 1.0), ("k1", "t3", 1.0), ("k2", "t2", 3.0), ("k3", "t1", 2.0)]
    df = spark.createDataFrame(rows, "member string, term string, w double")
    got = {(r["key_1"], r["key_2"]): r["cosine"] for r in sim.pair_cosines(df, "member").collect()}
    assert list(got) == [("k1", "k3")]
    assert got[("k1", "k3")] == pytest.approx(1 / math.sqrt(2), abs=1e-12)


@pytest.mark.parametrize("block, rows_per_task, chunk", [(2048, 2_000_000, 4096), (7, 50, 3)])
def test_blocked_product_equals_direct(spark, monkeypatch, block, rows_per_task, chunk):
    monkeypatch.setattr(sim, "KEY_BLOCK", block)
    monkeypatch.setattr(sim, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(sim, "TERM_CHUNK", chunk)
    rnd = random.Random(7)
    rows = []
    for k in range(40):
        for t in rnd.sample(range(60), rnd.randint(0, 12)):
            rows.append((f"m{k:02d}", f"t{t}", float(rnd.randint(0, 5))))
    rows.append(("hot", "t1", 1000.0))
    df = spark.createDataFrame(rows, "member string, term string, w double")
    got = {(r["key_1"], r["key_2"]): r["cosine"] for r in sim.pair_cosines(df, "member").collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_scoped_pairs_stay_in_scope(spark):
    rows = [(2010, "a", "x", 1.0), (2010, "b", "x", 1.0), (2011, "a", "y", 1.0), (2011, "c", "z", 1.0)]
    df = spark.createDataFrame(rows, "year int, member string, term string, w double")
    got = sorted(tuple(r) for r in sim.pair_cosines(df, "member", scope=["year"]).collect())
    assert got == [(2010, "a", "b", 1.0)]


def test_pairs_leave_their_task_once(spark, monkeypatch, capsys):
    # Many shards of terms per pair of blocks: their products are added up where they are made.
    monkeypatch.setattr(sim, "ROWS_PER_TASK", 2)
    rows = [(k, f"t{t}", 1.0) for k in ("a", "b", "c") for t in range(20)]
    found = sim.pair_cosines(spark.createDataFrame(rows, "member string, term string, w double"), "member")
    assert sorted((r["key_1"], r["key_2"], round(r["cosine"], 9)) for r in found.collect()) == [("a", "b", 1.0), ("a", "c", 1.0), ("b", "c", 1.0)]
    found.explain("simple")
    plan = capsys.readouterr().out.split("Initial Plan")[-1]
    assert "Exchange" not in plan[:plan.index("MapInArrow")]


def test_weights_are_derived_once(spark):
    derived = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def weight(n):
        derived.add(1)
        return float(n)

    rows = spark.createDataFrame([("k1", "t1", 3), ("k1", "t2", 4), ("k2", "t1", 2)], "member string, term string, n int")
    got = sim.normalize_vectors(rows.select("member", "term", weight("n").alias("w")), [], "member").collect()
    assert {(r["member"], r["term"]): r["w"] for r in got} == {("k1", "t1"): 0.6, ("k1", "t2"): 0.8, ("k2", "t1"): 1.0}
    assert derived.value == len(rows.collect())

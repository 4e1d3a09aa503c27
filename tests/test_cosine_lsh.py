"""Threshold pairs from signature buckets against a direct computation:
every returned pair is exact, and the pairs at or above the threshold are
found with high recall."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from corpuslens.operators import cosine_lsh as lsh


def _cosines(rows):
    vec = {}
    for k, t, w in rows:
        vec.setdefault(k, {})[t] = vec.setdefault(k, {}).get(t, 0.0) + w
    norms = {k: math.sqrt(sum(x * x for x in v.values())) for k, v in vec.items()}
    out = {}
    for a, b in itertools.combinations(sorted(k for k in vec if norms[k] > 0), 2):
        d = sum(w * vec[b].get(t, 0.0) for t, w in vec[a].items())
        out[(a, b)] = min(d / (norms[a] * norms[b]), 1.0)
    return out


def _families(rnd, families=12, members=5, vocab=400):
    """Keys in families: each member perturbs its family's base vector, so
    cosines spread from about 0.5 to 1.0 inside a family and stay low across."""
    rows = []
    for f in range(families):
        base = {t: rnd.uniform(1, 5) for t in rnd.sample(range(vocab), 40)}
        for m in range(members):
            for t, w in base.items():
                if rnd.random() < 0.85:
                    rows.append((f"f{f:02d}m{m}", f"t{t}", w * rnd.uniform(0.6, 1.4)))
            for t in rnd.sample(range(vocab), 8):
                rows.append((f"f{f:02d}m{m}", f"t{t}", rnd.uniform(0, 3)))
    summed = {}
    for k, t, w in rows:
        summed[(k, t)] = summed.get((k, t), 0.0) + w
    return [(k, t, w) for (k, t), w in summed.items()]


def test_pairs_exact_and_recalled(spark):
    rnd = random.Random(11)
    rows = _families(rnd)
    # odd rows: a zero-weight key, a key with one term, an exact duplicate
    rows += [("zero", "t1", 0.0), ("single", "t5", 2.0)]
    rows += [("dup", t, w) for k, t, w in rows if k == "f00m0"]
    df = spark.createDataFrame(rows, "member string, term string, w double")
    want = {k: v for k, v in _cosines(rows).items() if v >= 0.8}
    assert len(want) >= 20
    got = {(r["key_1"], r["key_2"]): r["cosine"] for r in lsh.similar_pairs_lsh(df, "member", 0.8).collect()}
    assert len(got) == len({k for k in got})
    for k, v in got.items():
        assert v >= 0.8
        assert v == pytest.approx(_cosines(rows)[k], abs=1e-9)
    assert len(set(got) & set(want)) / len(want) >= 0.9
    assert ("dup", "f00m0") in got and got[("dup", "f00m0")] == pytest.approx(1.0)


def test_hot_bucket_split_meets_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(lsh, "BUCKET_BLOCK", 4)
    rows = [(f"k{i:02d}", t, 1.0) for i in range(30) for t in ("a", "b", "c")]
    rows += [("other", "z", 1.0)]
    df = spark.createDataFrame(rows, "member string, term string, w double")
    unit = lsh.normalize_vectors(df, [], "member")
    cands = lsh.candidate_pairs(lsh.signature_bands(unit, "member", 5, 12), "member")
    got = [tuple(r) for r in cands.collect()]
    want = {(f"k{i:02d}", f"k{j:02d}") for i in range(30) for j in range(i + 1, 30)}
    assert len(got) == len(set(got))
    assert set(got) == want


def test_bands_follow_threshold():
    assert lsh.bands_for(0.8, 12, 0.995) == 81
    agree = 1 - math.acos(0.8) / math.pi
    assert 1 - (1 - agree ** 12) ** 81 >= 0.995
    assert lsh.bands_for(0.95, 12, 0.995) < lsh.bands_for(0.8, 12, 0.995)


def test_only_pairs_with_like_signatures_are_measured(spark):
    rnd = random.Random(5)
    rows = _families(rnd)
    weights = spark.createDataFrame(rows, "member string, term string, w double")
    unit = lsh.normalize_vectors(weights, [], "member")
    banded = lsh.signature_bands(unit, "member", 80, 12)
    names = unit.select("member").distinct()
    every = names.select(F.col("member").alias("key_1")).join(names.select(F.col("member").alias("key_2")), F.col("key_1") < F.col("key_2"))
    left = {tuple(r) for r in lsh.alike_signatures(every, banded, "member", 0.8, 12).collect()}
    cosines = _cosines(rows)
    assert {p for p, x in cosines.items() if x >= 0.8} <= left
    assert all(cosines[p] > 0.6 for p in left)

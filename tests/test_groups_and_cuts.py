"""Language groups and change points against direct versions and planted structure."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter, defaultdict

import pytest

from corpuslens import jobs
from corpuslens.operators.nearest_groups import nested_groups
from corpuslens.plans.corpus import Corpus
from corpuslens.plans.weights import key_vectors
from tests.fixtures import corpus_of, speech_row


def direct_groups(rows) -> set:
    """(level, key, group, size) by comparing all groups in every round."""
    unit: dict = defaultdict(Counter)
    for key, term, w in rows:
        unit[key][term] += w
    lengths = {k: math.sqrt(sum(x * x for x in v.values())) for k, v in unit.items()}
    groups = {k: {k} for k, n in lengths.items() if n}
    found: set = set()
    for level in itertools.count(1):
        sums = {g: Counter() for g in groups}
        for g, keys in groups.items():
            for k in keys:
                for term, w in unit[k].items():
                    sums[g][term] += w / lengths[k]
        size = {g: math.sqrt(sum(x * x for x in v.values())) for g, v in sums.items()}
        joined = {g: g for g in groups}
        for g in groups:
            near = [(-round(sum(w * sums[o][t] for t, w in sums[g].items()) / size[g] / size[o], 9), o) for o in groups if o != g]
            if near and min(near)[0] < 0:
                a, b = joined[g], joined[min(near)[1]]
                joined = {k: min(a, b) if v in (a, b) else v for k, v in joined.items()}
        if all(k == v for k, v in joined.items()):
            return found
        merged: dict = defaultdict(set)
        for g, name in joined.items():
            merged[name] |= groups[g]
        groups = dict(merged)
        found |= {(level, k, g, len(keys)) for g, keys in groups.items() for k in keys}


def test_groups_equal_those_of_all_comparisons(spark):
    planted = [(f"{camp}{i}", f"{camp}-{t}", 1.0 + (i * t) % 3) for camp in "abc" for i in range(6) for t in range(5)]
    bridges = [(f"{camp}{i}", "shared", 0.5) for camp in "ab" for i in range(3)]
    ties = [(k, "tie", 2.0) for k in ("t3", "t1", "t2", "t5", "t4")] + [("alone", "own", 1.0), ("zero", "own", 0.0)]
    rows = planted + bridges + ties
    found = [tuple(r) for r in nested_groups(spark.createDataFrame(rows, "member string, term string, w double"), "member").collect()]
    assert len(found) == len(set(found)) and set(found) == direct_groups(rows)
    top = {k: g for level, k, g, _ in found if level == max(f[0] for f in found)}
    assert top["a3"] == top["b5"] != top["c1"] == top["c2"] and top["alone"] == "alone" and "zero" not in top
    assert nested_groups(spark.createDataFrame([("x", "y", 1.0)], "member string, term string, w double"), "member").count() == 0


def test_groups_of_all_members(spark, root):
    c = Corpus(spark, os.path.join(root, "sf0.001"))
    rows = [tuple(r) for r in key_vectors(c, "member").collect()]
    assert {tuple(r) for r in jobs.member_language_groups(spark, c).collect()} == direct_groups(rows)


def direct_cuts(counts: dict[int, Counter], penalty: float) -> list[tuple[int, int, float]]:
    """(year, previous year, strength) by trying every way to cut the years."""
    years = sorted(y for y in counts if counts[y])
    words = len(set().union(*counts.values()))

    def fit(part):
        c = sum((counts[y] for y in part), Counter())
        return sum(n * math.log(n / c.total()) for n in c.values())
    best = None
    for n in range(len(years)):
        for cuts in itertools.combinations(range(1, len(years)), n):
            runs = [years[a:b] for a, b in itertools.pairwise((0, *cuts, len(years)))]
            score = sum(map(fit, runs)) - penalty * words * n
            if best is None or score > best[0] + 1e-9:
                best = score, runs
    return [(b[0], a[-1], (fit(a) + fit(b) - fit(a + b)) / words) for a, b in itertools.pairwise(best[1])]


@pytest.mark.parametrize("penalty", [0.05, 0.3, 1.0])
def test_cuts_equal_the_best_of_all_choices(spark, penalty):
    said = {("ΑΛΦΑ", "P"): {2000: "alpha beta " * 40, 2001: "alpha beta " * 30 + "gamma", 2004: "gamma delta " * 50, 2005: "gamma delta " * 20, 2007: "omega " * 60},
            ("ΒΗΤΑ", "P"): {y: "steady words always alike " * 9 for y in range(2000, 2006)}, ("ΓΑΜΑ", " "): {2003: "once only", 2004: "3 4"}}
    rows = [speech_row(100 * i + y % 100, m, f"01/02/{y}", text, party=p) for i, ((m, p), years) in enumerate(said.items()) for y, text in years.items()]
    counts: dict = defaultdict(lambda: defaultdict(Counter))
    for (m, p), years in said.items():
        for y, text in years.items():
            for key in (("member", m), ("party", p), ("chamber", "all")):
                counts[key][y].update(w for w in text.split() if len(w) > 3)
    expected = {(*k, y, before): pytest.approx(s) for k, v in counts.items() if k[1] != " " for y, before, s in direct_cuts(v, penalty)}
    found = {tuple(r)[:4]: r["strength"] for r in jobs.language_change_points(spark, corpus_of(spark, rows), penalty=penalty).collect()}
    assert found == expected and ("member", "ΑΛΦΑ", 2004, 2001) in found
    assert all(s >= penalty - 1e-9 for s in found.values()) and not any(k[1] == "ΒΗΤΑ" for k in found)

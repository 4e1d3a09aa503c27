"""Sketches and samples stay within their stated error."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from corpuslens.plans import activity, sketches
from corpuslens.plans.corpus import Corpus
from corpuslens.plans.text_jobs import with_term_totals


def _c(spark, root):
    return Corpus(spark, os.path.join(root, "sf0.01"))


def test_sample_is_reproducible_and_sized(spark, root):
    c = _c(spark, root)
    n = c.speeches.count()
    a = sorted(r["speech_id"] for r in sketches.speech_sample(c).collect())
    other = Corpus(spark, None, raw=c.raw.repartition(5), stopword_lines=c.stopword_lines)
    b = sorted(r["speech_id"] for r in sketches.speech_sample(other).collect())
    assert a == b
    f = 0.4
    assert abs(len(a) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_distinct_estimates_within_five_percent(spark, root):
    c = _c(spark, root)
    exact = {r["year"]: (r["t"], r["m"]) for r in c.terms(keep=("year", "member")).groupBy("year").agg(
        F.countDistinct("term").alias("t"), F.countDistinct("member").alias("m")).collect()}
    for r in sketches.approx_distinct_terms_by_year(c).collect():
        t, m = exact[r["year"]]
        assert abs(r["distinct_terms"] - t) <= 0.05 * t
        assert abs(r["distinct_members"] - m) <= 0.05 * m


def test_quantiles_are_actual_lengths_with_small_rank_error(spark, root):
    c = _c(spark, root)
    lengths = {}
    for r in with_term_totals(c).select("year", "n_terms").collect():
        lengths.setdefault(r["year"], []).append(r["n_terms"])
    for r in sketches.approx_speech_length_quantiles(c).collect():
        xs = sorted(lengths[r["year"]])
        n = len(xs)
        values = [r["q25"], r["q50"], r["q75"], r["q90"], r["q99"]]
        assert values == sorted(values)
        for p, v in zip(sketches.QUANTILES, values):
            assert v in xs
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_heavy_hitters_cover_the_frequent_terms(spark, root):
    c = _c(spark, root)
    counts = c.terms(keep=("year",)).groupBy("year", "term").count().collect()
    totals = {}
    for r in counts:
        totals[r["year"]] = totals.get(r["year"], 0) + r["count"]
    got = {(r["year"], r["term"]): r["estimated_count"] for r in sketches.heavy_hitter_terms(c).collect()}
    for r in counts:
        key, n = (r["year"], r["term"]), r["count"]
        if n > 0.001 * totals[r["year"]]:
            assert key in got and n <= got[key] <= n + 0.0001 * totals[r["year"]]
        if n < 0.0005 * totals[r["year"]]:
            assert key not in got


def test_sampled_party_share_close_for_large_groups(spark, root):
    c = _c(spark, root)
    exact = {(r["year"], r["party"]): (r["term_share"], r["speeches"]) for r in activity.party_speech_share(c).collect()}
    for r in sketches.approx_party_term_share(c).collect():
        share, speeches = exact[(r["year"], r["party"])]
        if speeches >= 2000:
            assert abs(r["term_share"] - share) <= 0.03

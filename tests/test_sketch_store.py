"""Answers from daily sketches against exact counts over the speeches."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from corpuslens import jobs
from corpuslens.plans.corpus import Corpus
from corpuslens.plans.sketch_store import add_speeches, phase_vocabulary, vocabulary_of_ranges
from corpuslens.session import scratch_path
from tests.fixtures import corpus_of, speech_row


def test_any_range_is_answered_within_the_bounds(spark, root):
    c = Corpus(spark, os.path.join(root, "sf0.01"))
    store = scratch_path(spark, "days")
    late = "ingested_at > timestampadd(DAY, 8, sitting_date)"
    for part in (f"not ({late})", late):  # most days get late speeches
        add_speeches(Corpus(spark, speeches=c.speeches.where(part), stopword_lines=c.stopword_lines), store)
    said = [tuple(r) for r in c.terms(keep=("sitting_date",)).select("sitting_date", "term").collect()]
    spoke = [tuple(r) for r in c.speeches.select("sitting_date", "member").collect()]
    days = sorted({d for d, _ in spoke})
    ranges = [(0, days[0], days[-1]), (1, days[5], days[5]), (2, days[40], days[400]), (3, days[300], days[900]),
              (4, dt.date(1995, 2, 1), dt.date(1995, 3, 1)), (5, days[7], days[8]), (6, days[-30], dt.date(2031, 1, 1))]
    found = vocabulary_of_ranges(spark, store, spark.createDataFrame(ranges, "range_id int, first_date date, last_date date")).collect()
    assert len(found) == len(ranges)
    for r in found:
        terms = Counter(t for d, t in said if r["first_date"] <= d <= r["last_date"])
        members = {m for d, m in spoke if r["first_date"] <= d <= r["last_date"]}
        for estimate, exact in ((r["distinct_terms"], len(terms)), (r["distinct_members"], len(members))):
            assert estimate == pytest.approx(exact, abs=max(1, 0.05 * exact))
        shares = {t: n / terms.total() for t, n in terms.items()}
        listed = r["frequent_terms"]
        assert listed == sorted(set(listed)) and {t for t, s in shares.items() if s > 0.001} <= set(listed)
        assert all(shares[t] >= 0.0005 for t in listed)


def test_phases_without_terms_or_speeches(spark):
    c = corpus_of(spark, [speech_row(1, "ΑΛΦΑ", "01/01/2008", "και 12"), speech_row(2, "ΒΗΤΑ", "01/01/2010", "alpha beta alpha")])
    phases = spark.createDataFrame([(i, "event", p, y, y) for i, (p, y) in enumerate([("before", 2008), ("during", 2010), ("after", 2012)])],
                                   "phase_id int, event_name string, phase string, first_year int, last_year int")
    c = Corpus(spark, raw=c.raw, stopword_lines=c.stopword_lines, event_phases=phases)
    rows = sorted(tuple(r)[2:] for r in jobs.phase_vocabulary(spark, c).collect())
    assert rows == [("after", 0, 0, []), ("before", 0, 1, []), ("during", 2, 1, ["alpha", "beta"])]
    assert phase_vocabulary(c).columns == ["phase_id", "event_name", "phase", "distinct_terms", "distinct_members", "frequent_terms"]

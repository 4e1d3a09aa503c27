"""Role spells, party phrases, crisis deviation, hashed features, long stop lists and daily
stream counts against direct computations on small made-up speeches."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.ml.feature import HashingTF

from corpuslens import jobs
from corpuslens.plans import topics
from corpuslens.plans.corpus import Corpus
from corpuslens.sources.tables import EVENT_PHASES_SCHEMA
from tests.fixtures import corpus_of, speech_row


def test_spells_end_only_on_days_with_other_titles(spark):
    held = [("01/01/2011", "['a', 'b']"), ("02/01/2011", "['a']"), ("03/01/2011", None), ("04/01/2011", "['a', '']"),
            ("05/01/2011", "['b']"), ("05/01/2011", "['b']"), ("06/01/2011", "['b','a']")]
    c = corpus_of(spark, [speech_row(i, "ΑΛΦΑ", day, f"text {i}", roles=r) for i, (day, r) in enumerate(held)])
    got = {(r["title"], r["first_date"].day, r["last_date"].day, r["days"]) for r in jobs.role_spells(spark, c).collect()}
    assert got == {("a", 1, 4, 3), ("a", 6, 6, 1), ("b", 1, 1, 1), ("b", 5, 6, 2)}


def test_phrases_score_as_in_the_table_of_counts(spark):
    speeches = {"P": ["alpha beta gamma", "alpha και beta"], "Q": ["gamma alpha gamma", "beta gamma delta"], " ": ["alpha beta"]}
    c = corpus_of(spark, [speech_row(10 * i + j, f"M{i}", "01/01/2011", text, party=p)
                          for i, (p, texts) in enumerate(speeches.items()) for j, text in enumerate(texts)])
    counts = {"P": Counter(), "Q": Counter()}
    for p in counts:
        for text in speeches[p]:
            words = [w for w in text.split() if len(w) >= 4]
            counts[p].update(map(" ".join, zip(words, words[1:])))
    expected = {}
    for p, other in (("P", "Q"), ("Q", "P")):
        for phrase, a in counts[p].items():
            b = counts[other][phrase]
            rest, others = counts[p].total() - a, counts[other].total() - b
            if a * others > b * rest:
                n = a + b + rest + others
                expected[p, phrase] = a, b, n * (a * others - b * rest) ** 2 / ((a + b) * (a + rest) * (b + others) * (rest + others))
    got = {(r["party"], r["phrase"]): (r["count_party"], r["count_others"], r["score"]) for r in jobs.partisan_phrases(spark, c).collect()}
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value)


def test_phrases_are_brought_together_once(spark):
    c = corpus_of(spark, [speech_row(1, "ΑΛΦΑ", "01/01/2011", "alpha beta gamma")])
    with redirect_stdout(StringIO()) as plan:
        jobs.partisan_phrases(spark, c).explain()
    shuffled = re.findall(r"hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan.getvalue()))
    assert {keys for keys in shuffled if "phrase" in keys} == {"phrase"}


def test_deviation_matches_its_definition(spark):
    before, during = Counter(alpha=30, beta=10), Counter(alpha=2, gamma=25, beta=9)
    rows = [speech_row(i, "ΑΛΦΑ", day, " ".join(n.elements()))
            for i, (day, n) in enumerate([("01/01/2008", before), ("01/01/2010", during)])]
    phases = spark.createDataFrame([(1, "debt_crisis", "before", 2007, 2008), (2, "debt_crisis", "during", 2009, 2011)],
                                   EVENT_PHASES_SCHEMA)
    base = corpus_of(spark, rows)
    c = Corpus(spark, raw=base.raw, stopword_lines=base.stopword_lines, event_phases=phases)
    divergence, changed = 0.0, []
    for t in before | during:
        a, b, n_a, n_b = during[t], before[t], during.total(), before.total()
        p, q = a / n_a, b / n_b
        divergence += sum(x / 2 * math.log2(2 * x / (p + q)) for x in (p, q) if x)
        g = 2 * sum(x * math.log(x * (n_a + n_b) / ((a + b) * n)) for x, n in ((a, n_a), (b, n_b)) if x)
        changed += [t] * (g >= 15.13)
    got = jobs.crisis_deviation(spark, c).collect()
    assert sorted(r["key_kind"] for r in got) == ["chamber", "member", "party"]
    for r in got:
        assert (r["comparison"], r["terms_a"], r["terms_b"]) == ("during_vs_before", 36, 40)
        assert r["divergence"] == pytest.approx(divergence) and r["significant_terms"] == sorted(changed)


def test_hashed_features_count_terms_per_bucket(spark):
    texts = ["alpha beta alpha", "gamma beta delta", "και"]
    c = corpus_of(spark, [speech_row(i, "ΑΛΦΑ", "01/01/2011", t) for i, t in enumerate(texts)])
    index = HashingTF(numFeatures=3).indexOf
    tf = Counter((i, index(w)) for i, t in enumerate(texts) for w in t.split() if len(w) >= 4)
    df = Counter(b for _, b in tf)
    got = {(r["speech_id"], r["bucket"]): (r["tf"], r["tfidf"]) for r in jobs.hashed_term_features(spark, c, buckets=3).collect()}
    assert got == {(i, b): (n, pytest.approx(n * math.log(3 / (df[b] + 1)))) for (i, b), n in tf.items()}


def test_topics_follow_their_own_speeches(spark):
    def corpus(words, year):
        return [speech_row(year * 100 + i, "ΑΛΦΑ", f"01/01/{year}", f"{words} {words} nooo{chr(97 + i)}") for i in range(8)]
    one, two = corpus("alpha beta", 2011), corpus("gamma delta", 2013)
    listed = [{r["term"] for r in topics.corpus_topics(corpus_of(spark, rows), k=2, max_iter=3).collect()} for rows in (one, two)]
    assert {"alpha", "beta"} <= listed[0] and not {"alpha", "beta"} & listed[1]
    both = topics.topic_evolution(corpus_of(spark, one + two + corpus("alpha beta", 2014)), k=2, max_iter=3).collect()
    assert sorted((r["year"], r["topic"], r["prev_year"]) for r in both) == [
        (2013, 0, 2011), (2013, 1, 2011), (2014, 0, 2013), (2014, 1, 2013)]
    assert all(0 < r["similarity"] <= 1 and r["prev_topic"] in (0, 1) for r in both)

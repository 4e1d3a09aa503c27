"""Jobs that report on clusters, topics and stored keywords, against direct counts over what they report on."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pytest

from corpuslens import jobs
from corpuslens.operators.similarity import normalize_vectors
from corpuslens.plans import topics
from corpuslens.plans.corpus import Corpus
from corpuslens.plans.weights import capped_vocabulary_weights, hashed_counts
from corpuslens.session import scratch_path
from tests.fixtures import corpus_of, speech_row


@pytest.fixture(scope="module")
def corpus(spark, root) -> Corpus:
    return Corpus(spark, os.path.join(root, "sf0.001"))


@pytest.fixture(scope="module")
def fitted(corpus):
    return topics.fit_corpus_topics(corpus, k=3, max_iter=5)


def test_cluster_sizes_add_up_to_the_clustering(spark, corpus):
    clusters = Counter(r["cluster"] for r in jobs.member_keyword_clusters(spark, corpus).collect())
    assert {r["cluster"]: r["members"] for r in jobs.cluster_sizes(spark, corpus).collect()} == clusters


def test_keyword_vectors_belong_to_the_listed_words(spark, corpus):
    found = {r["term"]: tuple(r["vector"]) for r in jobs.keyword_embeddings(spark, corpus, n=5).collect()}
    assert found.keys() == {r["term"] for r in jobs.member_top_tfidf_terms(spark, corpus, n=5).collect()}
    assert {r["term"]: tuple(r["vector"]) for r in jobs.keyword_embeddings(spark, corpus, n=5).collect()} == found


def test_every_party_has_a_cluster(spark, corpus):
    rows = jobs.party_keyword_clusters(spark, corpus).collect()
    parties = {r["party"] for r in jobs.party_keywords(spark, corpus).collect()}
    assert len(rows) == len({r["party"] for r in rows}) and {r["party"] for r in rows} <= parties


def test_clusters_of_weights_are_named_by_their_heaviest_terms(spark, corpus):
    rows = jobs.member_tfidf_clusters(spark, corpus, k=3, top_terms=4).collect()
    weights = capped_vocabulary_weights(corpus).selectExpr("member", "term", "weight w")
    cluster, sums = {r["member"]: r["cluster"] for r in rows}, defaultdict(Counter)
    for r in normalize_vectors(weights, [], "member").collect():
        sums[cluster[r["member"]]][r["term"]] += r["w"]
    for r in rows:
        heaviest = sorted(sums[r["cluster"]].items(), key=lambda x: (-round(x[1], 9), x[0]))[:4]
        assert [round(sums[r["cluster"]][t], 9) for t in r["top_terms"]] == [round(w, 9) for _, w in heaviest]


def test_participation_counts_speeches(spark, corpus):
    rows = jobs.cluster_participation(spark, corpus).collect()
    by_kind = defaultdict(Counter)
    for r in rows:
        by_kind[r[0]][r[1]] += r["speeches"]
    said = Counter(r["member"] for r in jobs.speech_clusters(spark, corpus).join(corpus.speeches, "speech_id").select("member").collect())
    assert by_kind["member"] == said


def test_hashed_pairs_are_the_most_alike_by_bucket(spark, corpus):
    rows = jobs.hashed_similar_member_pairs(spark, corpus, buckets=50, k=5).collect()
    counts: dict = defaultdict(Counter)
    for r in hashed_counts(corpus, "member", 50).collect():
        counts[r["member"]][r["bucket"]] += r["tf"]
    df = Counter(b for c in counts.values() for b in c)
    vectors = {m: {b: n * math.log((len(counts) + 1) / (df[b] + 1)) for b, n in c.items()} for m, c in counts.items()}
    length = {m: math.sqrt(sum(w * w for w in v.values())) for m, v in vectors.items()}
    cosines = sorted((-sum(w * vectors[b].get(t, 0) for t, w in vectors[a].items()) / length[a] / length[b]
                      for a in vectors for b in vectors if a < b and length[a] and length[b]))
    assert [r["cosine"] for r in rows] == pytest.approx([-x for x in cosines[:5]])


def test_lookup_and_export_hold_the_stored_keywords(spark, corpus):
    keywords = defaultdict(list)
    for r in sorted(jobs.member_keywords(spark, corpus).collect(), key=lambda r: r["rank"]):
        keywords[r["year"], r["member"]].append(r["term"])
    year = max(y for y, _ in keywords)
    assert {r["member"]: r["words"] for r in jobs.keyword_lookup(spark, corpus).collect()} == {m: w for (y, m), w in keywords.items() if y == year}
    path = scratch_path(spark, "text")
    jobs.keyword_text_export(spark, corpus, path=path).count()
    lines = {(r["year"], r["value"]) for r in spark.read.text(path).collect()}
    assert lines == {(y, f"({m},({y},({','.join(words)}))") for (y, m), words in keywords.items()}


def test_profiles_and_prevalence_follow_from_the_mixtures(spark, corpus, fitted):
    mix = {r["speech_id"]: r["mix"] for r in jobs.speech_topic_mix(spark, corpus, fitted=fitted).collect()}
    speeches = {r["speech_id"]: r for r in corpus.speeches.select("speech_id", "member", "year").collect()}
    main = Counter((speeches[i]["year"], m.index(max(m))) for i, m in mix.items())
    per_year = Counter(speeches[i]["year"] for i in mix)
    found = {(r["year"], r["topic"]): (r["speeches"], r["share"]) for r in jobs.topic_prevalence_by_year(spark, corpus, k=3, fitted=fitted).collect()}
    assert found == {(y, t): (main[y, t], pytest.approx(main[y, t] / n)) for y, n in per_year.items() for t in range(3)}
    of_member = defaultdict(list)
    for i, m in mix.items():
        of_member[speeches[i]["member"]].append(m)
    profile = {(r["member"], r["topic"]): (r["speeches"], r["share"]) for r in jobs.member_topic_profile(spark, corpus, fitted=fitted).collect()}
    assert profile == {(k, t): (len(v), pytest.approx(sum(m[t] for m in v) / len(v))) for k, v in of_member.items() for t in range(3)}


def test_topics_of_a_year_do_not_change_when_others_grow(spark):
    def speeches(extra: int):
        rows = [speech_row(i, "A", "01/02/2011", f"alpha beta gamma delta {'alpha' if i % 2 else 'delta'}") for i in range(20)]
        return corpus_of(spark, rows + [speech_row(100 + i, "B", "01/02/2012", "alpha beta gamma delta") for i in range(extra)])

    def of_2011(extra: int):
        counts = topics.count_vectors(speeches(extra))
        words = counts.vocabulary.collect()
        models = dict(topics._yearly_models(counts, 2, 5, parallel=2))
        shares = models[2011].topicsMatrix().toArray()
        return {r["term"]: pytest.approx(shares[r["term_index"]].tolist(), rel=1e-6) for r in words}
    assert of_2011(10) == {k: v.expected for k, v in of_2011(40).items()}

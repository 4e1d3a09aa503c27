"""Topic and cluster jobs: shapes, ranges, sums, and the closed-form party
silhouette against a direct computation."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from corpuslens.functions.greek_stem import stem
from corpuslens.plans import clusters, topics, weights
from corpuslens.plans.corpus import Corpus
from corpuslens.plans.similarity import main_party
from tests.fixtures import corpus_of, speech_row


@pytest.fixture(scope="module")
def small(spark, root):
    return Corpus(spark, os.path.join(root, "sf0.001"))


def test_corpus_topics_shape_and_weights(small):
    rows = topics.corpus_topics(small, max_iter=10).collect()
    assert len(rows) == 80
    by_topic = defaultdict(list)
    for r in rows:
        by_topic[r["topic"]].append((r["rank"], r["term"], r["weight"]))
    assert sorted(by_topic) == list(range(8))
    for items in by_topic.values():
        items.sort()
        weights = [w for _, _, w in items]
        assert [rk for rk, _, _ in items] == list(range(1, 11))
        assert all(0 < w <= 1 for w in weights) and sum(weights) <= 1 + 1e-9
        assert weights == sorted(weights, reverse=True)
        assert len({t for _, t, _ in items}) == 10


def test_topic_mix_sums_to_one(small):
    mix = topics.speech_topic_mix(small, max_iter=10).collect()
    assert mix
    for r in mix:
        assert abs(sum(r["mix"]) - 1) < 1e-6 and min(r["mix"]) >= 0
        assert r["dominant"] == int(np.argmax(r["mix"]))


def test_topic_count_sweep_scores_held_out_speeches(small):
    rows = topics.topic_count_sweep(small, ks=(2, 3), max_iter=5).collect()
    assert [r["k"] for r in rows] == [2, 3]
    for r in rows:
        assert r["log_likelihood"] < 0 < r["log_perplexity"]
        assert math.isclose(r["perplexity"], math.exp(r["log_perplexity"]), rel_tol=1e-12)


def test_member_clusters_cover_every_member(small):
    out = clusters.member_keyword_clusters(small).collect()
    members = {r["member"] for r in out}
    assert len(members) == len(out)
    assert all(0 <= r["cluster"] < clusters.MEMBER_K for r in out)
    assert len({r["silhouette"] for r in out}) == 1 and -1 <= out[0]["silhouette"] <= 1


def test_stemmed_member_clusters_cover_members_with_stem_lists(small):
    out = clusters.stemmed_member_clusters(small).collect()
    listed = weights.top_tfidf_terms(small, "member", clusters.STEMMED_MEMBER_WORDS,
                                     vocab_size=clusters.STEMMED_VOCAB, stemmed=True)
    stems = {(r["member"], r["term"]) for r in listed.collect()}
    assert {r["member"] for r in out} == {m for m, _ in stems}
    assert len(out) == len({r["member"] for r in out})
    assert all(0 <= r["cluster"] < clusters.STEMMED_MEMBER_K for r in out)
    assert len({r["silhouette"] for r in out}) == 1 and -1 <= out[0]["silhouette"] <= 1
    # Every listed word is the stem of some term the member used.
    used = {(r["member"], stem(r["term"])) for r in small.terms(keep=("member",)).collect()}
    assert stems <= used


def test_word2vec_member_clusters_cover_members_with_keyword_lists(small):
    out = clusters.word2vec_member_clusters(small).collect()
    listed = clusters.keyword_sentences(small, "member", clusters.W2V_MEMBER_WORDS,
                                        vocab_size=clusters.W2V_VOCAB, max_df=clusters.W2V_MAX_DF)
    assert {r["member"] for r in out} == {r["member"] for r in listed.collect()}
    assert len(out) == len({r["member"] for r in out})
    assert all(0 <= r["cluster"] < clusters.W2V_MEMBER_K for r in out)
    assert len({r["silhouette"] for r in out}) == 1 and -1 <= out[0]["silhouette"] <= 1
    _, vectors = clusters.embed(listed, "member", clusters.W2V_DIM)
    assert {len(r["features"]) for r in vectors.collect()} == {clusters.W2V_DIM}


def test_kmeans_k_sweep_is_the_same_sequential_or_threaded(small):
    seq = [tuple(r) for r in clusters.kmeans_k_sweep(small, ks=(2, 3, 4), parallel=1).collect()]
    par = [tuple(r) for r in clusters.kmeans_k_sweep(small, ks=(2, 3, 4), parallel=3).collect()]
    assert seq == par
    assert [k for k, _, _ in seq] == [2, 3, 4]
    assert all(1 <= n <= k and -1 <= s <= 1 for k, s, n in seq)


def test_speech_clusters_rerun_is_stable(small):
    a = sorted(tuple(r) for r in clusters.speech_clusters(small).collect())
    b = sorted(tuple(r) for r in clusters.speech_clusters(small).collect())
    assert a == b


def test_party_silhouette_matches_direct(small):
    counts = small.terms(keep=("member",)).groupBy("member", "term").count().collect()
    vec = defaultdict(dict)
    for r in counts:
        vec[r["member"]][r["term"]] = float(r["count"])
    label = {r["member"]: r["party"] for r in main_party(small).collect()}
    members = sorted(m for m in vec if m in label)
    terms = sorted({t for m in members for t in vec[m]})
    idx = {t: i for i, t in enumerate(terms)}
    x = np.zeros((len(members), len(terms)))
    for i, m in enumerate(members):
        for t, v in vec[m].items():
            x[i, idx[t]] = v
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    d = ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1)
    parties = sorted({label[m] for m in members})
    s = {}
    for i, m in enumerate(members):
        own = [j for j, o in enumerate(members) if label[o] == label[m] and j != i]
        if not own or len(parties) < 2:
            s[m] = 0.0
            continue
        a = d[i, own].mean()
        b = min(d[i, [j for j, o in enumerate(members) if label[o] == p]].mean() for p in parties if p != label[m])
        s[m] = (b - a) / max(a, b)
    got = {r["party"]: (r["members"], r["silhouette"]) for r in clusters.party_vocabulary_silhouette(small).collect()}
    for p in parties:
        ms = [m for m in members if label[m] == p]
        assert got[p][0] == len(ms)
        assert got[p][1] == pytest.approx(sum(s[m] for m in ms) / len(ms), abs=1e-9)
    assert got[None][0] == len(members)
    assert got[None][1] == pytest.approx(sum(s.values()) / len(members), abs=1e-9)
    assert not math.isnan(got[None][1])


def test_parties_that_share_all_words_have_no_clusters(spark):
    # Every term is used by both parties, so none marks a party.
    rows = [speech_row(n, f"Μελος {n}", "01/02/2010", "κοινος λογος ολων", party=party)
            for n, party in enumerate(("ΚΟΜΜΑ Α", "ΚΟΜΜΑ Β"), 1)]
    found = clusters.party_keyword_clusters(corpus_of(spark, rows))
    assert found.columns == ["party", "cluster", "silhouette"]
    assert found.collect() == []

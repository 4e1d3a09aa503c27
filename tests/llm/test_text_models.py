"""Toxicity tagging and quality rules on small made-up texts and on held-out labels."""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest

from corpuslens.llm import quality, toxicity


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(0)
    odds, offsets, moves = np.exp(rng.normal(size=9)), np.array([0, 4, 4, 5, 9]), np.array([[1, 0.2], [0.7, 0.4]])
    found = toxicity.marginals(odds, offsets, moves)
    for start, end in ((0, 4), (4, 5), (5, 9)):
        total, toxic = 0.0, np.zeros(end - start)
        for states in itertools.product((0, 1), repeat=end - start):
            p = moves[0, states[0]] * odds[start] ** states[0]
            for i in range(1, len(states)):
                p *= moves[states[i - 1], states[i]] * odds[start + i] ** states[i]
            total += p
            toxic += p * np.array(states)
        assert np.allclose(toxic / total, found[start:end])


def test_slopes_equal_numerical_ones():
    rng = np.random.default_rng(5)
    scores, offsets, moves = rng.normal(size=7), np.array([0, 3, 3, 4, 7]), np.log([[1, 0.2], [0.7, 0.4]])
    labels = np.array([0, 1, 1, 1, 0, 0, 1], bool)

    def likelihood(scores, moves):
        total = 0.0
        for start, end in ((0, 3), (3, 4), (4, 7)):
            def weight(states, start=start):
                return sum(moves[a, b] + b * scores[start + i] for i, (a, b) in enumerate(zip((0, *states), states, strict=False)))
            every = [weight(states) for states in itertools.product((0, 1), repeat=end - start)]
            total += weight(tuple(labels[start:end].astype(int))) - np.log(np.exp(every).sum())
        return total

    found, moved = toxicity.expected(np.exp(scores), offsets, np.exp(moves))
    for given, slope in ((scores, labels - found), (moves, toxicity.seen_moves(labels, offsets) - moved)):
        for at in np.ndindex(given.shape):
            step = np.zeros(given.shape)
            step[at] = 1e-5
            up, down = (likelihood(*((given + x, moves) if given is scores else (scores, given + x))) for x in (step, -step))
            assert slope[at] == pytest.approx((up - down) / 2e-5, abs=1e-6)


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts of made-up words; those labelled toxic hold words that begin with "grum"."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(400):
        words = [f"{rng.choice(['lo', 'ma', 'ti'])}{rng.choice(['ren', 'sal', 'dor', 'vik'])}{rng.integers(30)}" for _ in range(30)]
        if toxic := i % 5 == 1:
            for at in rng.integers(30, size=4):
                words[at] = f"Grum{rng.choice(['a', 'el', 'ix'])},"
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxic_words_are_found_and_placed(spark, labelled, odd_docs):
    tagger = toxicity.fit(labelled.drop("toxic"), labelled.drop("text"))
    rows = {r.doc_id: r for r in toxicity.score(labelled, tagger).collect()}
    for r in labelled.collect():
        assert (rows[r.doc_id].score >= 0.5) == bool(r.toxic)
        expected = {m.span() for m in re.finditer(r"Grum\S*( Grum\S*)*", r.text)}
        assert {(s.start, s.end) for s in rows[r.doc_id].spans} == expected
    assert toxicity.without_toxic(labelled, tagger).count() == 320
    assert sorted(map(str, toxicity.without_toxic(odd_docs, tagger).collect())) == sorted(map(str, odd_docs.collect()))
    assert [r.score for r in toxicity.score(odd_docs.filter("text is null or text = ''"), tagger).collect()] == [0.0, 0.0]
    assert toxicity.score(odd_docs.limit(0), tagger).count() == 0


def test_without_labels_nothing_is_toxic(labelled):
    none = labelled.drop("text").limit(0)
    assert toxicity.without_toxic(labelled, toxicity.fit(labelled, none)).count() == 400


def test_held_out_documents(spark, root):
    folder = os.path.join(root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.scored_documents(spark, folder).filter("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    counts = Counter(map(tuple, rows))
    assert counts[1, 1] >= 0.85 * (counts[1, 1] + counts[0, 1]) and counts[1, 0] <= 0.01 * len(rows)


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(runs)
    repeated = {j for i, r in enumerate(runs) if counts[r] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_and_verdicts(spark, labelled, odd_docs):
    marked = [(1000 + i, "x " + " ".join(f"w{i}k{j}%%%" for j in range(30))) for i in range(40)]
    repeats = [(2000, "a b c d e f a b c d e\n" * 3), (2001, "same same same same same same same"), (2002, "1 2 3 4 5 6 7 8 9 10 11 1 2 3 4 5")]
    docs = labelled.select("doc_id", "text").union(spark.createDataFrame([*marked, *repeats], "doc_id long, text string")).union(odd_docs.select(odd_docs.doc_id - 100, "text"))
    texts = Counter((r.doc_id, measures(r.text)) for r in docs.collect())
    rows = quality.measure(docs, quality.ratios(docs, labelled)).collect()
    assert Counter((r.doc_id, (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)) for r in rows) == texts
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        if r.doc_id is not None and 0 <= r.doc_id < 2000:
            assert r.kept == (r.doc_id < 1000)
    assert set(quality.ratios(docs, labelled.limit(0))) == {0.0}
    assert quality.measure(docs.limit(0), quality.ratios(docs.limit(0), labelled)).count() == 0

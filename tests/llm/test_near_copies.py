"""Near copies against exact similarities of all pairs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpuslens.llm import near_copies as nc
from corpuslens.llm.links import components


def bag(text: str | None) -> Counter:
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a: Counter, b: Counter) -> float:
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def classes(nodes, links) -> dict:
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.fixture(scope="module")
def families(spark):
    """Made-up texts: families with 0 to 12 changed words, copies, short texts and repeated runs."""
    rng = np.random.default_rng(4)
    texts = [None, "", " \n", "one two", "one  two", "one three", "a b c d e", "la " * 50, "la " * 45, "la " * 30]
    for _ in range(12):
        base = rng.integers(5000, size=120)
        for changes in (0, 0, 1, 2, 3, 6, 12):
            words = base.copy()
            words[rng.integers(120, size=changes)] = rng.integers(5000, size=changes)
            texts.append(" ".join(f"w{w}" for w in words))
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


@pytest.mark.parametrize("cell_chars", [nc.CELL_CHARS, 1500])
def test_classes_equal_those_of_all_pairs(families, cell_chars):
    rows = {r.doc_id: bag(r.text) for r in families.collect()}
    links = [(a, b) for a in rows for b in rows if a < b and (similarity(rows[a], rows[b]) >= 0.8 or not rows[a] and not rows[b])]
    expected = classes(rows, links)
    found = nc.near_copies(families, cell_chars=cell_chars).collect()
    assert len(found) == len(rows)
    groups = {frozenset(r.doc_id for r in found if r.class_id == c) for c in {r.class_id for r in found}}
    assert groups == {frozenset(n for n in expected if expected[n] == c) for c in set(expected.values())}
    assert Counter(r.class_id for r in found if r.kept) == Counter({r.class_id for r in found})


def test_signatures_agree_as_often_as_texts_are_similar():
    texts = ["la " * 50, "la " * 40, " ".join(map(str, range(200))), " ".join(map(str, range(50, 230)))]
    offsets, hashes, _ = nc.strips(pa.array(texts))
    found = nc.signatures(offsets, hashes, 2000)
    for a, b in ((0, 1), (2, 3), (0, 2)):
        assert abs(np.mean(found[a] == found[b]) - similarity(bag(texts[a]), bag(texts[b]))) < 0.04
    alone = nc.signatures(*nc.strips(pa.array(texts[3:]))[:2], 2000)
    assert (alone[0] == found[3]).all()


def test_odd_rows_keep_their_columns(odd_docs):
    kept = nc.without_near_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.text or "").strip() for r in kept.collect()) == sorted({(r.text or "").strip() for r in odd_docs.collect()})
    assert nc.near_copies(odd_docs.limit(0)).count() == 0


def test_components(spark):
    rng = np.random.default_rng(5)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(200, int(x)) for x in range(201, 260)] + [tuple(map(int, rng.integers(300, 400, 2))) for _ in range(50)]
    expected = classes({n for p in pairs for n in p}, pairs)
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    found = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((n, expected[n]) for n in linked)

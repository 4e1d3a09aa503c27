"""Ranked search against scores computed document by document."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest

from corpuslens.llm import lexical_search


def words(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]


def direct(docs: list[tuple], items: list[tuple], k: int = 10) -> dict:
    counts = [(i, Counter(words(t))) for i, t in docs]
    full = [c for _, c in counts if c]
    total, df = sum(c.total() for c in full), Counter(w for c in full for w in c)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(words(text))
    found = {}
    for item, terms in asked.items():
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * len(full) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * len(full) + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in terms if w in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        if scores:
            found[item] = [(doc, -s) for s, doc in sorted(scores)[:k]]
    return found


def collected(frame) -> dict:
    found: dict = {}
    for r in sorted(frame.collect(), key=lambda r: (str(r.item_id), r.rank)):
        found.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(found[r.item_id])
    return found


@pytest.mark.parametrize(("group_bytes", "scores"), [(1 << 20, 1 << 21), (60, 12)])
def test_ranking_equals_that_of_single_documents(spark, odd_docs, monkeypatch, group_bytes, scores):
    monkeypatch.setattr(lexical_search, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(lexical_search, "SCORES", scores)
    more = spark.createDataFrame([(100 + i, f"WORD{i % 5} and one;two été{i % 3}\x7fword x", 1) for i in range(40)], "doc_id long, text string, rank int")
    docs = odd_docs.select("doc_id", "text").union(more.select("doc_id", "text"))
    items = [(1, "One two THREE, ÉTÉ"), (2, "and and word and"), (2, "été1 word3"), (3, None), (4, ""), (5, "nowhere"), (6, "word x term5 12345"), (None, "don't")]
    table = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    expected = direct([tuple(r) for r in docs.collect()], items)
    assert {1, 2, 6, None} == set(expected)
    assert collected(lexical_search.ranked_documents(docs, table)) == expected
    assert lexical_search.ranked_documents(docs.limit(0), table).count() == 0
    assert lexical_search.ranked_documents(docs, table.limit(0)).count() == 0


def test_ranking_of_the_whole_table(spark, root):
    folder = os.path.join(root, "sf0.01")
    docs, items = ([tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]
                   for name, columns in (("documents", ("doc_id", "text")), ("benchmark", ("item_id", "text"))))
    assert collected(lexical_search.benchmark_matches(spark, folder)) == direct(docs, items)

"""Source comparisons against direct counts in whole numbers."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from corpuslens.llm import source_audit


def direct(docs: list[tuple], least: int = 10) -> set[tuple]:
    """The result for (text, lang, source) rows, from counts kept in dictionaries."""
    counts, df = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]
        counts[lang or "", source or ""].update(terms)
        df[lang or ""].update(set(terms))
    out = set()
    for lang, held in df.items():
        kept = [t for t, n in held.items() if n >= least]
        groups = {s: Counter({t: c[t] for t in kept}) for (own, s), c in counts.items() if own == lang}
        groups[None] = sum(groups.values(), Counter())
        totals = {s: c.total() for s, c in groups.items()}

        def share(source, term, groups=groups, totals=totals, kept=kept):
            return 1 + 10**9 * (groups[source][term] + 2) // (totals[source] + 2 * len(kept))

        for source in groups.keys() - {None}:
            pairs = [(-sum((share(source, t) - share(o, t)) ** 2 // (share(source, t) + share(o, t)) for t in kept), o.encode()) for o in groups.keys() - {None, source}]
            own = [(share(source, t), share(None, t), t) for t in kept if groups[source][t]]
            terms = [(-((p - q) ** 2 // (p + q)), t.encode()) for p, q, t in own if p > q]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    return out


@pytest.mark.parametrize(("sources", "terms"), [(256, 2000), (4, 12)])
def test_audit_equals_direct_counts(spark, odd_docs, monkeypatch, sources, terms):
    monkeypatch.setattr(source_audit, "SOURCES", sources)
    monkeypatch.setattr(source_audit, "TERMS", terms)
    monkeypatch.setattr(source_audit, "STEP_BYTES", 4000)
    rows = [(f"Common{'xyz'[i % 3]}, commonest WORD{'é' * (i % 4)} {'so ' * (i % 5)}rare{chr(97 + i % 26)}1a", "de" if i % 2 else None, f"s{i % 7}") for i in range(150)]
    rows += [("", "de", "silent"), (None, "fr", "a"), ("only once", "fr", "b"), (None, None, None)]
    docs = odd_docs.select("text", "lang", "source").union(spark.createDataFrame(rows, "text string, lang string, source string"))
    docs = docs.selectExpr("*", "'x' as term", "1 as n")
    found = [tuple(r) for r in source_audit.audit_sources(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == direct([tuple(r)[:3] for r in docs.collect()])
    assert source_audit.audit_sources(docs.limit(0)).count() == 0


def test_audit_of_the_whole_table(spark, root):
    folder = os.path.join(root, "sf0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()]
    assert {tuple(r) for r in source_audit.audited_documents(spark, folder).collect()} == direct(docs)

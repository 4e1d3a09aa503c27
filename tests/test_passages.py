"""Keywords in their passages and passages repeated from others, against direct searches of the texts."""

from __future__ import annotations

import os
import unicodedata

import pytest

from corpuslens import jobs
from corpuslens.plans.corpus import Corpus
from tests.fixtures import corpus_of, speech_row


def words_of(text: str) -> list[tuple[int, int, str]]:
    """Start, end and normalised form of every run of letters and combining marks."""
    found, start = [], None
    for i, ch in enumerate(text + " "):
        if unicodedata.category(ch)[0] == "L" or unicodedata.category(ch) == "Mn":
            start = i if start is None else start
        elif start is not None:
            plain = "".join(c for c in unicodedata.normalize("NFD", text[start:i]) if unicodedata.category(c) != "Mn")
            found.append((start, i, unicodedata.normalize("NFC", plain).lower().replace("ς", "σ")))
            start = None
    return found


def direct_uses(speeches, keywords: set, stop: set, around: int = 5) -> set:
    found = set()
    for s in speeches:
        words, position = words_of(s["speech"]), 0
        for i, (_, _, term) in enumerate(words):
            if len(term) >= 4 and term not in stop:
                position += 1
                if ((s["political_party"] or "").strip(" "), s["year"], term) in keywords:
                    first, last = words[max(0, i - around)], words[min(len(words) - 1, i + around)]
                    found.add((s["speech_id"], position, term, s["speech"][first[0]:last[1]]))
    return found


def direct_repeats(speeches, size: int) -> set:
    uses: dict = {}
    texts = {s["speech_id"]: (s, words_of(s["speech"])) for s in speeches}
    runs = [(s["sitting_date"], i, at, s["member"], tuple(w[2] for w in words[at:at + size]))
            for i, (s, words) in texts.items() for at in range(len(words) - size + 1)]
    for day, i, at, member, run in sorted(runs, key=lambda r: r[:3]):
        uses.setdefault(run, (day, i, at, member))
    origins = {(i, at): uses[run][1:] for day, i, at, member, run in runs if uses[run][3] != member and uses[run][0] < day}
    found = set()
    for (i, at), (source, place, member) in origins.items():
        if origins.get((i, at - 1)) != (source, place - 1, member):
            n = next(n for n in range(1, 1 << 30) if origins.get((i, at + n)) != (source, place + n, member))
            s, words = texts[i]
            last = at + n + size - 2
            found.add((i, at + 1, last - at + 1, s["member"], source, place + 1, member, s["speech"][words[at][0]:words[last][1]]))
    return found


def made_up(spark) -> Corpus:
    """Short speeches with marks on their own, digits, line breaks and repeated parts."""
    said = "Πρώτα η μεγάλη, ΜΕΓΆΛΗ αγορά·\r\nτης χώρας 12 κοστίζει πολλά ευρώ"
    texts = [("Α", "01/01/2011", "P", said), ("Β", "02/01/2011", "Q", "«" + said.upper().replace(",", " _") + "» λέει ξανά"),
             ("Β", "02/01/2011", "P", "πολλά ́ ευρώ και  παλι ευρώ"), ("Γ", "03/01/2011", " P ", "όχι πρωτα η μεγαλη μεγαλη ΑΓΟΡΑ τελος πρώτα η μεγαλη μεγαλη αγορα"),
             ("Α", "04/01/2011", None, said), ("Δ", "01/01/2011", "Q", said), ("Ε", "05/01/2012", "Q", "λεξη"), ("Ζ", "05/01/2012", "", "1 2 3")]
    return corpus_of(spark, [speech_row(i, m, day, text, party=p) for i, (m, day, p, text) in enumerate(texts)])


@pytest.mark.parametrize("data", ["made up", "sf0.001", "odd"])
def test_keywords_are_shown_where_they_were_said(spark, root, data):
    c = made_up(spark) if data == "made up" else Corpus(spark, os.path.join(root, data))
    keywords = jobs.party_keywords(spark, c).collect()
    stop = {r["word"] for r in c.stopwords.collect()}
    expected = direct_uses(c.party_speeches().collect(), {(r["party"], r["year"], r["term"]) for r in keywords}, stop)
    rows = jobs.keywords_in_context(spark, c).collect()
    assert len(rows) == len(expected) == sum(r["tf"] for r in keywords)
    assert {(r["speech_id"], r["position"], r["term"], r["passage"]) for r in rows} == expected


@pytest.mark.parametrize(("data", "size"), [("made up", 3), ("made up", 8), ("made up", 1), ("sf0.001", 2), ("odd", 3)])
def test_repeated_passages_are_found_with_their_origin(spark, root, data, size):
    c = made_up(spark) if data == "made up" else Corpus(spark, os.path.join(root, data))
    expected = direct_repeats(c.speeches.collect(), size)
    rows = [tuple(r) for r in jobs.shared_passages(spark, c, min_words=size).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert expected or size == 8

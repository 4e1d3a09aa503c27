"""Text normalisation, tokenisation, stop words and display forms."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter

import regex
from pyspark.sql import functions as F

from corpuslens.functions.text import clean_special, normalize_text, strip_accents, tokenize
from corpuslens.plans import text_jobs
from corpuslens.plans.corpus import Corpus
from corpuslens.sources.stopwords import stopword_set
from corpuslens.sources.tables import STOPWORD_LINES_SCHEMA
from tests.fixtures import corpus_of, speech_row


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first()["r"]


def test_strip_accents_example_and_idempotent(spark):
    assert _one(spark, strip_accents, "άέΐϋ Ώμέγα ñçé") == "αειυ Ωμεγα nce"
    once = _one(spark, strip_accents, "Καλημέρα ΚΌΣΜΟΣ, ῥήτωρ")
    assert _one(spark, strip_accents, once) == once


def test_strip_accents_matches_unicode_rule(spark):
    text = "".join(chr(c) for c in range(0xC0, 0x250)) + "ἀἁἂἃἄἅἆἇὰάᾀᾁ é ä"
    expected = unicodedata.normalize(
        "NFC", "".join(ch for ch in unicodedata.normalize("NFD", text) if unicodedata.category(ch) != "Mn"))
    assert _one(spark, strip_accents, text) == expected


def test_tokenize_ignores_case_accents_and_separators(spark):
    got = _one(spark, lambda c: tokenize(c), "Καλημέρα ABCD 1234 ΚΌΣΜΟΣ·τέλος _x_ ναι")
    assert got == ["καλημερα", "abcd", "κοσμοσ", "τελοσ"]
    assert _one(spark, lambda c: tokenize(c), "ΚΑΛΗΜΕΡΑ") == _one(spark, lambda c: tokenize(c), "καλημέρα")


def test_special_characters_become_spaces(spark):
    text = "a_b,c*d$e#f@g&h"
    out = _one(spark, clean_special, text)
    assert out == "a b c d e f g h" and len(out) == len(text)


def test_stopword_lines_normalise(spark):
    lines = ["άλλες'", "αλλεσ',\r", "δι'\",", "ΚΑΙ',\r", "", "   ", "και"]
    df = spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], STOPWORD_LINES_SCHEMA)
    words = sorted(r["word"] for r in stopword_set(df).collect())
    assert words == ["αλλεσ", "δι", "και"]


def test_speeches_never_fuse_and_stopwords_drop(spark):
    rows = [speech_row(1, "ΑΛΦΑ ΒΗΤΑ", "01/02/2011", "τέλος"),
            speech_row(2, "ΑΛΦΑ ΒΗΤΑ", "01/02/2011", "Κύριε, ναι και για τέλος")]
    c = corpus_of(spark, rows)
    terms = sorted((r["speech_id"], r["position"], r["term"]) for r in text_jobs.speech_terms(c).collect())
    assert terms == [(1, 1, "τελοσ"), (2, 1, "κυριε"), (2, 2, "τελοσ")]


def _python_display_forms(speeches, stop):
    counts = Counter()
    for text in speeches:
        for piece in regex.split(r"[^\p{L}\p{Mn}]+", text.lower()):
            if not piece:
                continue
            base = unicodedata.normalize("NFC", "".join(
                ch for ch in unicodedata.normalize("NFD", piece) if unicodedata.category(ch) != "Mn"))
            term = base.lower().replace("ς", "σ")
            if len(term) >= 4 and term not in stop:
                counts[(term, piece)] += 1
    best = {}
    for (term, spelling), n in counts.items():
        cur = best.get(term)
        if cur is None or (-n, spelling) < (-cur[1], cur[0]):
            best[term] = (spelling, n)
    out = {}
    for term, (spelling, _) in best.items():
        occ = sum(n for (t, _), n in counts.items() if t == term)
        kinds = sum(1 for (t, _) in counts if t == term)
        out[term] = (spelling, occ, kinds)
    return out


def test_term_display_forms_brute_force(spark, root):
    c = Corpus(spark, os.path.join(root, "sf0.001"))
    speeches = [r["speech"] for r in c.speeches.select("speech").collect()]
    stop = {r["word"] for r in c.stopwords.collect()}
    expected = _python_display_forms(speeches, stop)
    got = {r["term"]: (r["display"], r["occurrences"], r["spellings"])
           for r in text_jobs.term_display_forms(c).collect()}
    assert got == expected


def test_normal_form_matches_python(spark, root):
    c = Corpus(spark, os.path.join(root, "sf0.001"))
    rows = c.speeches.select("speech", normalize_text(F.col("speech")).alias("n")).collect()
    for r in rows:
        base = unicodedata.normalize("NFC", "".join(
            ch for ch in unicodedata.normalize("NFD", r["speech"]) if unicodedata.category(ch) != "Mn"))
        assert r["n"] == base.lower().replace("ς", "σ")

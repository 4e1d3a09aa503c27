"""Greek stemming: the per-word stemmer and the per-year stem counts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpuslens.functions.greek_stem import is_greek, stem
from corpuslens.plans import keywords, text_jobs
from corpuslens.plans.corpus import Corpus
from tests.fixtures import corpus_of, speech_row

INFLECTION_GROUPS = [
    ("βουλευτησ", "βουλευτη", "βουλευτεσ", "βουλευτων"),
    ("κυβερνηση", "κυβερνησησ", "κυβερνησεισ", "κυβερνησεων"),
    ("προγραμμα", "προγραμματα", "προγραμματοσ", "προγραμματων"),
    ("πολιτικη", "πολιτικεσ", "πολιτικοσ"),
    ("μεγαλυτερο", "μεγαλυτερη"),
]


@pytest.mark.parametrize("group", INFLECTION_GROUPS)
def test_inflected_forms_share_a_stem(group):
    assert len({stem(w) for w in group}) == 1


def test_known_stems():
    assert stem("βουλευτησ") == "βουλευτ"
    assert stem("προγραμματα") == "προγραμμ"
    assert stem("κρεατα") == "κρε"          # irregular noun ending
    assert stem("φωτοσ") == "φω"
    assert stem("εθνικισμοσ") == "εθν"      # -ισμος with a shortened root
    assert stem("καλυτεροσ") == "καλ"       # comparative
    assert stem("σκεφτομαστε") == "σκεφτ"   # -ομαστε


def test_exception_lists_restore_part_of_the_suffix():
    # -αδες keeps -αδ except after the listed kinship roots.
    assert stem("ομαδεσ") == "ομαδ"
    assert stem("πατεραδεσ") == "πατερ"
    # -ικα keeps -ικ after a listed root.
    assert stem("αλικα") == "αλικ"
    # -ανε keeps -αν after a vowel other than upsilon.
    assert stem("βοανε").endswith("αν")


def test_case_and_accents_do_not_change_the_stem():
    assert stem("Κυβέρνηση") == stem("κυβερνηση") == stem("ΚΥΒΕΡΝΗΣΗΣ")
    assert stem("προγράμματος") == stem("προγραμματοσ")


def test_words_outside_greek_script_keep_themselves():
    for w in ("covid", "brexit", "abcαδεσ", "ελλαδα2"):
        assert stem(w) == w
    assert not is_greek("abcαδεσ")
    assert is_greek("ελλαδα")


GREEK_LETTERS = "αβγδεζηθικλμνξοπρστυφχψω"


@settings(max_examples=2000, deadline=None)
@given(st.text(alphabet=GREEK_LETTERS, min_size=4, max_size=16))
def test_stems_of_greek_words_are_never_longer(word):
    s = stem(word)
    assert len(s) <= len(word)
    assert is_greek(s) or s == ""


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=GREEK_LETTERS, min_size=1, max_size=8),
       st.text(alphabet="abcxyz", min_size=1, max_size=4))
def test_words_with_latin_letters_are_kept(greek, latin):
    for w in (latin + greek, greek + latin):
        assert stem(w) == w


def test_stemmed_term_counts_small_corpus(spark):
    # Made-up texts: two inflected forms of one noun in 2011, one in 2012,
    # a Latin word, and a stop word that must not be counted.
    rows = [
        speech_row(1, "ΑΛΦΑ ΒΗΤΑ", "01/02/2011", "Ο βουλευτής και οι βουλευτές, βουλευτές!"),
        speech_row(2, "ΓΑΜΜΑ ΔΕΛΤΑ", "03/02/2011", "covid covid για"),
        speech_row(3, "ΑΛΦΑ ΒΗΤΑ", "01/03/2012", "των βουλευτών"),
    ]
    c = corpus_of(spark, rows)
    got = sorted(tuple(r) for r in text_jobs.stemmed_term_counts(c).collect())
    assert got == [(2011, "covid", 2, 1), (2011, "βουλευτ", 3, 2), (2012, "βουλευτ", 1, 1)]


def test_stemmed_member_keywords_merge_inflected_forms(spark):
    # Made-up texts: one member uses two forms of one noun and one other word.
    rows = [
        speech_row(1, "ΑΛΦΑ ΒΗΤΑ", "01/02/2011", "Ο βουλευτής και οι βουλευτές"),
        speech_row(2, "ΑΛΦΑ ΒΗΤΑ", "05/02/2011", "κυβέρνηση"),
    ]
    c = corpus_of(spark, rows)
    got = sorted(tuple(r) for r in keywords.stemmed_member_keywords(c).collect())
    assert got == [("ΑΛΦΑ ΒΗΤΑ", 2011, 1, "βουλευτ", 2), ("ΑΛΦΑ ΒΗΤΑ", 2011, 2, "κυβερνησ", 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stemmed_term_counts_brute_force(spark, root, folder):
    c = Corpus(spark, os.path.join(root, folder))
    occurrences = Counter()
    terms = defaultdict(set)
    for r in c.terms(keep=("year",)).select("year", "term").collect():
        key = (r["year"], stem(r["term"]))
        occurrences[key] += 1
        terms[key].add(r["term"])
    expected = sorted((y, s, n, len(terms[(y, s)])) for (y, s), n in occurrences.items())
    got = sorted(tuple(r) for r in text_jobs.stemmed_term_counts(c).collect())
    assert got == expected

"""Column expressions for speech text: accent removal, term normalisation,
tokenisation, special-character cleanup and role-list parsing.

Everything here returns a Spark ``Column`` built from JVM-side built-ins
(``translate``, ``regexp_replace``, ``split``, higher-order ``filter``), so
the expressions stay inside whole-stage code generation and never call back
into Python per row.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the keyword jobs treat as noise and replace by a space.
SPECIAL_CHARACTERS = "_,*$#@&"
SPECIAL_CHARACTER_CLASS = r"[_,*$#@&]"

# A term is a maximal run of Unicode letters; everything else separates.
TERM_SEPARATOR = r"[^\p{L}]+"

# A word of any length: an unbroken run of letters and combining marks.
WORD_RUN = r"[\p{L}\p{Mn}]+"

# Shortest term kept, in code points.
MIN_TERM_LENGTH = 4

# Role text of a plain member of parliament and the prefixes of the offices.
PLAIN_MEMBER_ROLE = "βουλευτης"
MINISTER_PREFIX = "υπουργος"
DEPUTY_MINISTER_PREFIX = "υφυπουργος"

COMBINING_MARKS = r"\p{Mn}+"


def _accent_table() -> tuple[str, str, list[tuple[str, str]]]:
    """Map every precomposed BMP character to its form without combining marks.

    The rule is Unicode's: canonical decomposition, drop category Mn, canonical
    composition. Characters whose stripped form is one code point go into a
    ``translate`` table; the rare ones that become several code points are
    returned separately for a ``regexp_replace``.
    """
    src: list[str] = []
    dst: list[str] = []
    longer: list[tuple[str, str]] = []
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Mn":
            continue
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        stripped = unicodedata.normalize(
            "NFC", "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        )
        if stripped == ch:
            continue
        if len(stripped) == 1:
            src.append(ch)
            dst.append(stripped)
        else:
            longer.append((ch, stripped))
    return "".join(src), "".join(dst), longer


_ACCENT_SRC, _ACCENT_DST, _ACCENT_LONGER = _accent_table()


def _strip_accents(col: Column | str, also: str = "", become: str = "") -> Column:
    """Text without diacritics; in the same pass, the characters of ``also`` turn into those of ``become``."""
    c = F.col(col) if isinstance(col, str) else col
    out = F.translate(c, _ACCENT_SRC + also, _ACCENT_DST + become)
    for ch, repl in _ACCENT_LONGER:
        out = F.replace(out, F.lit(ch), F.lit(repl))
    return F.regexp_replace(out, COMBINING_MARKS, "")


def strip_accents(col: Column | str) -> Column:
    """Remove diacritics, keeping case and every other character.

    Equivalent to NFD, dropping combining marks (Mn) and recomposing, for
    text whose base characters do not recompose among themselves.
    Idempotent.
    """
    return _strip_accents(col)


def normalize_text(col: Column | str) -> Column:
    """Term normal form: accents removed, lower case, final sigma folded.

    Sigmas are folded before the rest is lower-cased, so no other pass has to look for final ones.
    """
    return F.lower(_strip_accents(col, "Σς", "σσ"))


def tokenize(col: Column | str, min_length: int = MIN_TERM_LENGTH) -> Column:
    """Normalised terms of a text in text order: letter runs of at least
    ``min_length`` code points, stop words included."""
    return F.filter(F.split(normalize_text(col), TERM_SEPARATOR), lambda x: F.length(x) >= min_length)


def running_words(col: Column | str) -> Column:
    """All words of a text in order, normalised like terms but of any length.

    A word is an unbroken run of letters and combining marks. Accents and case are
    folded character by character first, so the words are those of the text itself
    and :func:`passage` can cut them out by their numbers.
    """
    c = F.col(col) if isinstance(col, str) else col
    folded = F.translate(F.lower(F.translate(c, _ACCENT_SRC, _ACCENT_DST)), "ς", "σ")
    return F.transform(F.regexp_extract_all(folded, F.lit(WORD_RUN), 0), lambda w: F.regexp_replace(w, COMBINING_MARKS, ""))


def word_pieces(col: Column | str) -> Column:
    """The words of :func:`running_words` as written, each with everything up to the next one."""
    return F.regexp_extract_all(F.col(col) if isinstance(col, str) else col, F.lit(WORD_RUN + r"[^\p{L}\p{Mn}]*"), 0)


def passage(pieces: Column, first: Column, last: Column) -> Column:
    """The text from word ``first`` to word ``last`` (from 1), unchanged, out of its :func:`word_pieces`."""
    return F.array_join(F.transform(F.sequence(first, last), lambda i: F.when(i < last, F.get(pieces, i - 1)).otherwise(
        F.regexp_extract(F.get(pieces, i - 1), WORD_RUN, 0))), "")


def clean_special(col: Column | str, replacement: str = " ") -> Column:
    """Replace each of ``_ , * $ # @ &`` by ``replacement`` (one space)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, SPECIAL_CHARACTER_CLASS, replacement)


def normalize_member(col: Column | str) -> Column:
    """Speaker key: blank runs collapsed to one space, trimmed, upper case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(F.regexp_replace(c, r"\s+", " ")))


def normalize_gender(col: Column | str) -> Column:
    """Gender label trimmed and lower-cased; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def clean_roles(col: Column | str) -> Column:
    """Printed role list without ``[``, ``]`` and apostrophes, trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(c, r"[\[\]']", ""))


def role_array(col: Column | str) -> Column:
    """The quoted items of a printed role list, in order, each trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(F.regexp_extract_all(c, F.lit(r"'([^']*)'"), 1), lambda x: F.trim(x))


def is_plain_member(roles_clean: Column) -> Column:
    return roles_clean == F.lit(PLAIN_MEMBER_ROLE)


def is_minister(roles_clean: Column) -> Column:
    return roles_clean.startswith(MINISTER_PREFIX)


def is_deputy_minister(roles_clean: Column) -> Column:
    return roles_clean.startswith(DEPUTY_MINISTER_PREFIX)


def percent(part: Column, total: Column) -> Column:
    """Share in percent, rounded to three decimals before scaling: round(p/t, 3) * 100."""
    return F.round(part / total, 3) * 100


def keyword_line(key: Column, year: Column, words: Column) -> Column:
    """Printed form ``(key,(year,(w1,w2,...))`` of one keyword list."""
    return F.concat(
        F.lit("("), key, F.lit(",("), year.cast("string"), F.lit(",("),
        F.array_join(words, ","), F.lit("))"),
    )

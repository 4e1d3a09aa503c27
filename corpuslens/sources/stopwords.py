"""The stop-word set, built from the raw lines of a stop-word file.

Raw lines carry quoting debris (a trailing ``',``, ``'``, ``'",``, carriage
returns); words are normalised exactly like speech terms so that accent and
case variants of one word collapse to one entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.text import normalize_text


def stopword_set(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct normalised stop words as ``(word)``."""
    raw = F.col(line_col)
    no_eol = F.regexp_replace(raw, r"[\r\n]+$", "")
    no_debris = F.regexp_replace(no_eol, r"['\",\s]+$", "")
    word = normalize_text(F.trim(no_debris))
    return (lines.select(word.alias("word"))
            .where(F.length("word") > 0)
            .distinct())

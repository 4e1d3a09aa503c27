"""Rows shared by the tests of the training-data operators."""

from __future__ import annotations

import pytest

#: Made up for the tests: null, empty, blank and repeated texts, marks, and one long text.
TEXTS = [None, "", "  \n ", "One two, three.", "One two, three.", "Été ΣΑΣ don't 12345 ***", "<|endoftext|> x",
         "word " * 3, " ".join(f"term{i % 700} and" for i in range(6000))]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, repeated rows, a null id, and columns whose names operators use themselves."""
    rows = [(i, t, "en", "a" if i % 3 else None, len(t or ""), "x", 1) for i, t in enumerate(TEXTS)]
    rows += [rows[3], (None, "A text without id", None, "b", 17, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, ids string, start int").repartition(3)

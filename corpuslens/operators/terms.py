"""The term stream: one row per kept term occurrence of each speech.

Every text job starts here. A speech is normalised and split in a single
projection, and an anti-join removes the stop words. Spark broadcasts a list
of ordinary size, so the stream has no shuffle of its own, and shuffles a long
one. Counting jobs then aggregate with map-side partial aggregation, which
folds a speech's repeated terms before anything crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.greek_stem import stem_terms
from corpuslens.functions.text import MIN_TERM_LENGTH, normalize_text, tokenize


def without_stopwords(terms: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Rows whose ``term`` is not among the words of ``stopwords`` (word)."""
    return terms.join(stopwords.select(F.col("word").alias("term")), "term", "left_anti")


def term_stream(
    speeches: DataFrame,
    stopwords: DataFrame,
    keep: Sequence[str | Column] = ("speech_id",),
    with_position: bool = False,
    text_col: str = "speech",
    min_length: int = MIN_TERM_LENGTH,
) -> DataFrame:
    """``keep`` columns plus ``term`` per kept term.

    With ``with_position``, ``keep`` must hold ``speech_id``, and ``position``
    numbers the kept terms of each speech from 1.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in keep]
    # The outer explode keeps Catalyst from inferring a "has terms" filter
    # that it would push below the copy-detection window into the scan,
    # tokenising every speech twice; empty arrays give one null row,
    # dropped right away.
    words = tokenize(F.col(text_col), min_length)
    if not with_position:
        pieces = speeches.select(*cols, F.explode_outer(words).alias("term"))
        return without_stopwords(pieces.where(F.col("term").isNotNull()), stopwords)
    pieces = speeches.select(*cols, F.posexplode_outer(words).alias("_place", "term"))
    kept = without_stopwords(pieces.where(F.col("term").isNotNull()), stopwords)
    in_order = Window.partitionBy("speech_id").orderBy("_place")
    return kept.withColumn("position", F.row_number().over(in_order).cast("int")).drop("_place")


def surface_stream(speeches: DataFrame, stopwords: DataFrame, text_col: str = "speech",
                   min_length: int = MIN_TERM_LENGTH) -> DataFrame:
    """``(term, spelling)`` per kept occurrence: the normalised term next to
    its lower-cased original spelling (accents and final sigma kept).

    Pieces are cut at runs of characters that are neither letters nor
    combining marks; removing the marks afterwards gives exactly the pieces
    of the normalised text, so every spelling maps to its own term.
    """
    lowered = F.lower(F.col(text_col))
    spellings = F.filter(F.split(lowered, r"[^\p{L}\p{Mn}]+"), lambda x: F.length(x) > 0)
    staged = speeches.select(F.transform(spellings, lambda s: F.struct(
        normalize_text(s).alias("term"), s.alias("spelling"))).alias("_pairs"))
    pairs = staged.select(F.explode_outer("_pairs").alias("p")).where(F.col("p").isNotNull())
    pairs = pairs.select("p.term", "p.spelling").where(F.length("term") >= min_length)
    return without_stopwords(pairs, stopwords)


def term_counts(terms: DataFrame, keys: Sequence[str], name: str = "tf") -> DataFrame:
    """Occurrences per ``keys`` + term."""
    return terms.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias(name))


def stemmed_counts(counts: DataFrame, keys: Sequence[str], sums: Sequence[str] = ("tf",)) -> DataFrame:
    """Term counts re-keyed by Greek stem: ``term`` becomes the stem and the
    ``sums`` columns of all terms sharing it are added up.

    The stemmer runs on the already aggregated ``(keys, term)`` rows, so its
    cost grows with the vocabulary per key, not with the occurrences.
    """
    return (counts.withColumn("term", stem_terms("term"))
            .groupBy(*keys, "term").agg(*[F.sum(s).alias(s) for s in sums]))

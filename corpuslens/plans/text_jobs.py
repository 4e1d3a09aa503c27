"""Per-speech text products: cleaned texts, the term stream and its counts,
display spellings, member documents, text lines, vocabularies and
document frequencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.text import clean_special, strip_accents
from corpuslens.operators.ranking import largest, top_n
from corpuslens.operators.terms import stemmed_counts, surface_stream, term_counts
from corpuslens.plans.corpus import Corpus

VOCAB_SIZE = 100_000


def stopwords(c: Corpus) -> DataFrame:
    """The normalised stop words as ``(word)``."""
    return c.stopwords


def speech_terms(c: Corpus) -> DataFrame:
    """``(speech_id, position, term)``: kept terms of each speech in order."""
    return c.terms(keep=("speech_id",), with_position=True).select("speech_id", "position", "term")


def speech_term_counts(c: Corpus) -> DataFrame:
    """``(speech_id, term, tf)``: occurrences of each term in each speech."""
    return term_counts(c.terms(keep=("speech_id",)), ["speech_id"])


def with_term_totals(c: Corpus, speeches: DataFrame | None = None) -> DataFrame:
    """Speeches with ``n_terms``, the number of their terms (0 without any)."""
    s = c.speeches if speeches is None else speeches
    totals = c.terms(speeches=s).groupBy("speech_id").agg(F.count(F.lit(1)).alias("n_terms"))
    return (s.join(totals, "speech_id", "left")
            .withColumn("n_terms", F.coalesce("n_terms", F.lit(0)).cast("long")))


def accent_free_speeches(c: Corpus) -> DataFrame:
    return c.speeches.select("speech_id", strip_accents(F.col("speech")).alias("plain"))


def special_char_cleanup(c: Corpus) -> DataFrame:
    return c.speeches.select("speech_id", clean_special(F.col("speech")).alias("cleaned"))


def term_display_forms(c: Corpus) -> DataFrame:
    """Most frequent lower-cased spelling of each normalised term."""
    spelled = surface_stream(c.speeches, c.stopwords).groupBy("term", "spelling").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("term")
    ranked = (spelled.withColumn("occurrences", F.sum("n").over(w))
              .withColumn("spellings", F.count(F.lit(1)).over(w))
              .withColumn("_r", F.row_number().over(w.orderBy(F.desc("n"), F.asc("spelling"))))
              .where(F.col("_r") == 1))
    return ranked.select("term", F.col("spelling").alias("display"), "occurrences",
                         F.col("spellings").cast("long").alias("spellings"))


def member_documents(c: Corpus) -> DataFrame:
    """All speeches of a member in a year joined by line feeds, in sitting
    order. The document of one (member, year) is one value, so it is built
    on one task; everything else stays distributed."""
    parts = F.array_sort(F.collect_list(F.struct("sitting_date", "speech_id", "speech")))
    doc = F.array_join(F.transform(parts, lambda x: x["speech"]), "\n")
    return (c.speeches.groupBy("member", "year")
            .agg(F.count(F.lit(1)).alias("speeches"), doc.alias("document"))
            .select("member", "year", "speeches",
                    F.length("document").cast("long").alias("chars"), "document"))


def speech_text_lines(c: Corpus) -> DataFrame:
    """Non-blank lines of each speech, numbered from 1 counting blank lines."""
    lines = c.speeches.select("speech_id", F.posexplode_outer(F.split("speech", r"\r?\n", -1)).alias("i", "line"))
    return (lines.where(F.col("line").isNotNull() & (F.length(F.regexp_replace("line", r"\s+", "")) > 0))
            .select("speech_id", (F.col("i") + 1).cast("int").alias("line_no"), "line"))


def most_frequent(stats: DataFrame, vocab_size: int) -> DataFrame:
    """The ``vocab_size`` rows of ``(term, ctf, ..)`` with the highest ``ctf``, ties by term, with 1-based ``rank``.

    The terms are ranked in slices first, so the last task sorts a bounded
    number of rows, however many partitions there are.
    """
    best = largest(stats, [], [F.desc("ctf"), F.asc("term")], vocab_size, F.col("term"))
    return best.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("ctf"), F.asc("term"))).cast("int"))


def corpus_vocabulary(c: Corpus, vocab_size: int = VOCAB_SIZE, max_df: float | None = None) -> DataFrame:
    """The ``vocab_size`` terms with the highest corpus frequency, ties by
    term, with document (speech) frequency and 1-based rank."""
    counts = speech_term_counts(c)
    stats = counts.groupBy("term").agg(F.sum("tf").alias("ctf"), F.count(F.lit(1)).alias("df"))
    if max_df is not None:
        m = c.speeches.agg(F.count(F.lit(1))).scalar()
        bound = F.lit(max_df) * m if max_df < 1 else F.lit(max_df)
        stats = stats.where(F.col("df") <= bound)
    return most_frequent(stats, vocab_size).select("term", "ctf", "df", "rank")


def speech_count_vectors(c: Corpus, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Sparse count vectors as ``(speech_id, term_index, count)`` rows."""
    vocab = corpus_vocabulary(c, vocab_size).select("term", (F.col("rank") - 1).alias("term_index"))
    # The vocabulary is at most vocab_size rows, so it is broadcast.
    return (speech_term_counts(c).join(F.broadcast(vocab), "term")
            .select("speech_id", F.col("term_index").cast("int").alias("term_index"),
                    F.col("tf").alias("count")))


def yearly_document_frequency(c: Corpus) -> DataFrame:
    """Per year and term: members, parties, speeches using it, occurrences."""
    per_speech = term_counts(
        c.terms(keep=("speech_id", "year", "member", F.trim("political_party").alias("party"))),
        ["speech_id", "year", "member", "party"])
    return (per_speech.groupBy("year", "term")
            .agg(F.countDistinct("member").alias("members"),
                 F.countDistinct("party").alias("parties"),
                 F.count(F.lit(1)).alias("speeches"),
                 F.sum("tf").alias("occurrences")))


def stemmed_term_counts(c: Corpus) -> DataFrame:
    """Per year and Greek stem: occurrences of all terms with that stem and
    how many distinct terms share it, so inflected forms count as one word.

    Terms are counted per year first (partial aggregation folds repeats
    before the shuffle); the stemmer then runs once per distinct
    ``(year, term)`` in Arrow batches, never per occurrence, and a second
    aggregation merges the terms of each stem.
    """
    per_term = term_counts(c.terms(keep=("year",)), ["year"], "occurrences")
    per_stem = stemmed_counts(per_term.withColumn("terms", F.lit(1).cast("long")), ["year"],
                              ("occurrences", "terms"))
    return per_stem.select(F.col("year").cast("int").alias("year"), F.col("term").alias("stem"),
                           "occurrences", "terms")

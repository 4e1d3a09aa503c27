"""Keyword jobs: what marks each member, party or year, and how it changes.

All periods are computed in one plan: ``year`` is a grouping key, not a
loop variable, so a run over thirty years costs one pass over the speeches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.operators.ranking import largest, top_n
from corpuslens.operators.shift import log_ratio_shift
from corpuslens.operators.terms import stemmed_counts, term_counts
from corpuslens.plans.corpus import Corpus

MAX_DF = 10
VOCAB_SIZE = 100_000
TOP_N = 20


def keyword_lists(counts: DataFrame, key: str, max_df: float = MAX_DF,
                  vocab_size: int = VOCAB_SIZE, n: int = TOP_N) -> DataFrame:
    """Top-n terms by tf per (key, year) over each year's vocabulary.

    ``counts`` holds ``(key, year, term, tf)``; each key's speeches of a year
    form one document. The year's vocabulary keeps terms held by at most
    ``max_df`` documents (a count from 1 up, a share of the year's documents
    below 1), then the ``vocab_size`` most frequent, ties by term.
    """
    # One (year, term) window gives df, occ and a first-row flag; the
    # vocabulary branch filters the same window output, so the executed plan
    # reuses its exchange instead of tokenising the corpus a second time.
    w = Window.partitionBy("year", "term")
    stats = (counts.withColumn("df", F.count(F.lit(1)).over(w))
             .withColumn("occ", F.sum("tf").over(w))
             .withColumn("_first", F.row_number().over(w.orderBy(key)) == 1))
    if max_df < 1:
        m = counts.groupBy("year").agg(F.countDistinct(key).alias("m"))
        eligible = (stats.join(m, "year")
                    .where(F.col("df") <= F.col("m") * F.lit(float(max_df))).drop("m"))
    else:
        eligible = stats.where(F.col("df") <= F.lit(int(max_df)))
    vocab = largest(eligible.where("_first").select("year", "term", "occ"),
                    ["year"], [F.desc("occ"), F.asc("term")], vocab_size, F.col("term"))
    kept = eligible.join(vocab.select("year", "term"), ["year", "term"], "left_semi")
    ranked = top_n(kept, [key, "year"], [F.desc("tf"), F.asc("term")], n)
    return ranked.select(key, "year", "rank", "term", "tf")


def member_keywords(c: Corpus, max_df: float = MAX_DF, vocab_size: int = VOCAB_SIZE,
                    n: int = TOP_N) -> DataFrame:
    """Per member and year, the n most frequent words that few members use."""
    counts = term_counts(c.terms(keep=("member", "year")), ["member", "year"])
    return keyword_lists(counts, "member", max_df, vocab_size, n)


def stemmed_member_keywords(c: Corpus, max_df: float = MAX_DF, vocab_size: int = VOCAB_SIZE,
                            n: int = TOP_N) -> DataFrame:
    """Member keywords per year counted over Greek stems: ``term`` is a stem
    and ``tf`` sums the occurrences of all of its inflected forms."""
    counts = stemmed_counts(term_counts(c.terms(keep=("member", "year")), ["member", "year"]),
                            ["member", "year"])
    return keyword_lists(counts, "member", max_df, vocab_size, n)


def party_keywords(c: Corpus, max_df: float = MAX_DF, vocab_size: int = VOCAB_SIZE,
                   n: int = TOP_N) -> DataFrame:
    """Per party and year, the n most frequent words that few parties use."""
    counts = term_counts(c.terms(keep=("party", "year"), speeches=c.party_speeches()),
                         ["party", "year"])
    return keyword_lists(counts, "party", max_df, vocab_size, n)


def chamber_keywords(c: Corpus, n: int = TOP_N) -> DataFrame:
    """The n words that most distinguish each year from the other years:
    each year is one document, weight = tf * ln((Y + 1) / (df + 1))."""
    counts = term_counts(c.terms(keep=("year",)), ["year"])
    years = c.speeches.agg(F.countDistinct("year")).scalar()
    w = Window.partitionBy("term")
    weighted = (counts.withColumn("df", F.count(F.lit(1)).over(w))
                .withColumn("weight", F.col("tf") * F.log((years + 1.0) / (F.col("df") + 1.0)))
                .where(F.col("weight") > 0))
    ranked = top_n(weighted, ["year"], [F.desc("weight"), F.asc("term")], n)
    return ranked.select("year", "rank", "term", "tf", "weight")


def _word_sets(keywords: DataFrame, key: str, kind: str) -> DataFrame:
    return (keywords.groupBy(F.col(key).alias("key"), "year")
            .agg(F.array_sort(F.collect_list("term")).alias("words"))
            .withColumn("key_kind", F.lit(kind)))


def keyword_evolution(c: Corpus) -> DataFrame:
    """Kept, new and lost keywords of each member and party between a year
    and the key's previous year with keywords, with their Jaccard overlap."""
    sets = _word_sets(member_keywords(c), "member", "member").unionByName(
        _word_sets(party_keywords(c), "party", "party"))
    w = Window.partitionBy("key_kind", "key").orderBy("year")
    paired = (sets.withColumn("prev_year", F.lag("year").over(w))
              .withColumn("prev_words", F.lag("words").over(w))
              .where(F.col("prev_year").isNotNull()))
    kept = F.array_sort(F.array_intersect("words", "prev_words"))
    union = F.array_union("words", "prev_words")
    return paired.select(
        "key_kind", "key", "year", F.col("prev_year").cast("int").alias("prev_year"),
        kept.alias("kept"),
        F.array_sort(F.array_except("words", "prev_words")).alias("new"),
        F.array_sort(F.array_except("prev_words", "words")).alias("lost"),
        (F.size(kept) / F.size(union)).cast("double").alias("jaccard"),
    )


def rising_terms(c: Corpus, n: int = TOP_N) -> DataFrame:
    """Per year, the n terms whose share rose most and fell most against the
    latest earlier year with speeches (add-one smoothed log ratio)."""
    counts = term_counts(c.terms(keep=("year",)), ["year"], "c")
    years = c.speeches.select("year").distinct()
    prev = years.withColumn("prev_year", F.lag("year").over(Window.orderBy("year")))
    prev = prev.where(F.col("prev_year").isNotNull())
    current = counts.join(prev, "year").select(
        "year", "term", F.col("c").alias("c_a"), F.lit(0).cast("long").alias("c_b"))
    earlier = (counts.withColumnRenamed("year", "prev_year").join(prev, "prev_year")
               .select("year", "term", F.lit(0).cast("long").alias("c_a"), F.col("c").alias("c_b")))
    shifted = log_ratio_shift(current.unionByName(earlier), ["year"], n, both_sides=False)
    return shifted.select("year", "direction", "rank", "term",
                          F.col("count_a").alias("count_year"),
                          F.col("count_b").alias("count_prev"), "change")


COMPARISONS = [
    ("during_vs_before", "during", "before"),
    ("after_vs_during", "after", "during"),
    ("after_vs_before", "after", "before"),
]


def _phase_pairs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(COMPARISONS, "comparison string, phase_a string, phase_b string")


def in_phases(c: Corpus, speeches: DataFrame, event_name: str) -> DataFrame:
    """Speeches given within the phases of an event, with ``phase``."""
    phases = (c.event_phases.where(F.col("event_name") == event_name)
              .select("phase", "first_year", "last_year"))
    # Event phases are a handful of rows per event; the range condition
    # becomes a broadcast nested-loop filter over that tiny side.
    return speeches.join(F.broadcast(phases),
                         (F.col("year") >= F.col("first_year")) & (F.col("year") <= F.col("last_year")))


def _phase_counts(c: Corpus, key: str | None, event_name: str) -> DataFrame:
    """``(key, comparison, term, c_a, c_b)`` per ``key`` (member or party, None for the
    whole chamber), with one row for each side of a comparison that holds the term."""
    speeches = c.party_speeches() if key == "party" else c.speeches
    keys = [key] if key else []
    counts = term_counts(c.terms(keep=tuple(keys) + ("phase",), speeches=in_phases(c, speeches, event_name)), keys + ["phase"], "c")
    pairs = F.broadcast(_phase_pairs(c.spark))
    side_a = counts.join(pairs, F.col("phase") == F.col("phase_a")).select(
        *keys, "comparison", "term", F.col("c").alias("c_a"), F.lit(0).cast("long").alias("c_b"))
    side_b = counts.join(pairs, F.col("phase") == F.col("phase_b")).select(
        *keys, "comparison", "term", F.lit(0).cast("long").alias("c_a"), F.col("c").alias("c_b"))
    return side_a.unionByName(side_b)


def crisis_shift(c: Corpus, key: str | None, n: int, event_name: str = "debt_crisis") -> DataFrame:
    """Terms whose use rose or fell most between the phases of an event,
    per ``key`` (member or party) or for the whole chamber (``key=None``)."""
    return log_ratio_shift(_phase_counts(c, key, event_name), ([key] if key else []) + ["comparison"], n)


#: Likelihood ratio from which a term's change is significant at the 0.01% level (chi-squared, one degree).
SIGNIFICANT = 15.13


def crisis_deviation(c: Corpus, event_name: str = "debt_crisis") -> DataFrame:
    """How strongly each member, each party and the chamber changed its language between phases.

    ``divergence`` is the Jensen-Shannon divergence (base 2) of the term shares of both phases;
    ``significant_terms`` are those whose likelihood ratio reaches :data:`SIGNIFICANT`.
    """
    def of_kind(kind: str, key: str | None) -> DataFrame:
        name = F.col(key) if key else F.lit("all")
        return _phase_counts(c, key, event_name).select(
            F.lit(kind).alias("key_kind"), name.alias("key"), "comparison", "term", "c_a", "c_b")

    group = ["key_kind", "key", "comparison"]
    sides = of_kind("member", "member").unionByName(of_kind("party", "party")).unionByName(of_kind("chamber", None))
    merged = sides.groupBy(*group, "term").agg(F.sum("c_a").alias("c_a"), F.sum("c_b").alias("c_b"))
    totals = merged.groupBy(*group).agg(F.sum("c_a").alias("terms_a"), F.sum("c_b").alias("terms_b"))
    totals = totals.where((F.col("terms_a") > 0) & (F.col("terms_b") > 0))

    def part(weight, ratio):
        return F.when(weight > 0, weight * F.log(ratio)).otherwise(0.0)
    a, b, n_a, n_b = (F.col(x).cast("double") for x in ("c_a", "c_b", "terms_a", "terms_b"))
    p, q = a / n_a, b / n_b
    divergence = (part(p, 2 * p / (p + q)) + part(q, 2 * q / (p + q))) / (2 * F.log(F.lit(2.0)))
    ratio = 2 * (part(a, a * (n_a + n_b) / ((a + b) * n_a)) + part(b, b * (n_a + n_b) / ((a + b) * n_b)))
    scored = merged.join(totals, group).select(
        *group, "terms_a", "terms_b", divergence.alias("d"), F.when(ratio >= SIGNIFICANT, F.col("term")).alias("changed"))
    return scored.groupBy(*group).agg(
        F.first("terms_a").alias("terms_a"), F.first("terms_b").alias("terms_b"),
        F.least(F.greatest(F.sum("d"), F.lit(0.0)), F.lit(1.0)).alias("divergence"),
        F.array_sort(F.collect_list("changed")).alias("significant_terms"))


def member_crisis_shift(c: Corpus, event_name: str = "debt_crisis", n: int = 10) -> DataFrame:
    return crisis_shift(c, "member", n, event_name).select(
        "member", "comparison", "direction", "rank", "term", "change")


def party_crisis_shift(c: Corpus, event_name: str = "debt_crisis", n: int = 10) -> DataFrame:
    return crisis_shift(c, "party", n, event_name).select(
        "party", "comparison", "direction", "rank", "term", "change")


def chamber_crisis_shift(c: Corpus, event_name: str = "debt_crisis", n: int = 25) -> DataFrame:
    return crisis_shift(c, None, n, event_name).select(
        "comparison", "direction", "rank", "term", "count_a", "count_b", "change")

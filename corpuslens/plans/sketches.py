"""Cheap answers at scale: sketches of distinct counts and quantiles,
frequent terms, and estimates from a reproducible sample of speeches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.operators.terms import term_counts
from corpuslens.plans.activity import party_speech_share
from corpuslens.plans.corpus import Corpus
from corpuslens.plans.text_jobs import with_term_totals

QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]
SAMPLE_FRACTION = 0.4
SAMPLE_SEED = 42
# Resolution of the sample draw: a row is kept when its hash falls in the
# first fraction * SAMPLE_SCALE of SAMPLE_SCALE equal slots.
SAMPLE_SCALE = 1 << 30


def approx_distinct_terms_by_year(c: Corpus, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct terms and speakers per year."""
    terms = c.terms(keep=("year",)).groupBy("year").agg(
        F.approx_count_distinct("term", rsd).alias("distinct_terms"))
    members = c.speeches.groupBy("year").agg(F.approx_count_distinct("member", rsd).alias("distinct_members"))
    return members.join(terms, "year", "left").select(
        "year", F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms"),
        F.col("distinct_members").cast("long"))


def approx_speech_length_quantiles(c: Corpus, accuracy: int = 10_000) -> DataFrame:
    """Per year, approximate quantiles of speech length in terms (values are
    lengths that occur; rank error at most 1/accuracy of the year's count)."""
    q = F.percentile_approx("n_terms", QUANTILES, accuracy)
    out = with_term_totals(c).groupBy("year").agg(q.alias("q"))
    return out.select("year", *[F.col("q")[i].cast("long").alias(f"q{int(p * 100)}")
                                for i, p in enumerate(QUANTILES)])


def heavy_hitter_terms(c: Corpus, share: float = 0.001) -> DataFrame:
    """Terms above ``share`` of their year's occurrences, with their counts.

    Counting runs as a partial (map-side) aggregation followed by a shuffle
    of one row per (year, term) per partition, whose memory Spark bounds by
    spilling; the counts are exact, so the estimate never errs.
    """
    counts = term_counts(c.terms(keep=("year",)), ["year"], "estimated_count")
    totals = counts.groupBy("year").agg(F.sum("estimated_count").alias("_n"))
    return (counts.join(totals, "year").where(F.col("estimated_count") > F.col("_n") * F.lit(share))
            .select("year", "term", "estimated_count"))


def sample_speeches(speeches: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Bernoulli sample decided by a hash of (speech_id, seed): independent
    of partitioning and of how often the job runs."""
    draw = F.pmod(F.xxhash64(F.col("speech_id"), F.lit(seed)), F.lit(SAMPLE_SCALE))
    return speeches.where(draw < F.lit(int(fraction * SAMPLE_SCALE)))


def speech_sample(c: Corpus, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    return sample_speeches(c.speeches, fraction, seed).select(
        "speech_id", "member", "year", "political_party", "speech")


def approx_party_term_share(c: Corpus, fraction: float = 0.1, seed: int = SAMPLE_SEED) -> DataFrame:
    """Party shares of yearly terms estimated from a 10% speech sample."""
    sampled = sample_speeches(c.speeches, fraction, seed)
    return party_speech_share(c, sampled).select("year", "party", "term_share")

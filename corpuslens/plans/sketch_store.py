"""Small summaries of each sitting day, from which the vocabulary of any range of dates is answered.

A summary holds sketches of the day's terms and speakers. Sketches of several days, or of several deliveries
of one day, merge into the sketch of all their speeches, so late speeches are added as
further summaries and nothing is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.plans.corpus import Corpus
from corpuslens.session import scratch_path

#: Bits of the distinct-count sketches: a relative standard error of 0.8%.
DISTINCT_BITS = 14
#: Terms tracked by the frequency sketches. A range's counts are then off by at most about 0.011% of its term occurrences.
TRACKED = 24_000
#: Share of all term occurrences from which a term is frequent. With the error above, every term over 0.1% is listed and none under 0.05%.
FREQUENT = 0.00075


def add_speeches(c: Corpus, path: str) -> None:
    """Append summaries of the speeches of ``c`` to the store at ``path``, which need not exist yet.

    Each speech is to be added once; an earlier delivery's days are neither read nor rewritten.
    """
    terms = c.terms(keep=("sitting_date",)).groupBy("sitting_date").agg(
        F.count(F.lit(1)).alias("said"), F.hll_sketch_agg("term", DISTINCT_BITS).alias("terms"),
        F.call_function("approx_top_k_accumulate", F.col("term"), F.lit(TRACKED)).alias("frequent"))
    members = c.speeches.groupBy("sitting_date").agg(F.hll_sketch_agg("member", DISTINCT_BITS).alias("members"))
    days = members.join(terms, "sitting_date", "left").withColumn("year", F.year("sitting_date"))
    days.hint("rebalance", F.col("year")).write.mode("append").partitionBy("year").parquet(path)


def vocabulary_of_ranges(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """``ranges`` (range_id, first_date, last_date) with distinct_terms, distinct_members and frequent_terms, from the store alone.

    Ranges may overlap. One without speeches has counts of 0 and no terms. Range ids must be unique.
    """
    days = spark.read.parquet(path)
    # Days are matched within their year, which is also the store's partition.
    asked = ranges.select("range_id", "first_date", "last_date", F.explode(F.sequence(F.year("first_date"), F.year("last_date"))).alias("year"))
    within = days.join(asked, "year").where(F.col("sitting_date").between(F.col("first_date"), F.col("last_date")))
    merged = within.groupBy("range_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("members")).alias("distinct_members"), F.sum("said").alias("said"))
    # Days whose speeches hold only stop words have no sketches of terms.
    of_terms = within.where("said > 0").groupBy("range_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("terms")).alias("distinct_terms"),
        F.call_function("approx_top_k_estimate", F.call_function("approx_top_k_combine", F.col("frequent"), F.lit(TRACKED)),
                        F.lit(int(1 / FREQUENT) + 1)).alias("top"))
    listed = F.array_sort(F.transform(F.filter("top", lambda t: t["count"] >= F.col("said") * FREQUENT), lambda t: t["item"]))
    return ranges.join(merged, "range_id", "left").join(of_terms, "range_id", "left").select(
        *[F.col(c) for c in ranges.columns], F.coalesce("distinct_terms", F.lit(0)).alias("distinct_terms"),
        F.coalesce("distinct_members", F.lit(0)).alias("distinct_members"), F.coalesce(listed, F.array().cast("array<string>")).alias("frequent_terms"))


def phase_vocabulary(c: Corpus, path: str | None = None) -> DataFrame:
    """The vocabulary of every event phase, out of the store at ``path``; without one, the speeches are summarised first."""
    if path is None:
        path = scratch_path(c.spark, "day-sketches")
        add_speeches(c, path)
    phases = c.event_phases.select(
        F.col("phase_id").alias("range_id"), "event_name", "phase",
        F.make_date("first_year", F.lit(1), F.lit(1)).alias("first_date"), F.make_date("last_year", F.lit(12), F.lit(31)).alias("last_date"))
    return vocabulary_of_ranges(c.spark, path, phases).select(
        F.col("range_id").alias("phase_id"), "event_name", "phase", "distinct_terms", "distinct_members", "frequent_terms")

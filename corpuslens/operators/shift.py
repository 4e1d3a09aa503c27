"""Smoothed log-ratio comparison of two term distributions.

Given per-group term counts of side a and side b, the change of a term is

    ln((c_a + 1) / (N_a + V)) - ln((c_b + 1) / (N_b + V))

with N the side totals and V the distinct terms of both sides together, over
the terms seen on either side, computed as the log of the single ratio
(c_a + 1)(N_b + V) / ((c_b + 1)(N_a + V)). Groups need terms on both sides.
The n highest changes are 'rising', the n lowest 'falling', ties by term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.operators.ranking import top_n


def log_ratio_shift(sides: DataFrame, group: Sequence[str], n: int, both_sides: bool = True) -> DataFrame:
    """``sides`` holds ``(group.., term, c_a, c_b)`` rows, one side non-zero
    each; returns ``(group.., direction, rank, term, count_a, count_b, change)``.
    With ``both_sides``, groups that have no terms on one side are left out."""
    merged = sides.groupBy(*group, "term").agg(F.sum("c_a").alias("count_a"),
                                                F.sum("c_b").alias("count_b"))
    # Totals are aggregated and joined back: a window would put a group's whole vocabulary into one task.
    # Counting V by a condition on both counts keeps the two uses of ``merged`` alike, so it is computed once.
    totals = merged.groupBy(*group).agg(
        F.sum("count_a").alias("N_a"), F.sum("count_b").alias("N_b"),
        F.count_if(F.col("count_a") + F.col("count_b") > 0).alias("V"))
    stats = merged.join(totals, list(group))
    if both_sides:
        stats = stats.where((F.col("N_a") > 0) & (F.col("N_b") > 0))
    # The change is the log of one ratio of integer products: terms whose
    # changes are mathematically equal get bit-identical doubles, so the
    # tie-break by term is decided by the data, not by rounding noise.
    # Products are formed in decimal so corpus-sized totals cannot overflow.
    def d(c):
        return c.cast("decimal(20,0)")
    ratio = ((d(F.col("count_a") + 1) * d(F.col("N_b") + F.col("V"))).cast("double")
             / (d(F.col("count_b") + 1) * d(F.col("N_a") + F.col("V"))).cast("double"))
    scored = (stats.withColumn("_ratio", ratio).withColumn("change", F.log("_ratio"))
              .select(*group, "term", "count_a", "count_b", "change", "_ratio"))
    rising = top_n(scored, group, [F.desc("_ratio"), F.asc("term")], n).withColumn("direction", F.lit("rising"))
    falling = top_n(scored, group, [F.asc("_ratio"), F.asc("term")], n).withColumn("direction", F.lit("falling"))
    return rising.unionByName(falling).select(
        *group, "direction", "rank", "term", "count_a", "count_b", "change")

"""Top-n per group, document frequencies and TF-IDF weights as column plans.

Top-n uses ``row_number`` over a partitioned window followed by a filter;
Catalyst turns that into a ``WindowGroupLimit`` which also trims each group
before the shuffle, so no group is ever sorted in full on one task beyond
its n best rows plus the rows of its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties must be broken
    by the caller's order so the choice is deterministic)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def largest(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, spread: Column,
            parts: int = 64) -> DataFrame:
    """The first ``n`` rows of each group for an ``n`` too large to trim before the shuffle.

    Each group is cut in ``parts`` slices by a hash of ``spread`` first, so the
    last task ranks at most ``parts * n`` rows, however large the group.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(spread), F.lit(parts)))
    best = top_n(sliced, [*group, "_slice"], order, n, "_place").drop("_slice", "_place")
    return top_n(best, group, order, n, "_place").drop("_place")


def idf(df_col: Column, m_col: Column) -> Column:
    """Smoothed inverse document frequency ln((m + 1) / (df + 1))."""
    return F.log((m_col + F.lit(1.0)) / (df_col + F.lit(1.0)))


def tfidf(tf_col: Column, df_col: Column, m_col: Column) -> Column:
    return tf_col * idf(df_col, m_col)

"""All pairs of keys whose cosine reaches a threshold, without scoring every pair.

An inverted index over the rarest terms proposes the pairs. Terms are taken from the
rarest to the most common. For every key, the common end of its vector is cut off as long as
its products with the largest weights that any key has there stay below the threshold. Two keys that share
only terms of which at least one has cut off can't reach the threshold, so only the rest is indexed
and joined. What a joined pair could still gain from the terms cut off is bounded too; pairs
that stay below the threshold even then are never measured. The result is exact, at any threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.operators.cosine_lsh import exact_cosines
from corpuslens.operators.similarity import normalize_vectors
from corpuslens.session import written

#: Bounds are this much too generous, so that rounding never loses a pair.
SLACK = 1e-9


def indexed_terms(unit: DataFrame, key: str, threshold: float) -> DataFrame:
    """The terms of each key that can lead to its pairs: ``(key, term, w, df, cut, rest)``.

    ``cut`` is the highest document frequency kept, ``rest`` the most that the terms beyond it can add to a cosine.
    Frequencies, not single terms, are cut, so a key's vector is never sorted in one task.
    """
    stats = unit.groupBy("term").agg(F.count_if(F.col("w") > 0).alias("df"), F.max("w").alias("most"))
    rows = unit.join(stats.where(F.col("df") > 1), "term")  # other terms are in no pair
    levels = rows.groupBy(key, "df").agg(F.sum(F.col("w") * F.col("most")).alias("bound"), F.sum(F.col("w") * F.col("w")).alias("square"))
    beyond = Window.partitionBy(key).orderBy(F.desc("df")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = levels.select(key, "df", F.sum("bound").over(beyond).alias("bound"), F.sqrt(F.sum("square").over(beyond)).alias("length"))
    needed = F.least("bound", "length") >= threshold - SLACK
    cuts = summed.groupBy(key).agg(F.max(F.when(needed, F.col("df"))).alias("cut"),
                                   F.coalesce(F.max(F.when(~needed, F.least("bound", "length"))), F.lit(0.0)).alias("rest"))
    return rows.join(cuts, key).where(F.col("df") <= F.col("cut")).select(key, "term", "w", "df", "cut", "rest")


def candidates(unit: DataFrame, key: str, threshold: float) -> DataFrame:
    """Pairs ``key_1 < key_2`` that can reach the threshold."""
    index = indexed_terms(unit, key, threshold)
    sides = [index.select("term", "df", *[F.col(c).alias(f"{c}_{n}") for c in (key, "w", "cut", "rest")]) for n in (1, 2)]
    met = sides[0].join(sides[1].drop("df"), "term").where(F.col(f"{key}_1") < F.col(f"{key}_2"))
    # Up to the lower of both cuts the products are complete; beyond it, the key that was cut there bounds what is missing.
    missing = F.when(F.col("cut_1") < F.col("cut_2"), F.col("rest_1")).when(F.col("cut_1") > F.col("cut_2"), F.col("rest_2")).otherwise(
        F.least("rest_1", "rest_2"))
    pairs = met.groupBy(F.col(f"{key}_1").alias("key_1"), F.col(f"{key}_2").alias("key_2")).agg(
        (F.sum(F.col("w_1") * F.col("w_2")) + F.max(missing)).alias("most"))
    return pairs.where(F.col("most") >= threshold - SLACK).select("key_1", "key_2")


def threshold_pairs(weights: DataFrame, key: str, threshold: float) -> DataFrame:
    """``(key_1, key_2, cosine)`` of all pairs key_1 < key_2 with a cosine of at least ``threshold`` (above 0).

    ``weights`` holds ``(key, term, w)`` with weights of 0 or more, one row per key and term.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    unit = written(normalize_vectors(weights, [], key), "unit-vectors")
    return exact_cosines(candidates(unit, key, threshold), unit, key).where(F.col("cosine") >= threshold)

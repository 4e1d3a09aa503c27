"""The years in which a member, a party or the whole chamber began to speak differently."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.operators.terms import term_counts
from corpuslens.plans.corpus import Corpus
from corpuslens.session import written

#: Choices whose scores differ by less than this share are equally good.
SAME = 1e-12


def yearly_counts(c: Corpus) -> DataFrame:
    """``(key_kind, key, year, term, n)`` of every member, every party and the chamber, from one pass over the texts."""
    party = F.trim("political_party")
    counts = term_counts(c.terms(keep=("member", party.alias("party"), "year")), ["member", "party", "year"], "n")
    keys = F.array(*[F.struct(F.lit(kind).alias("key_kind"), key.alias("key"))
                     for kind, key in (("member", F.col("member")), ("party", F.col("party")), ("chamber", F.lit("all")))])
    return (counts.select("year", "term", "n", F.inline(keys)).where(F.col("key").isNotNull() & (F.length("key") > 0))
            .groupBy("key_kind", "key", "year", "term").agg(F.sum("n").alias("n")))


def run_parts(counts: DataFrame) -> DataFrame:
    """What the terms add to the fit of every run of years, as ``(key_kind, key, first, last, part)``.

    A run fits by the sum of c * ln(c) over its terms. A term's counts only change at years that use it, so its share
    in all runs follows from one number per pair of those years: a run's sum is the sum of all parts that lie within it.
    Adding parts up over the terms leaves a small table per key, whatever its vocabulary.
    """
    of_term = Window.partitionBy("key_kind", "key", "term").orderBy("year")
    # ``after`` and ``before`` are running totals with and without the year's own count.
    placed = counts.withColumn("after", F.sum("n").over(of_term)).withColumn("before", F.col("after") - F.col("n"))
    years = placed.groupBy("key_kind", "key", "term").agg(F.collect_list(F.struct("year", "before", "after")).alias("years"))

    def fit(n: Column) -> Column:
        return F.when(n > 1, n * F.log(n.cast("double"))).otherwise(0.0)

    def part(a: Column, b: Column) -> Column:
        value = fit(b["after"] - a["before"]) - fit(b["after"] - a["after"]) - fit(b["before"] - a["before"]) + fit(b["before"] - a["after"])
        return F.struct(a["year"].alias("first"), b["year"].alias("last"), value.alias("part"))
    pairs = F.flatten(F.transform("years", lambda a: F.transform(F.filter("years", lambda b: b["year"] >= a["year"]), lambda b: part(a, b))))
    return years.select("key_kind", "key", F.inline(pairs)).groupBy("key_kind", "key", "first", "last").agg(F.sum("part").alias("part"))


def best_cuts(years: np.ndarray, said: np.ndarray, parts: np.ndarray, cost: float) -> list[tuple[int, float]]:
    """Place and gain of each cut in the best segmentation of ``years`` when every cut costs ``cost``.

    ``said`` holds the terms said per year, ``parts`` what pairs of years add to the fit of the runs that hold both.
    """
    n = len(years)
    total = np.concatenate([[0], np.cumsum(said)])
    runs = np.maximum(total[None, 1:] - total[:-1, None], 1).astype(float)
    fit = np.cumsum(np.cumsum(parts[::-1], axis=0)[::-1], axis=1) - runs * np.log(runs)
    same = SAME * max(1.0, float(runs[0, -1] * np.log(runs[0, -1])))
    best, cuts, before = np.zeros(n), np.zeros(n, int), np.zeros(n, int)
    for last in range(n):
        best[last] = fit[0, last]
        for first in range(1, last + 1):
            score, used = best[first - 1] + fit[first, last] - cost, cuts[first - 1] + 1
            if score > best[last] + same or (score > best[last] - same and used < cuts[last]):
                best[last], cuts[last], before[last] = score, used, first
    bounds, last = [n], n - 1
    while before[last]:
        bounds.append(int(before[last]))
        last = before[last] - 1
    bounds = [0, *reversed(bounds)]
    return [(b, float(fit[a, b - 1] + fit[b, e - 1] - fit[a, e - 1])) for a, b, e in zip(bounds, bounds[1:], bounds[2:], strict=False)]


def language_change_points(c: Corpus, penalty: float = 1.0) -> DataFrame:
    """The cuts that best divide each key's years into runs of alike language.

    ``strength`` is what a cut adds to the fit per distinct term of the key; it is never below
    ``penalty``. Years without terms are skipped, and keys that speak steadily have no rows.
    """
    counts = written(yearly_counts(c), "yearly-terms")
    key = ["key_kind", "key"]
    said = counts.groupBy(*key, "year").agg(F.sum("n").alias("said")).groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct("year", "said"))).alias("years"))
    words = counts.groupBy(*key).agg(F.countDistinct("term").alias("words"))
    parts = run_parts(counts).groupBy(*key).agg(F.collect_list(F.struct("first", "last", "part")).alias("parts"))

    @F.pandas_udf("array<struct<year int, prev_year int, gain double>>")
    def cuts(years: pd.Series, parts: pd.Series, words: pd.Series) -> pd.Series:
        found = []
        for of_year, of_run, n in zip(years, parts, words, strict=True):
            active = np.array([y["year"] for y in of_year])
            table = np.zeros((len(active), len(active)))
            table[np.searchsorted(active, [p["first"] for p in of_run]), np.searchsorted(active, [p["last"] for p in of_run])] = [p["part"] for p in of_run]
            chosen = best_cuts(active, np.array([y["said"] for y in of_year]), table, penalty * n)
            found.append([{"year": int(active[at]), "prev_year": int(active[at - 1]), "gain": gain} for at, gain in chosen])
        return pd.Series(found)

    table = said.join(parts, key).join(words, key)
    return table.select(*key, "words", F.inline(cuts("years", "parts", "words"))).select(
        *key, "year", "prev_year", (F.col("gain") / F.col("words")).alias("strength"))

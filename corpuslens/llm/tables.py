"""Column and table helpers shared by the training-data operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpuslens import session

#: A word is a run of characters other than blanks, tabs and line breaks.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def unit_draw(*values: Column) -> Column:
    """A number above 0 and below 1 that only depends on the values."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


#: Rows of a narrow table that make a file of their own.
FILE_ROWS = 50_000


def written(df: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """The same rows, read from a table under the shared folder: later steps don't repeat the work before it.

    For a narrow table, ``rows`` tells about how many there are. A small one then gets few files, whatever the number of shuffle partitions.
    """
    if rows is not None:
        usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(min(usual, rows // FILE_ROWS + 1))
    return session.written(df, name)


def running_totals(rows: DataFrame, group: str, draw: str, value: Column, *ties: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the group's rows that come earlier by ``draw`` (a unit draw) and ``ties``.

    A group's draws are dealt into ranges, so that no task holds a whole group:
    of n rows, both the ranges of a group and the rows of a range number about
    the square root of n. ``group`` must not be null; ``rows`` are read three times.
    """
    ranges = max(1, math.isqrt(rows.count()))
    dealt = rows.withColumn("_range", F.floor(F.col(draw) * ranges)).withColumn("_value", value)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_range").agg(F.sum("_value").alias("_sum"))
              .select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_range").orderBy(draw, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(starts, [group, "_range"])
            .withColumn("before", F.col("_inside") + F.col("_start"))
            .drop("_range", "_value", "_inside", "_start"))


def matched_rows(docs: DataFrame, decisions: DataFrame, *more: str) -> DataFrame:
    """One whole row of ``docs`` for each decision about (doc_id, digest), with the columns ``more`` of the decision.

    ``digest`` is the 64-bit hash of the text. Repeated rows share a decision.
    The row's own columns are in the struct ``row``.
    """
    named = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_digest"))
    chosen = decisions.select(F.col("doc_id").alias("_doc"), F.col("digest").alias("_text"), *more)
    same = F.col("_id").eqNullSafe(F.col("_doc")) & (F.col("_digest") == F.col("_text"))
    return named.join(chosen, same).dropDuplicates(["_id", "_digest"]).select("row", *more)

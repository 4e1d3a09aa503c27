"""Mixing the sources of a corpus to target weights.

Every source gets a budget of words. Its documents are put in a random but
fixed order, and the source is read in that order, from the start again when
it ends, until the budget is used up to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.llm.tables import matched_rows, running_totals, unit_draw, word_count, written
from corpuslens.session import table_path


def source_targets(sizes: DataFrame, weights: Sequence[float], most_epochs: float) -> DataFrame:
    """Add ``target`` to a table of sources (origin, source_size).

    Sources take the weights in turn, by code point, the missing source last.
    Together they get as many words as there are. No source gets more than ``most_epochs`` times
    its own size; what is above goes to the others by weight. The table has a
    row per source of the mix.
    """
    named = F.row_number().over(Window.orderBy(F.col("origin") == "", "origin")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), named % len(weights) + 1)
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "origin")
    filled = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sizes.withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * F.lit(float(most_epochs)))
            .withColumn("level", (F.sum("source_size").over(everything) - filled) / sharing)
            .withColumn("target", F.least("most", F.max("level").over(everything) * F.col("weight")))
            .select("origin", "source_size", "target"))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_epochs: float = 3, seed: int = 17) -> DataFrame:
    """How many words a mix takes from each document of ``docs`` (doc_id, text, source).

    Returns doc_id, digest (hash of the text), size (words; a null text has
    none), source_size, target, and taken (words, repeats counted). A null
    source is a source of its own. Runs agree: the order depends on ids,
    texts and the seed. Repeated rows count as documents of their own.
    """
    narrow = written(docs.select(
        "doc_id", F.xxhash64("text").alias("digest"), word_count(F.col("text")).alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("origin"),
        unit_draw(F.lit(seed), F.col("doc_id"), F.xxhash64("text")).alias("draw")), "mix-sizes")
    targets = source_targets(narrow.groupBy("origin").agg(F.sum("size").alias("source_size")), weights, most_epochs)
    placed = running_totals(narrow, "origin", "draw", F.col("size"), "doc_id", "digest")
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return placed.join(targets, "origin").select("doc_id", "digest", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document read several times has as many rows. Texts stay whole: the one at which a
    source's budget ends is taken if at least half of it fits, and left out otherwise.
    """
    copies = F.sum(F.round(F.col("taken") / F.col("size")).cast("int")).alias("_copies")
    taken = mix(docs, **options).filter("taken > 0").groupBy("doc_id", "digest").agg(copies).filter("_copies > 0")
    rows = matched_rows(docs, taken, "_copies").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return rows.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of all sources with weights 5, 2, 1 in turn takes from every document."""
    return mix(spark.read.parquet(table_path(sf_dir, "documents"))).drop("digest")

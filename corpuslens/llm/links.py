"""Connected components, for operators that link rows in pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.tables import written


def components(links: DataFrame, rows: int | None = None) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns a and b; order and repeats don't matter. ``rows`` tells about how many there are. Returns
    node and component for every node of a link between different nodes.

    Links are turned into stars around ever smaller nodes: first each node's larger neighbours move to
    its smallest neighbour, then its smaller ones. Nothing is gathered by node: a minimum
    is aggregated and joined back, so a node with very many links is no burden for one task.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    pairs = written(pairs, "links", rows)
    while not are_stars(pairs):
        rows = pairs.count()
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.inline(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        pairs = written(small.filter("a > b").distinct(), "links", rows)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())


def are_stars(pairs: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and that one has none."""
    counts = pairs.agg(F.count("*"), F.countDistinct("a")).first()
    return counts[0] == counts[1] and pairs.join(pairs.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()

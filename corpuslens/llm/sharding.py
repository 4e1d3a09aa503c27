"""Placing documents into shards by a weighted hash tree.

Shards sit in racks and racks in regions. A document descends the tree: at each
level every child draws a waiting time from the document's id and the child's
name, shorter on average the heavier the child, and the first one wins. If a
weight changes, documents only move into or out of the subtrees whose weight
changed. A shard that is added as a region of its own only takes documents in.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.llm.tables import running_totals, unit_draw, written
from corpuslens.session import table_path


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(regions: int = 2, racks: int = 4, shards: int = 5) -> list[Shard]:
    """Shards of equal weight, numbered from 0."""
    return [Shard(f"region {n // (racks * shards)}", f"rack {n // shards}", n) for n in range(regions * racks * shards)]


def grown(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(f"region of shard {number}", f"rack of shard {number}", number, weight)]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The number of the shard that a key descends to. A null key is a key like any other."""
    children: dict[str, dict[str, float]] = {}
    for s in tree:
        for parent, child in (("", s.region), (s.region, f"{s.region}/{s.rack}"), (f"{s.region}/{s.rack}", str(s.number))):
            level = children.setdefault(parent, {})
            level[child] = level.get(child, 0.0) + s.weight
    table = F.create_map(*[x for parent, level in children.items() for x in (
        F.lit(parent), F.array(*[F.struct(F.lit(w).alias("weight"), F.lit(c).alias("name")) for c, w in level.items()]))])
    node = F.lit("")
    for _ in range(3):
        waits = F.transform(F.element_at(table, node), lambda c: F.struct(
            (-F.log(unit_draw(key, c["name"])) / c["weight"]).alias("wait"), c["name"].alias("name")))
        node = F.array_min(waits)["name"]
    return node.cast("int")


def place(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Shard and slot of every document of ``docs`` (doc_id, text).

    Returns doc_id, size (bytes of the text and 16 for the record), text_crc32,
    shard, slot (from 0 without gaps in each shard) and grown_shard (where it
    would be with one more shard). Null texts count as empty. Repeated rows
    share a shard and have slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = written(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"), shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"),
        unit_draw(F.lit("slot"), F.col("doc_id")).alias("draw")), "shard-places")
    slots = running_totals(narrow, "shard", "draw", F.lit(1), "doc_id", "text_crc32")
    return slots.select("doc_id", "size", "text_crc32", "shard", F.col("before").cast("long").alias("slot"), "grown_shard")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 equal shards, placed by their id."""
    placed = place(spark.read.parquet(table_path(sf_dir, "documents")), even_tree())
    return placed.withColumn("law", F.lit("key"))

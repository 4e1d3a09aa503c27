"""Groups of keys that grow by joining each to the most alike one, round after round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.operators.ranking import top_n
from corpuslens.operators.similarity import normalize_vectors, pair_cosines
from corpuslens.session import written

#: Cosines that agree to so many decimals are ties.
DECIMALS = 9


def nearest(vectors: DataFrame) -> DataFrame:
    """``(name, other)``: the most alike other group of each group, ties to the first name; vectors hold name, term and w."""
    pairs = pair_cosines(vectors, "name").withColumn("cosine", F.round("cosine", DECIMALS)).where(F.col("cosine") > 0)
    both = pairs.select(F.inline(F.array(F.struct(F.col("key_1").alias("name"), F.col("key_2").alias("other"), "cosine"),
                                         F.struct(F.col("key_2").alias("name"), F.col("key_1").alias("other"), "cosine"))))
    return top_n(both, ["name"], [F.desc("cosine"), F.asc("other")], 1).select("name", "other")


def connected(links: DataFrame) -> DataFrame:
    """``(name, root)`` for groups that each link to one other group at most; connected groups share a root.

    Each chain of links ends in two groups that link to each other. One of them becomes the root, and all others
    jump along the links, twice as far every time.
    """
    back = links.select(F.col("name").alias("other"), F.col("other").alias("name"), F.lit(True).alias("mutual"))
    is_root = F.col("mutual").isNotNull() & (F.col("name") < F.col("other"))
    roots = written(links.join(back, ["name", "other"], "left").select(
        "name", F.when(is_root, F.col("name")).otherwise(F.col("other")).alias("root")), "group-links")
    while True:
        ahead = roots.select(F.col("name").alias("root"), F.col("root").alias("next"))
        jumped = written(roots.join(ahead, "root").select("name", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")), "group-links")
        roots = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return roots


def nested_groups(weights: DataFrame, key: str) -> DataFrame:
    """``(level, key, group_name, group_size)`` for every key and round; ``weights`` holds ``(key, term, w)``.

    A group's vector is the sum of its keys' unit vectors. Rounds end when no group finds another one with
    a cosine above 0. Each round at least halves the groups that still find one, so rounds are few.
    """
    unit = written(normalize_vectors(weights, [], key), "unit-vectors")
    members = written(unit.select(key, F.col(key).alias("name")).distinct(), "groups")
    levels = None
    level = 1
    while True:
        vectors = unit.join(members, key).groupBy("name", "term").agg(F.sum("w").alias("w"))
        roots = connected(nearest(vectors))
        names = roots.join(roots.groupBy("root").agg(F.min("name").alias("joined")), "root").select("name", "joined")
        if names.isEmpty():
            break
        members = written(members.join(names, "name", "left").select(key, F.coalesce("joined", "name").alias("name")), "groups")
        sizes = members.groupBy("name").agg(F.count(F.lit(1)).alias("group_size"))
        rows = members.join(sizes, "name").select(F.lit(level).alias("level"), key, F.col("name").alias("group_name"), "group_size")
        levels = rows if levels is None else levels.union(rows)
        level += 1
    if levels is None:
        return members.limit(0).select(F.lit(0).alias("level"), key, F.col("name").alias("group_name"), F.lit(0).cast("long").alias("group_size"))
    return levels

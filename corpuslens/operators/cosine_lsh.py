"""Pairs of keys whose cosine reaches a threshold, found without comparing
every pair: random-hyperplane signatures, banded into buckets, propose
candidate pairs, and only those whose whole signatures are alike get an exact cosine.

Signature bits come from sign patterns of random projections. The random
direction for term t and bit j is +1 or -1 by bit j of ``xxhash64(t, s)``,
so no projection matrix is built or broadcast: every executor derives the
same direction from the term itself. Two unit vectors at angle theta agree on
one bit with probability about ``1 - theta / pi``; a band of ``rows`` bits
agrees with that probability to the power ``rows``, and a pair becomes a
candidate when any of ``bands`` bands agrees. The number of bands is chosen
from the threshold so that a pair exactly at the threshold is proposed with
a set probability (0.995 by default); pairs above it are proposed more
often. At threshold 0.8 with 12-bit bands that is 81 bands, and a pair at
cosine 0.3 is then proposed with probability about 0.15, one at 0.05 with
about 0.03.

The signature is a grouped sum over the (key, term, weight) rows, so it is
computed with map-side partial aggregation and grows with the vocabulary,
not with the number of pairs. A bucket that many keys share would leave one
task with all pairs of that bucket; such buckets are split into key blocks
and every block pair of the bucket becomes its own join group, so each pair
still meets exactly once and the work spreads over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.operators.similarity import normalize_vectors
from corpuslens.session import written

# Keys per join group inside one bucket before it is split into blocks.
BUCKET_BLOCK = 512
# Standard deviations by which a pair's differing bits may exceed those expected at the threshold.
SPREAD = 4.0


def signature_bands(unit: DataFrame, key: str, bands: int = 60, rows: int = 12,
                    seed: int = 17) -> DataFrame:
    """``(key, band, code)``: one integer code per key and band."""
    if not 1 <= rows <= 63:
        raise ValueError("rows per band must be between 1 and 63")
    per_hash = 64 // rows
    hashes = math.ceil(bands / per_hash)
    used = per_hash * rows
    h = (unit.where(F.col("w") != 0)
         .withColumn("_s", F.explode(F.sequence(F.lit(seed), F.lit(seed + hashes - 1))))
         .withColumn("_h", F.xxhash64(F.col("term"), F.col("_s"))))
    projections = [
        F.sum(F.when(F.shiftright(F.col("_h"), j).bitwiseAND(1) == 1, F.col("w"))
              .otherwise(-F.col("w"))).alias(f"_p{j}")
        for j in range(used)]
    proj = h.groupBy(key, "_s").agg(*projections)
    codes = []
    for i in range(per_hash):
        code = F.lit(0).cast("long")
        for r in range(rows):
            code = code + F.when(F.col(f"_p{i * rows + r}") > 0, F.lit(1 << r)).otherwise(F.lit(0))
        codes.append(F.struct(((F.col("_s") - seed) * per_hash + i).alias("band"), code.alias("code")))
    return (proj.select(key, F.explode(F.array(*codes)).alias("_bc"))
            .select(key, "_bc.band", "_bc.code")
            .where(F.col("band") < bands))


def candidate_pairs(banded: DataFrame, key: str) -> DataFrame:
    """Distinct ``(key_1, key_2)``, key_1 < key_2, sharing a (band, code)."""
    sizes = banded.groupBy("band", "code").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    shared = banded.join(sizes, ["band", "code"])
    nblocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(BUCKET_BLOCK))).cast("int")
    blocked = (shared.withColumn("_nb", nblocks)
               .withColumn("_blk", F.pmod(F.xxhash64(F.col(key)), F.col("_nb")).cast("int"))
               .withColumn("_o", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)))
               .select(key, "band", "code", "_blk",
                       F.least("_blk", "_o").alias("_gi"), F.greatest("_blk", "_o").alias("_gj")))
    a = blocked.select(F.col(key).alias("key_1"), "band", "code", "_gi", "_gj", F.col("_blk").alias("_b1"))
    b = blocked.select(F.col(key).alias("key_2"), "band", "code", "_gi", "_gj", F.col("_blk").alias("_b2"))
    met = a.join(b, ["band", "code", "_gi", "_gj"]).where(
        (F.col("key_1") < F.col("key_2"))
        & (F.least("_b1", "_b2") == F.col("_gi"))
        & (F.greatest("_b1", "_b2") == F.col("_gj")))
    return met.select("key_1", "key_2").distinct()


def alike_signatures(pairs: DataFrame, banded: DataFrame, key: str, threshold: float, rows: int) -> DataFrame:
    """The pairs whose whole signatures agree in about as many bits as those of a pair at ``threshold``.

    Sharing one band is weak evidence: far more pairs do so by chance than are alike. The share of all
    bits that agree tells a pair's angle within a few degrees, so only pairs near the threshold or above it
    are left to be measured. A pair at the threshold passes unless its bits are ``SPREAD`` standard deviations off.
    """
    codes = F.transform(F.array_sort(F.collect_list(F.struct("band", "code"))), lambda x: x["code"])
    signatures = written(banded.groupBy(key).agg(codes.alias("codes")), "signatures")
    sides = [signatures.select(F.col(key).alias(f"key_{n}"), F.col("codes").alias(f"codes_{n}")) for n in (1, 2)]
    differing = F.aggregate(F.zip_with("codes_1", "codes_2", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x)
    bits = F.size("codes_1") * rows
    share = math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    most = bits * share + F.sqrt(bits * share * (1 - share)) * SPREAD
    return pairs.join(sides[0], "key_1").join(sides[1], "key_2").where(differing <= most).select("key_1", "key_2")


def exact_cosines(pairs: DataFrame, unit: DataFrame, key: str) -> DataFrame:
    """``(key_1, key_2, cosine)`` for the given pairs over unit vectors."""
    left = unit.select(F.col(key).alias("key_1"), "term", F.col("w").alias("_w1"))
    right = unit.select(F.col(key).alias("key_2"), "term", F.col("w").alias("_w2"))
    return (pairs.join(left, "key_1").join(right, ["key_2", "term"])
            .groupBy("key_1", "key_2").agg(F.sum(F.col("_w1") * F.col("_w2")).alias("cosine"))
            .withColumn("cosine", F.least(F.col("cosine"), F.lit(1.0))))


def bands_for(threshold: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` bits that propose a pair at cosine ``threshold``
    with probability at least ``recall``."""
    agree = 1.0 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi
    band = agree ** rows
    if band >= 1.0:
        return 1
    return max(1, math.ceil(math.log(1.0 - recall) / math.log(1.0 - band)))


def similar_pairs_lsh(weights: DataFrame, key: str, threshold: float = 0.8,
                      rows: int = 12, recall: float = 0.995, seed: int = 17,
                      bands: int | None = None) -> DataFrame:
    """Pairs key_1 < key_2 with exact cosine >= threshold, proposed by LSH.

    ``weights`` holds ``(key, term, w)``, one row per (key, term). Every
    returned pair is checked exactly; a pair at the threshold is missed with
    probability about ``1 - recall`` (``bands`` overrides the derived count).
    """
    bands = bands or bands_for(threshold, rows, recall)
    unit = written(normalize_vectors(weights, [], key), "unit-vectors")
    banded = written(signature_bands(unit, key, bands, rows, seed), "signature-bands")
    cands = alike_signatures(candidate_pairs(banded, key), banded, key, threshold, rows)
    return exact_cosines(cands, unit, key).where(F.col("cosine") >= F.lit(threshold))

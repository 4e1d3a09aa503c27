"""Which members (and parties) speak alike: TF-IDF cosine similarity of
whole vocabularies, top pairs, neighbours, yearly pairs and party cohesion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.operators.ranking import top_n
from corpuslens.operators.cosine_lsh import similar_pairs_lsh
from corpuslens.operators.nearest_groups import nested_groups
from corpuslens.operators.similarity import normalize_vectors, pair_cosines
from corpuslens.operators.threshold_pairs import threshold_pairs
from corpuslens.plans.corpus import Corpus
from corpuslens.plans.weights import hashed_counts, key_vectors, member_term_tfidf, weigh
from corpuslens.session import written


def _named(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.withColumnRenamed("key_1", a).withColumnRenamed("key_2", b)


def member_pair_cosines(c: Corpus) -> DataFrame:
    """Every pair of members with a positive cosine, member_1 < member_2."""
    return _named(pair_cosines(key_vectors(c, "member"), "member"), "member_1", "member_2")


def top_pairs(pairs: DataFrame, k: int, scope=(), a: str = "member_1", b: str = "member_2") -> DataFrame:
    ranked = top_n(pairs, list(scope), [F.desc("cosine"), F.asc(a), F.asc(b)], k)
    return ranked.select(*scope, "rank", a, b, "cosine")


def similar_member_pairs(c: Corpus, k: int = 15) -> DataFrame:
    """The k most alike member pairs over all years."""
    return top_pairs(member_pair_cosines(c), k)


def hashed_similar_member_pairs(c: Corpus, buckets: int = 3000, k: int = 15) -> DataFrame:
    """Top-k member pairs with terms hashed into buckets before weighting."""
    counts = hashed_counts(c, "member", buckets).withColumn("term", F.col("bucket").cast("string"))
    weighted = weigh(counts.drop("bucket"), "member").select("member", "term", F.col("weight").alias("w"))
    return top_pairs(_named(pair_cosines(weighted, "member"), "member_1", "member_2"), k)


def approx_similar_member_pairs(c: Corpus, threshold: float = 0.8) -> DataFrame:
    """Member pairs at cosine >= threshold, with signature buckets proposing
    the candidates so the cost follows the similar pairs, not all pairs."""
    pairs = similar_pairs_lsh(key_vectors(c, "member"), "member", threshold)
    return _named(pairs, "member_1", "member_2").select("member_1", "member_2", "cosine")


def similar_party_pairs(c: Corpus) -> DataFrame:
    """Every pair of parties with a positive cosine over all years."""
    return _named(pair_cosines(key_vectors(c, "party"), "party"), "party_1", "party_2")


def threshold_party_pairs(c: Corpus, threshold: float = 0.2) -> DataFrame:
    """The party pairs at cosine >= threshold; pairs that can't reach it are not scored."""
    return _named(threshold_pairs(key_vectors(c, "party"), "party", threshold), "party_1", "party_2")


def member_nearest_neighbors(c: Corpus, n: int = 5) -> DataFrame:
    """Each member's n most alike other members."""
    pairs = member_pair_cosines(c)
    both = pairs.select(F.col("member_1").alias("member"), F.col("member_2").alias("neighbor"), "cosine").unionByName(
        pairs.select(F.col("member_2").alias("member"), F.col("member_1").alias("neighbor"), "cosine"))
    ranked = top_n(both, ["member"], [F.desc("cosine"), F.asc("neighbor")], n)
    return ranked.select("member", "rank", "neighbor", "cosine")


def yearly_similar_member_pairs(c: Corpus, k: int = 10) -> DataFrame:
    """Per year, the k most alike member pairs (members of that year as documents)."""
    weights = member_term_tfidf(c).select("year", "member", "term", F.col("weight").alias("w"))
    pairs = _named(pair_cosines(weights, "member", scope=["year"]), "member_1", "member_2")
    return top_pairs(pairs, k, scope=["year"])


def main_party(c: Corpus) -> DataFrame:
    """``(member, party)``: the party on most of a member's speeches, ties by party."""
    counted = c.party_speeches().groupBy("member", "party").agg(F.count(F.lit(1)).alias("n"))
    return top_n(counted, ["member"], [F.desc("n"), F.asc("party")], 1).select("member", "party")


def party_cohesion(c: Corpus) -> DataFrame:
    """Mean cosine of member pairs inside each party and across its border.

    The cosines of unit vectors add up to dot products of their sums, so the
    means follow from one summed vector per party, without any pairs.
    """
    vectors = written(key_vectors(c, "member"), "member-vectors")
    labels = main_party(c).join(vectors.select("member").distinct(), "member")
    sizes = labels.groupBy("party").agg(F.count(F.lit(1)).alias("members"))
    total = labels.agg(F.count(F.lit(1))).scalar()
    sums = (normalize_vectors(vectors, [], "member").join(labels, "member").groupBy("party", "term")
            .agg(F.sum("w").alias("s"), F.sum(F.col("w") * F.col("w")).alias("squares")))
    everyone = sums.groupBy("term").agg(F.sum("s").alias("all_s"), F.sum("squares").alias("_squares"))
    products = sums.join(everyone, "term").groupBy("party").agg(
        ((F.sum(F.col("s") * F.col("s")) - F.sum("squares")) / 2).alias("within_sum"),
        F.sum(F.col("s") * (F.col("all_s") - F.col("s"))).alias("outside_sum"))
    n = F.col("members")

    def mean(sum_of_cosines: str, pairs):
        return F.greatest(F.coalesce(sum_of_cosines, F.lit(0.0)), F.lit(0.0)) / pairs

    return sizes.join(products, "party", "left").select(
        "party", "members",
        F.when(n >= 2, mean("within_sum", n * (n - 1) / 2)).alias("within_mean"),
        F.when(total - n > 0, mean("outside_sum", n * (total - n))).alias("outside_mean"))


def member_language_groups(c: Corpus) -> DataFrame:
    """Members grouped by how they speak, from small circles up to broad camps, without a chosen number of groups."""
    return nested_groups(key_vectors(c, "member"), "member")

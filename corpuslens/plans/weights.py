"""TF-IDF weights with speakers, parties or speeches as documents, and
hashed term features.

``weight = tf * ln((m + 1) / (df + 1))`` throughout: tf the document's
occurrences of the term, df the documents holding it and m the documents
with terms, each within the scope (one year, or all years).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.operators.ranking import largest, tfidf, top_n
from corpuslens.operators.terms import stemmed_counts, term_counts
from corpuslens.plans.corpus import Corpus
from corpuslens.session import written

TOP_TERMS = 15
CLUSTER_MAX_DF = 0.4
CLUSTER_VOCAB = 70_000


def weigh(counts: DataFrame, doc: str, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``df``, ``m``, ``weight`` and ``occ`` (the term's occurrences in all documents) to ``(scope.., doc, term, tf)``.

    ``df`` is aggregated and joined back, so a term that all documents hold
    never has to fit one task. The counts are used three times; they are written
    first, so the texts are split into terms once.
    """
    scope = list(scope)
    counts = written(counts, "term-counts")
    df = counts.groupBy(*scope, "term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("occ"))
    with_df = counts.join(df, [*scope, "term"])
    if scope:
        m = counts.groupBy(*scope).agg(F.countDistinct(doc).alias("m"))
        with_m = with_df.join(m, scope)
    else:
        with_m = with_df.withColumn("m", counts.agg(F.countDistinct(doc)).scalar())
    return with_m.withColumn("weight", tfidf(F.col("tf"), F.col("df"), F.col("m")))


def key_counts(c: Corpus, key: str, scope: Sequence[str] = (), stemmed: bool = False) -> DataFrame:
    """Term counts per (scope, key); key 'party' uses trimmed non-blank parties.
    With ``stemmed``, terms are replaced by their Greek stems."""
    speeches = c.party_speeches() if key == "party" else c.speeches
    counts = term_counts(c.terms(keep=(*scope, key), speeches=speeches), [*scope, key])
    return stemmed_counts(counts, [*scope, key]) if stemmed else counts


def member_term_tfidf(c: Corpus) -> DataFrame:
    """Weight of every term for every member and year (members as documents)."""
    weighted = weigh(key_counts(c, "member", ["year"]), "member", ["year"])
    return weighted.select("member", "year", "term", "tf", "weight")


def key_vectors(c: Corpus, key: str) -> DataFrame:
    """All-years TF-IDF vectors ``(key, term, w)`` with keys as documents."""
    weighted = weigh(key_counts(c, key), key)
    return weighted.select(key, "term", F.col("weight").alias("w"))


def capped_vocabulary_weights(c: Corpus, key: str = "member", max_df: float = CLUSTER_MAX_DF,
                              vocab_size: int = CLUSTER_VOCAB, stemmed: bool = False) -> DataFrame:
    """All-years weights restricted to terms used by at most ``max_df`` of the
    keys (a share below 1, a count from 1), then the ``vocab_size`` most
    frequent; ``(key, term, tf, weight)``."""
    weighted = weigh(key_counts(c, key, stemmed=stemmed), key)
    bound = F.col("m") * F.lit(max_df) if max_df < 1 else F.lit(max_df)
    eligible = weighted.where(F.col("df") <= bound)
    vocab = largest(eligible.select("term", "occ").distinct(), [], [F.desc("occ"), F.asc("term")], vocab_size, F.col("term"))
    # vocab_size bounds the vocabulary, so it is broadcast.
    return eligible.join(F.broadcast(vocab.select("term")), "term").select(key, "term", "tf", "weight")


def top_tfidf_terms(c: Corpus, key: str = "member", n: int = TOP_TERMS,
                    max_df: float = CLUSTER_MAX_DF, vocab_size: int = CLUSTER_VOCAB,
                    stemmed: bool = False) -> DataFrame:
    """Each key's n highest-weight terms (or stems) of the capped vocabulary."""
    weights = capped_vocabulary_weights(c, key, max_df, vocab_size, stemmed)
    return top_n(weights, [key], [F.desc("weight"), F.asc("term")], n).select(key, "rank", "term", "weight")


def member_top_tfidf_terms(c: Corpus, n: int = TOP_TERMS) -> DataFrame:
    return top_tfidf_terms(c, "member", n)


def hashed_counts(c: Corpus, doc: str, buckets: int) -> DataFrame:
    """``(doc, bucket, tf)``: occurrences of each document's terms per bucket.

    MLlib hashes the terms of one speech at a time, so no array grows beyond
    a speech; the buckets of its speeches then add up to a document's.
    """
    keys = list(dict.fromkeys(["speech_id", doc]))
    speeches = c.terms(keep=keys).groupBy(*keys).agg(F.collect_list("term").alias("terms"))
    hashed = HashingTF(numFeatures=buckets, inputCol="terms", outputCol="cells").transform(speeches)
    cells = F.transform(vector_to_array("cells"), lambda n, i: F.struct(i.alias("bucket"), n.alias("n")))
    filled = hashed.select(doc, F.inline(F.filter(cells, lambda x: x["n"] > 0)))
    return filled.groupBy(doc, "bucket").agg(F.sum("n").cast("long").alias("tf"))


def hashed_term_features(c: Corpus, buckets: int = 10) -> DataFrame:
    """Per speech and bucket: tf and tf-idf with speeches as documents."""
    counts = hashed_counts(c, "speech_id", buckets).withColumnRenamed("bucket", "term")
    weighted = weigh(counts, "speech_id")
    return weighted.select("speech_id", F.col("term").alias("bucket"), "tf",
                           F.col("weight").alias("tfidf"))

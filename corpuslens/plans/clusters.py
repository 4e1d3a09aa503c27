"""Clusters of members, parties and speeches, and who takes part in them.

Member and party clusterings embed each key's top TF-IDF words with
Word2Vec, average them per key and run k-means (MLlib); speeches are
clustered on hashed TF-IDF features. Fits get a seed and a sorted input so a
rerun gives the same assignment. Silhouettes use the squared Euclidean
distance; for label sets given by the data (parties) the silhouette is
computed in closed form from per-label vector sums, without any pairwise
distances.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.operators.ranking import top_n
from corpuslens.operators.similarity import normalize_vectors
from corpuslens.operators.terms import term_counts
from corpuslens.plans.corpus import Corpus
from corpuslens.plans.similarity import main_party
from corpuslens.plans.weights import (CLUSTER_MAX_DF, CLUSTER_VOCAB, capped_vocabulary_weights,
                                      hashed_term_features, top_tfidf_terms)
from corpuslens.session import checkpoint_root, scratch_path, written

SEED = 42
EMBED_DIM = 100
MEMBER_WORDS, MEMBER_K = 15, 15
STEMMED_MEMBER_WORDS, STEMMED_MEMBER_K, STEMMED_VOCAB, STEMMED_ITER = 35, 5, 30_000, 10
# Small-embedding member clustering: words per member, k, vector size,
# vocabulary (members per term at most, size) and k-means iterations.
W2V_MEMBER_WORDS, W2V_MEMBER_K, W2V_DIM, W2V_MAX_DF, W2V_VOCAB, W2V_ITER = 40, 3, 5, 250, 100_000, 5
PARTY_WORDS, PARTY_K = 40, 5
KMEANS_ITER = 100
SPEECH_BUCKETS, SPEECH_K, SPEECH_SEED, SPEECH_ITER = 10, 8, 1, 20


def keyword_sentences(c: Corpus, key: str, n: int, stemmed: bool = False,
                      vocab_size: int = CLUSTER_VOCAB, max_df: float = CLUSTER_MAX_DF) -> DataFrame:
    """``(key, words)``: each key's n top TF-IDF terms (or stems) in rank order."""
    top = top_tfidf_terms(c, key, n, max_df=max_df, vocab_size=vocab_size, stemmed=stemmed)
    return (top.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("p"))
            .select(key, F.transform("p", lambda x: x["term"]).alias("words")))


def embed(sentences: DataFrame, key: str, dim: int = EMBED_DIM, seed: int = SEED) -> tuple[Word2VecModel, DataFrame]:
    """Word2Vec over the word lists; a key's vector is the mean of its words'.

    There is one short list per key. They are read in order from one partition, so reruns learn the same vectors.
    """
    ordered = sentences.repartition(1).sortWithinPartitions(key)
    model = Word2Vec(vectorSize=dim, minCount=0, seed=seed, inputCol="words",
                     outputCol="features").fit(ordered)
    return model, model.transform(ordered).select(key, "features")


def silhouette(pred: DataFrame, features: str = "features", prediction: str = "cluster") -> float:
    """Squared-Euclidean silhouette of an assignment (0 for a single cluster)."""
    if pred.select(prediction).distinct().limit(2).count() < 2:
        return 0.0
    return float(ClusteringEvaluator(featuresCol=features, predictionCol=prediction, metricName="silhouette",
                                     distanceMeasure="squaredEuclidean").evaluate(pred))


def kmeans(vectors: DataFrame, k: int, seed: int, max_iter: int) -> DataFrame:
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(vectors)
    return model.transform(vectors).withColumn("cluster", F.col("cluster").cast("int"))


def _keyword_vectors(c: Corpus, key: str, n: int, stemmed: bool = False,
                     vocab_size: int = CLUSTER_VOCAB, max_df: float = CLUSTER_MAX_DF,
                     dim: int = EMBED_DIM) -> DataFrame:
    """A vector per key with keywords. There are none if every term is used by more than ``max_df`` of the keys."""
    # The lists are learnt from and then embedded; written first, they are made once.
    sentences = written(keyword_sentences(c, key, n, stemmed, vocab_size, max_df), "keyword-lists")
    if sentences.isEmpty():
        return sentences.select(key, array_to_vector(F.array().cast("array<double>")).alias("features"))
    _, vectors = embed(sentences, key, dim)
    checkpoint_root(c.spark)
    return vectors.checkpoint(eager=True)


def write_assignments(df: DataFrame, path: str) -> None:
    """Assignments as CSV text with a header line."""
    df.write.mode("overwrite").option("header", True).csv(path)


def keyword_clusters(c: Corpus, key: str, n: int, k: int, seed: int = SEED,
                     path: str | None = None, stemmed: bool = False,
                     vocab_size: int = CLUSTER_VOCAB, max_iter: int = KMEANS_ITER,
                     max_df: float = CLUSTER_MAX_DF, dim: int = EMBED_DIM) -> DataFrame:
    vectors = _keyword_vectors(c, key, n, stemmed, vocab_size, max_df, dim)
    if vectors.isEmpty():
        pred, score = vectors.withColumn("cluster", F.lit(0)), 0.0
    else:
        pred = kmeans(vectors, k, seed, max_iter)
        score = silhouette(pred)
    out = pred.select(key, "cluster", F.lit(score).alias("silhouette"))
    write_assignments(out.select(key, "cluster"), path or scratch_path(c.spark, f"{key}_clusters"))
    return out


def member_keyword_clusters(c: Corpus, n: int = MEMBER_WORDS, k: int = MEMBER_K) -> DataFrame:
    return keyword_clusters(c, "member", n, k)


def party_keyword_clusters(c: Corpus, n: int = PARTY_WORDS, k: int = PARTY_K) -> DataFrame:
    return keyword_clusters(c, "party", n, k)


def stemmed_member_clusters(c: Corpus, n: int = STEMMED_MEMBER_WORDS,
                            k: int = STEMMED_MEMBER_K, vocab_size: int = STEMMED_VOCAB,
                            max_iter: int = STEMMED_ITER) -> DataFrame:
    """Member clusters as in :func:`member_keyword_clusters`, but over Greek
    stems: a member's keyword list is its n top TF-IDF stems among the
    ``vocab_size`` most frequent, so inflected forms of one word add up
    instead of competing for places in the list."""
    return keyword_clusters(c, "member", n, k, stemmed=True, vocab_size=vocab_size,
                            max_iter=max_iter, path=scratch_path(c.spark, "stemmed_member_clusters"))


def word2vec_member_clusters(c: Corpus, n: int = W2V_MEMBER_WORDS, k: int = W2V_MEMBER_K,
                             dim: int = W2V_DIM, max_df: float = W2V_MAX_DF,
                             vocab_size: int = W2V_VOCAB, max_iter: int = W2V_ITER) -> DataFrame:
    """Members clustered on small word embeddings of their keyword lists.

    Each member's n top TF-IDF terms (the vocabulary keeps terms used by at
    most ``max_df`` members, then the ``vocab_size`` most frequent) are
    embedded with a ``dim``-dimensional Word2Vec; a member's vector is the
    mean of its words' vectors, clustered by k-means with a silhouette.
    """
    return keyword_clusters(c, "member", n, k, vocab_size=vocab_size, max_iter=max_iter,
                            max_df=max_df, dim=dim,
                            path=scratch_path(c.spark, "word2vec_member_clusters"))


def cluster_sizes(c: Corpus) -> DataFrame:
    return member_keyword_clusters(c).groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))


def keyword_embeddings(c: Corpus, n: int = MEMBER_WORDS) -> DataFrame:
    """Word vectors of all words of the members' keyword lists."""
    model, _ = embed(keyword_sentences(c, "member", n), "member")
    return model.getVectors().select(F.col("word").alias("term"), vector_to_array("vector").alias("vector"))


def kmeans_k_sweep(c: Corpus, ks=range(2, 21), n: int = MEMBER_WORDS, parallel: int = 4) -> DataFrame:
    """Silhouette and non-empty clusters of member keyword clusterings per k.

    The fits are independent and seeded, so up to ``parallel`` of them run
    at once from driver threads; each is a distributed MLlib job over the
    same checkpointed vectors, and the rows do not depend on the order.
    """
    vectors = _keyword_vectors(c, "member", n)

    def one(k: int) -> tuple[int, float, int]:
        pred = kmeans(vectors, k, SEED, KMEANS_ITER).cache()
        try:
            return int(k), silhouette(pred), int(pred.select("cluster").distinct().count())
        finally:
            pred.unpersist()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(one, ks))
    return c.spark.createDataFrame(rows, "k int, silhouette double, clusters int")


def _sparse(size: int):
    @F.udf(VectorUDT())
    def build(indices, values):
        pairs = sorted(zip(indices, values))
        return SparseVector(size, [i for i, _ in pairs], [v for _, v in pairs])
    return build


def member_tfidf_clusters(c: Corpus, k: int = MEMBER_K, top_terms: int = 10) -> DataFrame:
    """k-means of members' unit TF-IDF vectors over the capped vocabulary,
    each cluster named by its 10 terms of highest mean weight."""
    weights = capped_vocabulary_weights(c, "member").select("member", "term", F.col("weight").alias("w"))
    unit = normalize_vectors(weights, [], "member")
    checkpoint_root(c.spark)
    unit = unit.checkpoint(eager=True)
    terms = unit.select("term").distinct()
    # The capped vocabulary is bounded by its size parameter, so the term
    # index table is small; one task numbers it.
    index = terms.withColumn("idx", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    size = index.count()
    indexed = unit.join(F.broadcast(index), "term")
    vectors = (indexed.groupBy("member").agg(F.collect_list("idx").alias("i"), F.collect_list("w").alias("v"))
               .select("member", _sparse(size)(F.col("i"), F.col("v")).alias("features"))
               .orderBy("member"))
    pred = kmeans(vectors, k, SEED, KMEANS_ITER).select("member", "cluster")
    members_per_cluster = pred.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    mean_w = (unit.join(pred, "member").groupBy("cluster", "term").agg(F.sum("w").alias("s"))
              .join(members_per_cluster, "cluster").withColumn("mean_w", F.col("s") / F.col("size")))
    named = (top_n(mean_w, ["cluster"], [F.desc("mean_w"), F.asc("term")], top_terms)
             .groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("p"))
             .select("cluster", F.transform("p", lambda x: x["term"]).alias("top_terms")))
    return pred.join(named, "cluster").select("member", "cluster", "top_terms")


def speech_vectors(c: Corpus, buckets: int = SPEECH_BUCKETS) -> DataFrame:
    """Dense hashed TF-IDF vector per speech with at least one term."""
    feats = hashed_term_features(c, buckets)
    cells = [F.sum(F.when(F.col("bucket") == b, F.col("tfidf")).otherwise(0.0)) for b in range(buckets)]
    return (feats.groupBy("speech_id").agg(F.array(*cells).alias("a"))
            .select("speech_id", array_to_vector("a").alias("features")))


def speech_clusters(c: Corpus, k: int = SPEECH_K, seed: int = SPEECH_SEED, max_iter: int = SPEECH_ITER) -> DataFrame:
    """k-means of speeches on hashed TF-IDF vectors, with the silhouette."""
    n = int(c.spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(c.spark)
    vectors = (speech_vectors(c).repartition(n, "speech_id").sortWithinPartitions("speech_id")
               .checkpoint(eager=True))
    pred = kmeans(vectors, k, seed, max_iter)
    score = silhouette(pred)
    return pred.select("speech_id", "cluster", F.lit(score).alias("silhouette"))


def cluster_participation(c: Corpus) -> DataFrame:
    """Speeches of each member and party per speech cluster, with shares."""
    assigned = speech_clusters(c).select("speech_id", "cluster").join(
        c.speeches.select("speech_id", "member", F.trim("political_party").alias("party")), "speech_id")
    member = assigned.select(F.lit("member").alias("key_kind"), F.col("member").alias("key"), "cluster")
    party = (assigned.where(F.col("party").isNotNull())
             .select(F.lit("party").alias("key_kind"), F.col("party").alias("key"), "cluster"))
    counted = member.unionByName(party).groupBy("key_kind", "key", "cluster").agg(
        F.count(F.lit(1)).alias("speeches"))
    return counted.select(
        "key_kind", "key", "cluster", "speeches",
        (F.col("speeches") / F.sum("speeches").over(Window.partitionBy("key_kind", "cluster"))).alias("share_of_cluster"),
        (F.col("speeches") / F.sum("speeches").over(Window.partitionBy("key_kind", "key"))).alias("share_of_key"))


def party_vocabulary_silhouette(c: Corpus) -> DataFrame:
    """Silhouette of members' unit term-count vectors labelled by party.

    With unit vectors, the squared distance is 2 - 2 cos, so a member's mean
    distance to a party follows from its dot product with the party's vector
    sum: only (member, party) dot products are needed, one join on term
    between member vectors and party sums (parties are few).
    """
    counts = term_counts(c.terms(keep=("member",)), ["member"]).select(
        "member", "term", F.col("tf").cast("double").alias("w"))
    unit = normalize_vectors(counts, [], "member")
    labels = main_party(c)
    unit = unit.join(labels, "member")
    checkpoint_root(c.spark)
    unit = unit.checkpoint(eager=True)
    sums = unit.groupBy("party", "term").agg(F.sum("w").alias("s"))
    sizes = labels.join(unit.select("member").distinct(), "member").groupBy("party").agg(
        F.count(F.lit(1)).alias("size"))
    dots = (unit.select("member", F.col("party").alias("own"), "term", "w")
            .join(sums, "term").groupBy("member", "own", "party").agg(F.sum(F.col("w") * F.col("s")).alias("dot")))
    # Mean squared distance to party P; for the own party the member itself
    # is left out (x . x = 1).
    scored = (dots.join(sizes, "party")
              .withColumn("mean_d", F.when(F.col("party") == F.col("own"),
                                           F.when(F.col("size") > 1, 2.0 - 2.0 * (F.col("dot") - 1.0)
                                                  / (F.col("size") - 1)))
                          .otherwise(2.0 - 2.0 * F.col("dot") / F.col("size"))))
    per_member = scored.groupBy("member", "own").agg(
        F.max(F.when(F.col("party") == F.col("own"), F.col("mean_d"))).alias("a"),
        F.min(F.when(F.col("party") != F.col("own"), F.col("mean_d"))).alias("b_seen"))
    per_member = per_member.join(sizes.withColumnRenamed("party", "own"), "own")
    # A party sharing no term with the member lies at distance exactly 2,
    # the largest possible, so it only matters when no other party is seen.
    parties_total = sizes.agg(F.count(F.lit(1))).scalar()
    a = F.col("a")
    b = F.when(parties_total > 1, F.coalesce(F.col("b_seen"), F.lit(2.0)))
    s = (F.when((F.col("size") <= 1) | b.isNull(), F.lit(0.0))
         .otherwise(F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))))
    per_member = per_member.withColumn("s", s)
    by_party = per_member.groupBy(F.col("own").alias("party")).agg(
        F.count(F.lit(1)).alias("members"), F.avg("s").alias("silhouette"))
    overall = per_member.agg(F.count(F.lit(1)).alias("members"), F.avg("s").alias("silhouette")).select(
        F.lit(None).cast("string").alias("party"), "members", "silhouette")
    return by_party.unionByName(overall)

"""Topic models of the speeches (latent Dirichlet allocation).

Speeches become counts over the corpus vocabulary. They are split into terms once;
the vocabulary and the counts both come from the stored terms. The vocabulary,
bounded by ``vocab_size``, and finished topics are all that reaches the driver.
Fits take a seed and go by speech ids, so reruns give the same topics.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions.text import tokenize
from corpuslens.operators.terms import without_stopwords
from corpuslens.operators.topic_model import Topics, fit_topics, part_of
from corpuslens.plans.corpus import Corpus
from corpuslens.plans.text_jobs import VOCAB_SIZE, most_frequent
from corpuslens.session import scratch_path, written

SEED = 42
CORPUS_K = 8
CORPUS_ITER = 100
YEARLY_K = 5
YEARLY_ITER = 70
TOP_TERMS = 10


@dataclass
class CountVectors:
    """Speeches as counts ``(speech_id, member, year, terms, counts, part)`` of the terms
    of a vocabulary ``(term_index, term)``."""

    vectors: DataFrame
    vocabulary: DataFrame


@dataclass
class TopicModel:
    """A fitted model with the vectors it was fitted on."""

    model: Topics
    counts: CountVectors


def count_vectors(c: Corpus, vocab_size: int = VOCAB_SIZE) -> CountVectors:
    """Vectors of all speeches with at least one vocabulary term, stored by part."""
    split = written(c.speeches.select("speech_id", "member", "year", tokenize("speech").alias("tokens")), "speech-terms")
    used = split.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("ctf"))
    vocabulary = written(most_frequent(without_stopwords(used, c.stopwords), vocab_size)
                         .select((F.col("rank") - 1).alias("term_index"), "term"), "vocabulary")
    ranked = [r["term"] for r in vocabulary.orderBy("term_index").collect()]
    path = scratch_path(c.spark, "count_vectors")
    if ranked:
        # Stop words are not in the vocabulary, so they are not counted.
        counted = CountVectorizerModel.from_vocabulary(ranked, inputCol="tokens", outputCol="features").transform(split)
        cells = counted.withColumn("cells", F.unwrap_udt("features"))
        vectors = cells.select("speech_id", "member", "year", F.col("cells.indices").alias("terms"), F.col("cells.values").alias("counts"))
    else:
        vectors = split.select("speech_id", "member", "year", F.array().cast("array<int>").alias("terms"),
                               F.array().cast("array<double>").alias("counts"))
    vectors = vectors.where(F.size("terms") > 0).withColumn("part", part_of("speech_id"))
    vectors.hint("rebalance", F.col("part")).write.partitionBy("part").parquet(path)
    return CountVectors(c.spark.read.schema(vectors.schema).parquet(path), vocabulary)


def _fit(counts: CountVectors, k: int, max_iter: int, seed: int = SEED) -> Topics:
    """The topics of all vectors together."""
    n_terms = counts.vocabulary.count()
    found = fit_topics(counts.vectors.withColumn("scope", F.lit(0)), n_terms, k, max_iter, seed)
    return found.get(0) or Topics(np.ones((k, n_terms)), np.full(k, 1 / k))


def _words(counts: CountVectors) -> list[str]:
    return [r["term"] for r in counts.vocabulary.orderBy("term_index").collect()]


def fit_corpus_topics(c: Corpus, k: int = CORPUS_K, max_iter: int = CORPUS_ITER, seed: int = SEED) -> TopicModel:
    """Fit the topics of all speeches, to be passed to the jobs that use them."""
    counts = count_vectors(c)
    return TopicModel(_fit(counts, k, max_iter, seed), counts)


def corpus_topics(c: Corpus, k: int = CORPUS_K, max_iter: int = CORPUS_ITER,
                  fitted: TopicModel | None = None) -> DataFrame:
    """The k themes of all speeches with their 10 heaviest terms."""
    fitted = fitted or fit_corpus_topics(c, k, max_iter)
    words = _words(fitted.counts)
    rows = [(topic, rank, words[term], weight) for topic, rank, term, weight in fitted.model.heaviest(TOP_TERMS)]
    return c.spark.createDataFrame(rows, "topic int, rank int, term string, weight double")


def _yearly_models(counts: CountVectors, k: int, max_iter: int, parallel: int) -> list[tuple[int, Topics]]:
    """One model per year with vectors, in order of years.

    Up to ``parallel`` years are fitted at once, each spread over tasks. A year's topics depend on its speeches alone.
    """
    n_terms = counts.vocabulary.count()
    years = sorted(r["year"] for r in counts.vectors.select("year").distinct().collect())
    models: dict[int, Topics] = {}
    for start in range(0, len(years), parallel):
        own = counts.vectors.where(F.col("year").isin(years[start:start + parallel]))
        models |= fit_topics(own.withColumn("scope", F.col("year")), n_terms, k, max_iter, SEED)
    return sorted(models.items())


def _listed_words(models: list[tuple[int, Topics]], counts: CountVectors) -> list[tuple]:
    """``(year, topic, rank, term, weight)`` of all yearly models."""
    words = _words(counts)
    return [(year, topic, rank, words[term], weight)
            for year, model in models for topic, rank, term, weight in model.heaviest(TOP_TERMS)]


def yearly_topics(c: Corpus, k: int = YEARLY_K, max_iter: int = YEARLY_ITER, parallel: int = 100) -> DataFrame:
    """One topic model per year over the shared corpus vocabulary."""
    counts = count_vectors(c)
    rows = _listed_words(_yearly_models(counts, k, max_iter, parallel), counts)
    return c.spark.createDataFrame(rows, "year int, topic int, rank int, term string, weight double")


def topic_evolution(c: Corpus, k: int = YEARLY_K, max_iter: int = YEARLY_ITER, parallel: int = 100) -> DataFrame:
    """Each yearly topic with the topic of the latest earlier year that it continues.

    That is the one whose term probabilities have the highest cosine with its
    own, the lowest number on ties; ``shared`` holds the words listed for both.
    A model is k numbers per vocabulary term, so two of them fit the driver.
    """
    counts = count_vectors(c)
    models = _yearly_models(counts, k, max_iter, parallel)
    words: dict[tuple[int, int], set[str]] = {}
    for year, topic, _, term, _ in _listed_words(models, counts):
        words.setdefault((year, topic), set()).add(term)

    def unit_topics(model: Topics) -> np.ndarray:
        weights = model.topicsMatrix().toArray()
        return weights / np.linalg.norm(weights, axis=0)

    rows, earlier = [], None
    for year, model in models:
        topics = unit_topics(model)
        if earlier is not None:
            prev_year, prev_topics = earlier
            cosines = np.minimum(topics.T @ prev_topics, 1.0)
            for topic, best in enumerate(cosines.argmax(axis=1).tolist()):
                shared = sorted(words[year, topic] & words[prev_year, best])
                rows.append((year, topic, prev_year, best, float(cosines[topic, best]), shared))
        earlier = year, topics
    return c.spark.createDataFrame(
        rows, "year int, topic int, prev_year int, prev_topic int, similarity double, shared array<string>")


def speech_topic_mix(c: Corpus, k: int = CORPUS_K, max_iter: int = CORPUS_ITER,
                     fitted: TopicModel | None = None) -> DataFrame:
    """Topic mixture and dominant topic of every speech with vocabulary terms."""
    fitted = fitted or fit_corpus_topics(c, k, max_iter)
    mixed = fitted.model.mixtures(fitted.counts.vectors, ["speech_id", "member", "year"])
    return mixed.withColumn("dominant", (F.array_position("mix", F.array_max("mix")) - 1).cast("int"))


def speech_topics(c: Corpus, **options) -> DataFrame:
    """:func:`speech_topic_mix` without the speakers."""
    return speech_topic_mix(c, **options).select("speech_id", "mix", "dominant")


def member_topic_profile(c: Corpus, fitted: TopicModel | None = None) -> DataFrame:
    """Mean topic mixture of each member's scored speeches."""
    mix = speech_topic_mix(c, fitted=fitted)
    exploded = mix.select("member", F.posexplode("mix").alias("topic", "share"))
    return (exploded.groupBy("member", F.col("topic").cast("int").alias("topic"))
            .agg(F.avg("share").alias("share"), F.count(F.lit(1)).alias("speeches")))


def topic_prevalence_by_year(c: Corpus, k: int = CORPUS_K, fitted: TopicModel | None = None) -> DataFrame:
    """Share of each year's scored speeches whose dominant topic is each topic."""
    fitted = fitted or fit_corpus_topics(c, k)
    k = fitted.model.getK()
    mix = speech_topic_mix(c, fitted=fitted)
    counts = mix.groupBy("year", "dominant").agg(F.count(F.lit(1)).alias("n"))
    per_year = mix.groupBy("year").agg(F.count(F.lit(1)).alias("total"))
    grid = per_year.select("year", "total", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("topic"))
    joined = grid.join(counts.withColumnRenamed("dominant", "topic"), ["year", "topic"], "left")
    return joined.select("year", F.col("topic").cast("int").alias("topic"),
                         F.coalesce("n", F.lit(0)).cast("long").alias("speeches"),
                         (F.coalesce("n", F.lit(0)) / F.col("total")).alias("share"))


def topic_count_sweep(c: Corpus, ks=(5, 8, 10, 15), max_iter: int = CORPUS_ITER, holdout: float = 0.2,
                      parallel: int = 4) -> DataFrame:
    """Held-out perplexity of topic models with k topics, to choose k.

    Speeches are split by a hash of their id (so the split does not depend on
    partitioning); each model is fitted on the rest and scored on the
    held-out part. Up to ``parallel`` fits run at once.
    """
    counts = count_vectors(c)
    held = F.pmod(F.xxhash64("speech_id", F.lit(SEED)), F.lit(1000)) < int(holdout * 1000)
    train, test = CountVectors(counts.vectors.where(~held), counts.vocabulary), counts.vectors.where(held)
    terms = test.agg(F.sum(F.aggregate("counts", F.lit(0.0), lambda total, n: total + n))).first()[0] or 0

    def score(k: int) -> tuple[int, float, float, float]:
        likelihood = _fit(train, k, max_iter).log_likelihood(test)
        # Log perplexity is the negated log likelihood per held-out term.
        log_perplexity = -likelihood / terms if terms else float("nan")
        return int(k), log_perplexity, math.exp(log_perplexity), likelihood

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(score, ks))
    return c.spark.createDataFrame(
        rows, "k int, log_perplexity double, perplexity double, log_likelihood double")

"""Topic fits: what a turn reads, what inference settles on, and the vectors that topics are learnt from."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpuslens.operators import topic_model
from corpuslens.plans import text_jobs, topics
from tests.fixtures import corpus_of, speech_row


def test_a_turn_reads_its_own_part_only(spark):
    docs = spark.range(60).select(
        F.lit(0).alias("scope"), F.col("id").alias("speech_id"), (F.col("id") % 20).cast("int").alias("part"),
        F.expr("array(0, 1)").alias("terms"), F.expr("array(2D, 1D)").alias("counts"))
    others_fail = docs.withColumn("terms", F.when(F.col("part") == 0, F.col("terms")).otherwise(
        F.raise_error(F.lit("another part was read")).cast("array<int>")))
    found = topic_model.fit_topics(others_fail, 2, k=2, turns=1, seed=1)
    assert found[0].topicsMatrix().toArray().shape == (2, 2)


def test_themes_without_common_words_are_told_apart(spark):
    docs = spark.range(400).select(
        F.lit(0).alias("scope"), F.col("id").alias("speech_id"), topic_model.part_of("id").alias("part"),
        F.expr("if(id % 2 = 0, array(0, 1, 2), array(3, 4, 5))").alias("terms"), F.expr("array(9D, 9D, 9D)").alias("counts"))
    model = topic_model.fit_topics(docs, 6, k=2, turns=15, seed=1)[0]
    mix = {r["speech_id"]: r["mix"] for r in model.mixtures(docs, ["speech_id"]).collect()}
    even, odd = np.array(mix[0]), np.array(mix[1])
    assert len(mix) == 400 and even.argmax() != odd.argmax() and min(even.max(), odd.max()) > 0.9


def test_inference_settles_where_another_update_changes_nothing():
    rng = np.random.default_rng(3)
    of_terms, counts, prior = rng.random((20, 30, 4)), rng.integers(0, 4, (20, 30)).astype(float), np.full(4, 0.25)
    found = topic_model._settle(of_terms, counts, prior)
    topics = np.exp(topic_model._expected_log(found))
    share = counts / np.einsum("dwt,dt->dw", of_terms, topics)
    again = prior + topics * np.einsum("dw,dwt->dt", share, of_terms)
    assert found.sum(axis=1) == pytest.approx(counts.sum(axis=1) + 1)
    assert (np.abs(again - found).mean(axis=1) < 2e-3).all()


def test_vectors_hold_the_counts_of_the_vocabulary(spark):
    rows = [speech_row(1, "A", "01/02/2011", "alpha beta alpha και gamma"), speech_row(2, "B", "01/02/2012", "beta beta delta"),
            speech_row(3, "B", "01/02/2012", "και για")]
    c = corpus_of(spark, rows)
    found = topics.count_vectors(c, vocab_size=3)
    got = {(r["speech_id"], t, n) for r in found.vectors.collect() for t, n in zip(r["terms"], r["counts"], strict=True)}
    assert got == {tuple(r) for r in text_jobs.speech_count_vectors(c, vocab_size=3).collect()}

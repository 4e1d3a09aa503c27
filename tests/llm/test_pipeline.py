"""The stages one after the other on a whole small table."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages(spark, root):
    folder = os.path.join(root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        if name != "packing":
            assert docs.columns == before.columns
        docs = spark.createDataFrame(docs.toArrow()) if name != "packing" else docs
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] and counts[2] > 0.5 * counts[0]
    assert docs.filter("length = 0 or offset + length > 2048").isEmpty()


def test_run(spark, root):
    assert corpus_pipeline.run(spark, os.path.join(root, "sf0.001")).count() > 0

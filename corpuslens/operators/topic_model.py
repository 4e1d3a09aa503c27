"""Topics of one or many collections of documents (latent Dirichlet allocation).

Topics are learnt by online variational Bayes (Hoffman, Blei and Bach, 2010): every
turn infers the topics of a twentieth of the documents and moves the model
towards them. Documents are dealt into twenty parts once and stored by part, so a
turn reads its own part only and twenty turns read each document once.

All collections learn in the same turns. Their documents are spread over tasks,
and so are the sums for the new topics. The model itself stays in a table between
turns; only the finished topics, k numbers per term, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.session import written

PARTS = 20
# A turn moves the model by (OFFSET + turn) ** -DECAY.
OFFSET, DECAY = 1024, 0.51
# The topics of a document are settled when their weights change by less on average.
SETTLED = 1e-3
# Slices of documents in a turn, and documents that a slice holds at least, if there are more, and at most.
SLICES, LEAST_DOCS, MOST_DOCS = 48, 500, 20_000
# Terms of the documents inferred together inside a task.
CHUNK = 16_384
# Longest extrapolation of updates, and a number that keeps quotients finite.
LONGEST, TINY = 16.0, 1e-100

MODEL = "scope int, topic int, weights array<float>, prior double, spread double, docs long"


def part_of(doc: str) -> Column:
    """The part of a document, by its id."""
    return F.pmod(F.xxhash64(F.lit("part"), doc), F.lit(PARTS)).cast("int")


def _digamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    r = 1 / (y * y)
    series = r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r * (1 / 240 - r / 132))))
    return np.log(y) - 0.5 / y - series - sum(1 / (x + i) for i in range(6))


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    r = 1 / (y * y)
    return 1 / y + r / 2 + r / y * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r / 30))) + sum(1 / (x + i) ** 2 for i in range(6))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    return np.vectorize(math.lgamma, otypes=[float])(x)


def _expected_log(weights: np.ndarray) -> np.ndarray:
    """Expected logarithms of the shares that each row's Dirichlet weights describe."""
    return _digamma(weights) - _digamma(weights.sum(axis=-1, keepdims=True))


class _Inferred(NamedTuple):
    """Some documents of like length: their places, padded terms and counts, and their topic weights."""

    place: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    of_terms: np.ndarray
    weights: np.ndarray

    def chances(self) -> tuple[np.ndarray, np.ndarray]:
        """Each document's expected topics, and the chance of each of its terms under them."""
        topics = np.exp(_expected_log(self.weights))
        return topics, np.matmul(self.of_terms, topics[:, :, None])[:, :, 0] + TINY


def _infer(docs: pa.Table | pa.RecordBatch, words: np.ndarray, prior: np.ndarray) -> Iterator[_Inferred]:
    """Topic weights of all documents; ``words`` holds each term's expected share of each topic."""
    terms, counts = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in (docs["terms"], docs["counts"]))
    lengths = np.diff(terms.offsets.to_numpy())
    starts, terms, counts = np.cumsum(lengths) - lengths, terms.flatten().to_numpy(), counts.flatten().to_numpy()
    order, first = np.argsort(-lengths, kind="stable"), 0
    while first < len(order):
        width = int(lengths[order[first]])
        place = order[first:first + max(1, CHUNK // width)]
        first += len(place)
        filled = np.arange(width) < lengths[place][:, None]
        at = np.where(filled, starts[place][:, None] + np.arange(width), 0)
        own, n = terms[at], np.where(filled, counts[at], 0.0)
        yield _Inferred(place, own, n, words[own], _settle(words[own], n, prior))


def _settle(of_terms: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Topic weights that another update would leave as they are.

    Plain updates creep towards that point, so after two of them their course is
    carried on (squared extrapolation, Varadhan and Roland, 2008).
    """
    def updated(weights: np.ndarray) -> np.ndarray:
        topics = np.exp(_expected_log(weights))
        share = counts / (np.matmul(of_terms, topics[:, :, None])[:, :, 0] + TINY)
        return prior + topics * np.matmul(share[:, None, :], of_terms)[:, 0, :]

    found = np.empty((len(counts), len(prior)))
    open_, weights = np.arange(len(found)), updated(np.ones_like(found))
    while len(open_):
        one = updated(weights)
        two, way = updated(one), one - weights
        bend = two - one - way
        reach = np.clip(np.sqrt((way ** 2).sum(axis=1) / ((bend ** 2).sum(axis=1) + TINY)), 1, LONGEST)[:, None]
        ahead = np.maximum(weights + 2 * reach * way + reach ** 2 * bend, prior)
        weights = updated(ahead)
        found[open_] = weights
        moving = np.abs(weights - ahead).mean(axis=1) > SETTLED
        open_, weights, of_terms, counts = open_[moving], weights[moving], of_terms[moving], counts[moving]
    return found


def _learn(docs: pa.Table, words: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of each term that the documents' topics explain, per topic, and the sum of the topics' expected logarithms."""
    terms, shares, of_docs, logs, done = [], [], [], [], 0
    for some in _infer(docs, words, prior):
        filled = some.counts > 0
        terms.append(some.terms[filled])
        shares.append((some.counts / some.chances()[1])[filled])
        of_docs.append(np.nonzero(filled)[0] + done)
        logs.append(_expected_log(some.weights))
        done += len(some.place)
    term, share, doc, log = (np.concatenate(x) for x in (terms, shares, of_docs, logs))
    topics = np.exp(log)
    return np.array([np.bincount(term, share * topics[doc, t], len(words)) * words[:, t] for t in range(len(prior))]), log.sum(axis=0)


def _next_prior(prior: np.ndarray, spread: np.ndarray, docs: int, step: float) -> np.ndarray:
    """The documents' prior after one Newton step towards the mean expected logarithms of their topics."""
    if not docs:
        return prior
    gradient = docs * (spread - _expected_log(prior))
    c, q = docs * _trigamma(prior.sum()), -docs * _trigamma(prior)
    moved = prior - step * (gradient - (gradient / q).sum() / (1 / c + (1 / q).sum())) / q
    return moved if (moved > 0).all() else prior


def _step(turn: int) -> float:
    return (OFFSET + turn) ** -DECAY


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(float)


def _lists(rows: list[np.ndarray | None]) -> pa.Array:
    """Rows as lists of short floats, which halve what tasks exchange."""
    return pa.array([None if row is None else row.astype(np.float32) for row in rows], pa.list_(pa.float32()))


@dataclass
class Topics:
    """Finished topics: ``weights`` per topic and term, and the prior of documents over topics."""

    weights: np.ndarray
    prior: np.ndarray

    def getK(self) -> int:
        return len(self.prior)

    def topicsMatrix(self) -> DenseMatrix:
        """Weights with a row per term and a column per topic, as MLlib's models give them."""
        k, terms = self.weights.shape
        return DenseMatrix(terms, k, self.weights.ravel())

    def heaviest(self, n: int) -> list[tuple[int, int, int, float]]:
        """``(topic, rank, term index, probability)`` of each topic's n heaviest terms."""
        shares = self.weights / self.weights.sum(axis=1, keepdims=True)
        return [(topic, rank, int(term), float(row[term])) for topic, row in enumerate(shares)
                for rank, term in enumerate(np.argsort(-row, kind="stable")[:n], 1)]

    def mixtures(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns and ``mix``, the share of each topic, per document."""
        def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, prior = model.value
            words = np.exp(_expected_log(weights)).T.copy()
            for batch in batches:
                shares = np.empty((batch.num_rows, len(prior)))
                for some in _infer(batch, words, prior):
                    shares[some.place] = some.weights / some.weights.sum(axis=1, keepdims=True)
                mix = pa.ListArray.from_arrays(np.arange(0, shares.size + 1, len(prior), dtype=np.int32), shares.ravel())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), mix], [*keep, "mix"])

        model = docs.sparkSession.sparkContext.broadcast((self.weights, self.prior))
        return docs.select(*keep, "terms", "counts").mapInArrow(infer, docs.select(*keep, F.array(F.lit(0.0)).alias("mix")).schema)

    def log_likelihood(self, docs: DataFrame) -> float:
        """Lower bound of the documents' log likelihood under these topics."""
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights, prior = model.value
            words = np.exp(_expected_log(weights)).T.copy()
            for batch in batches:
                total = 0.0
                for some in _infer(batch, words, prior):
                    found, logs = some.weights, _expected_log(some.weights)
                    total += float((some.counts * np.log(some.chances()[1])).sum())
                    total += float(((prior - found) * logs + _log_gamma(found) - _log_gamma(prior)).sum())
                    total += float((_log_gamma(prior.sum()) - _log_gamma(found.sum(axis=1))).sum())
                yield pa.RecordBatch.from_arrays([pa.array([total])], ["bound"])

        model = docs.sparkSession.sparkContext.broadcast((self.weights, self.prior))
        bounds = docs.select("terms", "counts").mapInArrow(score, "bound double")
        # Decimals add up to the same sum in any order.
        of_docs = float(bounds.agg(F.sum(F.col("bound").cast("decimal(28,6)"))).first()[0] or 0)
        k, terms = self.weights.shape
        of_topics = ((1 / k - self.weights) * _expected_log(self.weights) + _log_gamma(self.weights)).sum()
        of_topics -= _log_gamma(self.weights.sum(axis=1)).sum() + k * (terms * math.lgamma(1 / k) - math.lgamma(terms / k))
        return of_docs + float(of_topics)


def fit_topics(docs: DataFrame, terms: int, k: int, turns: int, seed: int) -> dict[int, Topics]:
    """The k topics of each collection (``scope``) of ``docs``, in order of scopes.

    ``docs`` holds ``(scope, speech_id, part, terms, counts)``: the indices below ``terms`` of
    each document's terms, and their counts. It should be stored by ``part``.
    """
    spark = docs.sparkSession
    sizes = {r["scope"]: r["count"] for r in docs.groupBy("scope").count().collect()}
    if not sizes:
        return {}
    largest = max(sizes.values()) / PARTS
    slices = max(1, min(SLICES // len(sizes), int(largest / LEAST_DOCS)), math.ceil(largest / MOST_DOCS))
    sums = f"{MODEL}, slice int, sums array<float>"

    def learn(turn: int):
        def run(key: tuple[pa.Scalar, ...], rows: pa.Table, model: pa.Table) -> pa.Table:
            """The sums of one slice of a collection's documents; the first slice also hands the model on."""
            model = model.sort_by("topic")
            if turn:
                weights = _matrix(model["weights"])
            else:
                weights = np.array([np.random.default_rng([seed, t]).gamma(100.0, 0.01, terms) for t in range(k)])
            prior = _next_prior(model["prior"].to_numpy(), model["spread"].to_numpy(), model["docs"][0].as_py(), _step(turn))
            scope, part = (x.as_py() for x in key)
            found, spread = [None] * k, np.zeros(k)
            if rows.num_rows:
                found, spread = _learn(rows.sort_by("speech_id"), np.exp(_expected_log(weights)).T.copy(), prior)
            return pa.table({
                "scope": pa.array([scope] * k, pa.int32()), "topic": pa.array(range(k), pa.int32()),
                "weights": _lists([None] * k if part else list(weights)),
                "prior": prior, "spread": spread, "docs": pa.array([rows.num_rows] * k, pa.int64()),
                "slice": pa.array([part] * k, pa.int32()), "sums": _lists(list(found))})
        return run

    def moved(turn: int):
        def run(rows: pa.Table) -> pa.Table:
            """One topic, moved towards the sums of all slices."""
            rows = rows.sort_by("slice")
            first, n = rows.slice(0, 1), sum(rows["docs"].to_pylist())
            weights, spread = _matrix(first["weights"])[0], 0.0
            if n:
                step, total = _step(turn + 1), np.zeros(terms)
                for found in rows["sums"]:
                    if found.is_valid:
                        total += found.values.to_numpy()
                weights = (1 - step) * weights + step * (1 / k + total * (sizes[first["scope"][0].as_py()] / n))
                spread = math.fsum(rows["spread"].to_pylist()) / n
            return pa.table({"scope": first["scope"], "topic": first["topic"], "weights": _lists([weights]),
                             "prior": first["prior"], "spread": [spread], "docs": pa.array([n], pa.int64())})
        return run

    model = spark.createDataFrame([(s, t, None, 1 / k, 0.0, 0) for s in sizes for t in range(k)], MODEL)
    for turn in range(turns):
        rows = (docs.where(F.col("part") == turn % PARTS).select("scope", "speech_id", "terms", "counts")
                .withColumn("slice", F.pmod(F.xxhash64("speech_id"), F.lit(slices)).cast("int")))
        copies = model.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        found = rows.groupBy("scope", "slice").cogroup(copies.groupBy("scope", "slice")).applyInArrow(learn(turn), sums)
        model = written(found.groupBy("scope", "topic").applyInArrow(moved(turn), MODEL), "topics")

    done: dict[int, Topics] = {}
    rows = model.toArrow().sort_by([("scope", "ascending"), ("topic", "ascending")])
    for start in range(0, rows.num_rows, k):
        own = rows.slice(start, k)
        prior = _next_prior(own["prior"].to_numpy(), own["spread"].to_numpy(), own["docs"][0].as_py(), _step(turns))
        done[own["scope"][0].as_py()] = Topics(_matrix(own["weights"]), prior)
    return done

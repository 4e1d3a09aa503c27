"""Tagging toxic words with a linear-chain conditional random field.

The tagger has two states, clean and toxic. A word's score for the toxic state
comes from hashed weights of the word and its beginnings; transition scores tie it to its
neighbours. The forward-backward marginals give each word a probability. A document's
score follows from how many toxic words they expect and how sure the surest one is, and
words from 0.5 up are reported by place.

Labels exist for whole documents only. Words are labelled from them first: a word of
a toxic document is toxic if it, or a beginning of it, occurs in toxic documents
more often than chance allows and hardly ever in others.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.llm.batches import split_words, steps, take_ranges
from corpuslens.llm.tables import unit_draw
from corpuslens.session import table_path

BITS = 18
EDGES = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¿¡«»“”‘’…"
BEGINNINGS = (4, 5, 6, 7, 8)
STEADY = 100


def word_features(word: str) -> list[int]:
    """Hashed features: the word without marks at its ends, and its beginnings."""
    word = word.strip(EDGES).lower()
    if not word:
        return [0]
    return [zlib.crc32(word.encode()) >> 32 - BITS,
            *(zlib.crc32(word[:n].encode(), n) >> 32 - BITS for n in BEGINNINGS if len(word) >= n)]


@dataclass
class Tagger:
    """Feature weights, the score every word starts from, the 2 x 2 transition factors
    between clean (0) and toxic (1), and how word probabilities make a document's score."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    summary: np.ndarray


class WordOdds:
    """Factors by which words favour the toxic state; recent words are kept, up to ``remembered``."""

    def __init__(self, tagger: Tagger, remembered: int = 300_000):
        self.weights, self.bias = tagger.weights.tolist(), tagger.bias
        self.remembered, self.known = remembered, {}

    def __call__(self, words: list[str]) -> np.ndarray:
        if len(self.known) > self.remembered:
            self.known.clear()
        known, weights, out = self.known, self.weights, []
        for word in words:
            if (found := known.get(word)) is None:
                found = known[word] = self.bias + sum(weights[f] for f in word_features(word))
            out.append(found)
        return np.exp(np.clip(np.array(out, float), -30, 30))


def messages(odds: np.ndarray, offsets: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How much the words up to each word, and those after it, favour the toxic state there, for many texts at once.

    The forward and the backward pass keep only the ratio of the two states' messages, and move one word at a
    time through all texts that are long enough.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = offsets[:-1][order], lengths[order]
    longest = int(lengths.max(initial=0))
    reach = np.searchsorted(-lengths, -np.arange(longest), side="left")
    (a, b), (c, d) = factors
    ahead, back = np.empty_like(odds), np.empty_like(odds)
    x = np.full(len(lengths), b / a)
    for t in range(longest):
        here = first[:reach[t]] + t
        x = x[:reach[t]]
        if t:
            x = (b + d * x) / (a + c * x)
        x = x * odds[here]
        ahead[here] = x
    y = np.ones(0)
    for t in range(longest - 1, -1, -1):
        here = first[:reach[t]] + t
        if t < longest - 1:
            after = odds[here[:len(y)] + 1] * y
            y = (c + d * after) / (a + b * after)
        y = np.concatenate([y, np.ones(reach[t] - len(y))])
        back[here] = y
    return ahead, back


def marginals(odds: np.ndarray, offsets: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Probability of the toxic state at every word of many texts."""
    ahead, back = messages(odds, offsets, factors)
    return ahead * back / (1 + ahead * back)


def expected(odds: np.ndarray, offsets: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same probabilities, and how often each state is expected to follow each other one. Texts begin after a clean word."""
    ahead, back = messages(odds, offsets, factors)
    found = ahead * back / (1 + ahead * back)
    begins = np.zeros(len(odds), bool)
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    later = np.flatnonzero(~begins)
    before, here = ahead[later - 1], odds[later] * back[later]
    joint = np.stack([np.ones(len(later)), here, before, before * here]) * factors.reshape(4, 1)
    moved = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
    moved[0] += (1 - found[begins]).sum(), found[begins].sum()
    return found, moved


def summaries(found: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text: 1, the log of its expected toxic words, and the largest log odds of a word."""
    out = np.zeros((len(offsets) - 1, 3))
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        first = offsets[:-1][filled]
        top = np.clip(np.maximum.reduceat(found, first), 1e-4, 1 - 1e-4)
        out[filled] = np.stack([np.ones(len(filled)), np.log(np.add.reduceat(np.where(found > 0.1, found, 0), first) + 0.1),
                                np.log(top / (1 - top))], axis=1)
    return out


def regress(rows: np.ndarray, truth: np.ndarray, pull: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps."""
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (truth - p) - pull * weights
        weights += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + pull * np.eye(len(weights)), slope)
    return weights


def label_words(offsets: np.ndarray, codes: np.ndarray, features: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Whether each word of the sample is toxic. ``features`` are those of the distinct words, ``counts`` how many each has.

    Near copies share rare words that say nothing about toxicity. Documents with the same
    smallest hash of three words in a row therefore count as one.
    """
    hashes = np.random.default_rng(3).integers(1 << 62, size=len(counts))[codes]
    runs = hashes ^ np.roll(hashes, -1) * 3 ^ np.roll(hashes, -2) * 5
    filled = np.diff(offsets) > 0
    copies = np.zeros(len(toxic), np.int64)
    copies[filled] = np.minimum.reduceat(runs, offsets[:-1][filled])
    groups, group_of = np.unique(np.stack([copies, toxic.astype(np.int64)]), axis=1, return_inverse=True)
    group_toxic = groups[1].astype(float)
    words = np.repeat(group_of.ravel(), np.diff(offsets))
    pairs = np.unique(words * len(counts) + codes)
    starts = np.cumsum(counts) - counts
    total, bad = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS)
    for part in np.split(pairs, np.searchsorted(pairs, np.arange(200, len(group_toxic), 200) * len(counts))):
        group, word = np.divmod(part, len(counts))
        seen = np.unique(np.repeat(group, counts[word]) << BITS | take_ranges(features, starts[word], counts[word]))
        group, feature = seen >> BITS, seen & (1 << BITS) - 1
        total += np.bincount(feature, minlength=1 << BITS)
        bad += np.bincount(feature, group_toxic[group], minlength=1 << BITS)
    surprise = bad * -np.log(min(group_toxic.mean(), 0.5))
    often = bad >= 0.015 * group_toxic.sum()
    telling = often & (bad >= 0.7 * total) & (surprise > np.log(max(2, (total >= 3).sum())))
    return np.maximum.reduceat(telling[features], starts)[codes] & np.repeat(toxic > 0, np.diff(offsets))


def seen_moves(labels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each state follows each other one in labelled texts, in the form of :func:`expected`."""
    before = np.roll(labels, 1)
    before[offsets[:-1][np.diff(offsets) > 0]] = False
    return np.bincount(before * 2 + labels.astype(np.int64), minlength=4).reshape(2, 2)


def train(texts: list[str], toxic: np.ndarray, rounds: int = 40, rate: float = 0.5, segment: int = 64) -> Tagger:
    """Fit the tagger by gradient ascent on the likelihood of the word labels of whole texts.

    Each slope is what the labels count less what the tagger expects, for features as well as for transitions.
    The transition from clean to clean is the measure of the others and stays as it is. The others are held to
    where they start as if by ``STEADY`` words, so a small sample can't make unknown words suspicious.
    """
    weights, bias, moves = np.zeros(1 << BITS), -3.0, np.log([[1.0, 0.1], [1.0, 0.5]])
    offsets, codes, distinct = split_words(pa.array(texts, pa.string()))
    if not len(codes) or not toxic.any():
        return Tagger(weights, -30.0, np.exp(moves), np.array([-30.0, 0, 0]))
    flat, counts = array("q"), np.zeros(len(distinct), np.int64)
    for n, word in enumerate(distinct):
        found = word_features(word.as_py())
        flat.extend(found)
        counts[n] = len(found)
    features = np.frombuffer(flat, np.int64)
    labels = label_words(offsets, codes, features, counts, toxic)
    cuts = np.unique(np.concatenate([offsets, np.arange(0, len(codes), segment)]))
    starts = np.cumsum(counts) - counts
    speed, pull = np.full(1 << BITS, 1e-3), 1e-4
    start, seen = moves.copy(), seen_moves(labels, cuts)
    truth = np.bincount(codes, labels, minlength=len(counts))
    for _ in range(rounds):
        scores = np.add.reduceat(weights[features], starts) + bias
        found, moved = expected(np.exp(np.clip(scores, -30, 30))[codes], cuts, np.exp(moves))
        error = truth - np.bincount(codes, found, minlength=len(counts))
        slope = np.bincount(features, np.repeat(error, counts), minlength=1 << BITS) - pull * weights
        speed += slope * slope
        weights += rate * slope / np.sqrt(speed)
        slope = seen - moved - STEADY * (moves - start)
        slope[0, 0] = 0
        moves += rate * slope / (moved + STEADY)
    odds = np.exp(np.clip(np.add.reduceat(weights[features], starts) + bias, -30, 30))[codes]
    return Tagger(weights, bias, np.exp(moves), regress(summaries(marginals(odds, offsets, np.exp(moves)), offsets), toxic))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 3000, sample_chars: int = 30_000_000) -> Tagger:
    """Fit on at most ``sample`` labelled documents of ``sample_chars`` characters together, drawn by their id.

    Documents whose crc32(doc_id) is divisible by 5 are held out. Rows without
    id, text or label are left out. Without toxic examples, nothing is toxic. One task
    trains the tagger, and only its weights come back.
    """
    usable = labels.filter("doc_id is not null and toxic is not null").filter(~held_out(F.col("doc_id")))
    draw = unit_draw(F.lit("toxic"), F.col("doc_id"))
    drawn = (usable.select("doc_id", F.col("toxic").cast("double").alias("_toxic")).dropDuplicates(["doc_id"])
             .orderBy(draw, "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(drawn), "doc_id")
    # These are as many rows as the sample holds, so one task can count their characters.
    so_far = F.sum(F.length("text")).over(Window.partitionBy(F.lit(0)).orderBy(draw, "doc_id", "text"))
    rows = rows.withColumn("_chars", so_far).filter(F.col("_chars") <= sample_chars).select("text", "_toxic")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: dict[str, float] = {}
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                texts[text] = max(toxic, texts.get(text, 0.0))
        found = train(sorted(texts), np.array([texts[t] for t in sorted(texts)], float))
        used = np.flatnonzero(found.weights)
        yield pa.record_batch({name: pa.array([x.tolist()]) for name, x in (
            ("used", used), ("weights", found.weights[used]), ("rest", np.concatenate([[found.bias], found.moves.ravel(), found.summary])))})

    trained = rows.repartition(1).mapInArrow(run, "used array<long>, weights array<double>, rest array<double>").toArrow()
    if not trained.num_rows:
        return train([], np.zeros(0))
    used, values, rest = (column.combine_chunks().flatten().to_numpy() for column in trained.columns)
    weights = np.zeros(1 << BITS)
    weights[used] = values
    return Tagger(weights, float(rest[0]), rest[1:5].reshape(2, 2), rest[5:])


def held_out(doc_id):
    return F.crc32(doc_id.cast("string")) % 5 == 0


def tag(batch: pa.RecordBatch, odds: WordOdds, tagger: Tagger) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets, word probabilities, and the score of each text (0 if it has no words)."""
    offsets, codes, distinct = split_words(batch.column("text"))
    found = marginals(odds(distinct.to_numpy(zero_copy_only=False).tolist())[codes], offsets, tagger.moves)
    scores = 1 / (1 + np.exp(-np.clip(summaries(found, offsets) @ tagger.summary, -30, 30)))
    return offsets, found, np.where(np.diff(offsets) > 0, scores, 0.0)


def toxic_spans(text: str, found: np.ndarray) -> list[dict[str, int]]:
    """Places of the toxic words, in code points; neighbours are joined."""
    spans: list[dict[str, int]] = []
    last = -2
    for n, word in enumerate(re.finditer(r"[^ \t-\r]+", text)):
        if found[n] >= 0.5:
            if last == n - 1:
                spans[-1]["end"] = word.end()
            else:
                spans.append({"start": word.start(), "end": word.end()})
            last = n
    return spans


def score(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """doc_id, score (0 to 1) and toxic spans of every text; null and empty texts score 0."""
    place = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds = WordOdds(tagger)
        for batch in steps(batches, "text"):
            offsets, found, scores = tag(batch, odds, tagger)
            texts = batch.column("text")
            spans = [toxic_spans(texts[row].as_py(), found[offsets[row]:offsets[row + 1]]) if s >= 0.5 else [] for row, s in enumerate(scores)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores), "spans": pa.array(spans, place)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, spans array<struct<start: long, end: long>>")


def without_toxic(docs: DataFrame, tagger: Tagger, most: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose texts score below ``most``, unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds = WordOdds(tagger)
        for batch in steps(batches, "text"):
            yield batch.filter(pa.array(tag(batch, odds, tagger)[2] < most))

    return docs.mapInArrow(run, docs.schema)


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones that are not held out."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    scores = score(docs, fit(docs, spark.read.parquet(table_path(sf_dir, "labels"))))
    return scores.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")

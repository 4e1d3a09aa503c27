"""Ranked search of texts by the words of many items, in one scan of the texts.

All words of the items make an Aho-Corasick automaton, each with a guard at both ends so that it only
matches whole words. The automaton reads every text as it is and counts the words in it,
so no index of the documents is needed. A first scan gives the statistics of the words, a
second one the scores; its matches lead from words to the items that hold them.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.llm.batches import steps, take_ranges
from corpuslens.operators.ranking import top_n
from corpuslens.session import table_path

#: A word is a run of digits, letters and characters beyond ASCII. Only A to Z are lower-cased.
SEARCH_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Bytes of item text behind one automaton. More items are dealt into groups, each with scans of its own.
GROUP_BYTES = 1 << 20
#: Scores computed at once.
SCORES = 1 << 21

PLAIN = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else ord(" ") for b in range(256))


@dataclass
class Items:
    """Items and their words: words[w] is in the items item[start[w]:start[w] + count[w]] of ids."""

    ids: pa.Array
    words: list[str]
    item: np.ndarray
    start: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Items:
        """From distinct rows of item_id and word."""
        ids, words = (rows.column(c).combine_chunks().dictionary_encode("encode") for c in ("item_id", "word"))
        item, word = (x.indices.to_numpy(zero_copy_only=False) for x in (ids, words))
        count = np.bincount(word, minlength=len(words.dictionary))
        return cls(ids.dictionary, words.dictionary.to_pylist(), item[np.argsort(word, kind="stable")], np.cumsum(count) - count, count)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for number, word in enumerate(self.words):
            # The bytes of texts are read as characters, which saves decoding them.
            found.add_word(f" {word.encode().decode('latin-1')} ", number)
        if self.words:
            found.make_automaton()
        return found


def matches(texts: pa.Array, items: Items, automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, word and occurrences of every word of the items in every text, and the number of all words of each text."""
    rows = pc.fill_null(texts.cast(pa.large_binary()), b"").to_pylist()
    joined = b" ".join([b"", *rows, b""]).translate(PLAIN)
    ends = np.cumsum([len(r) + 1 for r in rows])
    inside = np.frombuffer(joined, np.uint8) != ord(" ")
    totals = np.bincount(np.searchsorted(ends, np.flatnonzero(inside[1:] & ~inside[:-1]), side="right"), minlength=len(rows))
    if not items.words:
        return *np.zeros((3, 0), np.int64), totals
    # Matches come as places of their last characters and word numbers, in turn.
    found = np.fromiter(chain.from_iterable(automaton.iter(joined.decode("latin-1"))), np.int64).reshape(-1, 2)
    keys, tf = np.unique(np.searchsorted(ends, found[:, 0] - 1, side="right") * len(items.words) + found[:, 1], return_counts=True)
    return *np.divmod(keys, len(items.words)), tf, totals


def statistics(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with words, their words in all, and the documents that hold each word of the items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, counts = items.automaton(), np.zeros(len(items.words) + 2, np.int64)
        for batch in steps(batches, "text"):
            _, word, _, totals = matches(batch.column("text"), items, automaton)
            counts += np.bincount(word + 2, minlength=len(counts))
            counts[:2] += np.count_nonzero(totals), totals.sum()
        filled = np.flatnonzero(counts)
        yield pa.record_batch({"place": pa.array(filled), "n": pa.array(counts[filled])})

    summed = docs.select("text").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(items.words) + 2, np.int64)
    counts[summed.column("place").to_numpy()] = summed.column("n").to_numpy()
    return int(counts[0]), int(counts[1]), counts[2:]


def first_of_each(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` rows of each item with the highest scores, ties to the smaller document."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    begins = np.flatnonzero(np.diff(item, prepend=-1))
    kept = np.arange(len(item)) - np.repeat(begins, np.diff(begins, append=len(item))) < k
    return item[kept], score[order][kept], doc[order][kept]


def best_documents(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """The best ``k`` documents of each item among those of one task."""
    n_docs, n_words, df = statistics(docs, items)
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, size = items.automaton(), len(items.ids)
        best = (np.zeros(0, np.int64),) * 3
        least = np.ones(size, np.int64)
        for batch in steps(batches, "text"):
            ids = batch.column("doc_id").to_numpy()
            row, word, tf, totals = matches(batch.column("text"), items, automaton)
            length = 10 + 90 * totals[row] * n_docs // max(1, n_words)
            part = weight[word] * (1_000_000_000 * tf // (1000 * tf + 8 * length))
            at_once = max(1, SCORES // max(1, size))
            for first in range(0, len(ids), at_once):
                a, b = np.searchsorted(row, (first, first + at_once))
                held = items.count[word[a:b]]
                scores = np.zeros((min(at_once, len(ids) - first), size), np.int64)
                np.add.at(scores, (np.repeat(row[a:b] - first, held), take_ranges(items.item, items.start[word[a:b]], held)), np.repeat(part[a:b], held))
                if len(scores) > k:
                    least = np.maximum(least, np.partition(scores, -k, axis=0)[-k])
                doc, item = np.nonzero(scores >= least)
                best = first_of_each(*map(np.concatenate, zip(best, (item, scores[doc, item], ids[first + doc]), strict=True)), k)
        yield pa.record_batch({"item_id": items.ids.take(pa.array(best[0])), "doc_id": pa.array(best[2]), "score": pa.array(best[1])})

    kind = "long" if pa.types.is_integer(items.ids.type) else "string"
    named = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return named.mapInArrow(run, f"item_id {kind}, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) that match the text of each item (item_id, text) best, with a score above 0.

    Returns item_id, rank (from 1), doc_id and score; equal scores go by doc_id. Rare words count more, repeats in a
    document count ever less, and long documents less than short ones. Rows with the same item_id, null included, are one item.
    Null texts have no words. Documents without an id count in the statistics but are not listed; repeated rows are documents of their own.
    """
    kind = "string" if items.schema["item_id"].dataType.simpleString() == "string" else "long"
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = items.select(F.col("item_id").cast(kind).alias("item_id"), F.explode(F.regexp_extract_all(lowered, F.lit(SEARCH_WORD), 0)).alias("word")).distinct()
    groups = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / GROUP_BYTES))
    found = None
    for group in range(groups):
        # A group's words are bounded by GROUP_BYTES and go to every task.
        rows = words.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).orderBy("item_id", "word").toArrow()
        part = best_documents(docs, Items.of(rows), k)
        found = part if found is None else found.union(part)
    return top_n(found, ["item_id"], [F.desc("score"), F.asc("doc_id")], k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "benchmark"))
    return ranked_documents(docs, items)

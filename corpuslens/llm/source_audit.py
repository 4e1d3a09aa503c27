"""How far the wording of each source departs from that of its language and of its other sources.

Only terms found in enough documents of a language count. They are found by prefixes: the first
scan counts the documents that hold each short beginning, and rare beginnings go. Later
scans extend those that are left, until complete terms remain. Most rare terms end with
their first bytes, so they are never counted, moved or stored one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.llm.batches import split_words, steps
from corpuslens.llm.tables import written
from corpuslens.operators.ranking import top_n
from corpuslens.session import table_path

#: Bytes that part terms become blanks, and A to Z are lower-cased; a term is a run of letters and characters beyond ASCII.
PLAIN = bytes(b if b >= 128 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else ord(" ") for b in range(256))
#: Frequent beginnings are marked in a table of 2^MARK_BITS bits, whose size doesn't depend on the corpus.
#: Beginnings that share a bit with a frequent one are kept too, and fall out when complete terms are counted.
MARK_BITS = 25
#: Bytes of text that are counted together before they leave a task.
STEP_BYTES = 8 << 20
#: Sources and terms compared in one step.
SOURCES, TERMS = 256, 2000
PARTS = 1_000_000_000


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The terms of each text, in the form of :func:`corpuslens.llm.batches.split_words`."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    plain = bytes(data)[offsets[0]:offsets[-1]].translate(PLAIN) if data else b""
    return split_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(plain)))


def beginnings(words: pa.Array, length: int) -> np.ndarray:
    """A 64-bit hash of the first ``length`` bytes of each word; a word that ends before them is a beginning of its own."""
    _, offsets, data = words.cast(pa.large_string()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0))
    keys = np.full(len(words), 0xCBF29CE484222325, np.uint64)
    for place in range(length):
        at = offsets[:-1] + place
        # No term holds a zero byte, so zeros after its end tell it from longer ones.
        keys = (keys ^ np.where(at < offsets[1:], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint64)) * np.uint64(0x100000001B3)
    return keys


def in_language(keys: np.ndarray, language: np.ndarray) -> np.ndarray:
    """The same hashes, told apart by language, with even upper bits."""
    mixed = (keys ^ language * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


class Scan:
    """What each document of a batch holds and how often: terms, or their beginnings of ``length`` bytes.

    Only those whose first ``before`` bytes are ``marked`` count. ``row`` and ``unit`` name the documents and the places in
    ``words``, which has one term for each beginning.
    """

    def __init__(self, batch: pa.RecordBatch, length: int | None, before: int, marked: np.ndarray | None):
        offsets, units, self.words = plain_words(batch.column("text"))
        if length:
            _, first, start = np.unique(beginnings(self.words, length), return_index=True, return_inverse=True)
            units, self.words = start[units], self.words.take(pa.array(first))
        langs = batch.column("lang").dictionary_encode()
        self.language = beginnings(langs.dictionary, 16)[langs.indices.to_numpy()]
        keys = np.repeat(np.arange(batch.num_rows) * len(self.words), np.diff(offsets)) + units
        keys, self.times = np.unique(keys, return_counts=True)
        self.row, self.unit = np.divmod(keys, max(1, len(self.words)))
        if marked is not None and len(keys):
            places = in_language(beginnings(self.words, before)[self.unit], self.language[self.row]) >> np.uint64(64 - MARK_BITS)
            kept = (marked[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            self.row, self.unit, self.times = self.row[kept], self.unit[kept], self.times[kept]


def frequent_beginnings(docs: DataFrame, length: int, least: int, before: int, marked: np.ndarray | None) -> np.ndarray:
    """Mark the beginnings of ``length`` bytes that ``least`` documents of a language hold, among those that extend ``marked`` ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text", STEP_BYTES):
            scan = Scan(batch, length, before, marked)
            if len(scan.unit):
                found = in_language(beginnings(scan.words, length)[scan.unit], scan.language[scan.row])
                keys, docs_with = np.unique(found, return_counts=True)
                yield pa.record_batch({"start": pa.array(keys.view(np.int64)), "docs": pa.array(docs_with)})

    counts = docs.select("lang", "text").mapInArrow(run, "start long, docs long").groupBy("start").agg(F.sum("docs").alias("docs"))
    places = counts.filter(F.col("docs") >= least).select(F.shiftrightunsigned("start", 64 - MARK_BITS).alias("at"))
    bits = places.groupBy(F.shiftright("at", 6).alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits"))
    found = bits.toArrow()
    table = np.zeros(1 << MARK_BITS - 6, np.int64)
    table[found.column("place").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint8)


def term_counts(docs: DataFrame, least: int, levels: Sequence[int]) -> DataFrame:
    """lang, source, term and n (occurrences) of the terms that ``least`` documents of the language hold."""
    before, marked = 0, None
    for length in levels:
        before, marked = length, frequent_beginnings(docs, length, least, before, marked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text", STEP_BYTES):
            scan = Scan(batch, None, before, marked)
            if len(scan.unit):
                langs, sources = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
                group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
                keys, place, docs_with = np.unique(group[scan.row] * len(scan.words) + scan.unit, return_inverse=True, return_counts=True)
                group, word = np.divmod(keys, len(scan.words))
                lang, source = np.divmod(group, len(sources.dictionary))
                yield pa.record_batch({
                    "lang": langs.dictionary.take(pa.array(lang)), "source": sources.dictionary.take(pa.array(source)),
                    "term": scan.words.take(pa.array(word)).cast(pa.string()), "docs": pa.array(docs_with.astype(np.int64)),
                    "n": pa.array(np.bincount(place, scan.times).astype(np.int64))})

    found = docs.mapInArrow(run, "lang string, source string, term string, docs long, n long")
    counts = written(found.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n")), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= least)
    return written(counts.join(kept.select("lang", "term"), ["lang", "term"]).drop("docs"), "kept-terms")


def share(n: Column, total: Column, kept: Column) -> Column:
    """1 + the share of ``n`` + 2 in ``total`` + 2 * ``kept``, in whole billionths; null if there are no terms."""
    top, bottom = (c.cast("decimal(19,0)") for c in (n + 2, F.nullif(total + 2 * kept, F.lit(0))))
    return F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * top, bottom) + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Squared difference over the sum, in whole numbers."""
    return (p - q) ** 2 // (p + q)


def compared_sources(rows: pa.Table) -> pa.Table:
    """The distances of all pairs of sources of one cell, summed over its terms.

    Rows without a term stand for the sources themselves: ``p`` is their share of a term that they lack, and
    ``absent`` the number of all terms of the language, given in one cell only. Terms that no source of the cell
    has are thereby counted once over all cells.
    """
    heads, held = rows.filter(pc.is_null(rows["term"])), rows.filter(pc.is_valid(rows["term"]))
    terms = held["term"].combine_chunks().dictionary_encode()
    none, absent, side = (heads[c].to_numpy() for c in ("p", "absent", "side"))
    shares = np.repeat(none[:, None], len(terms.dictionary), axis=1)
    names = heads["source"].combine_chunks()
    shares[pc.index_in(held["source"], names).to_numpy(), terms.indices.to_numpy()] = held["p"].to_numpy()
    across = rows["first"][0] != rows["second"][0]
    others = [np.flatnonzero(side != 0) if across else np.flatnonzero(np.arange(len(side)) != n) for n in range(len(side))]
    found = [(np.full(len(o), n), o, distance(shares[n], shares[o]).sum(axis=1) + (absent[n] - shares.shape[1]) * distance(none[n], none[o]))
             for n, o in enumerate(others) if not (across and side[n])]
    source, item, value = (np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 3, *found, strict=True))
    if across:
        source, item, value = np.concatenate([source, item]), np.concatenate([item, source]), np.tile(value, 2)
    return pa.table({"lang": pa.repeat(rows["lang"][0], len(source)), "source": names.take(pa.array(source)), "item": names.take(pa.array(item)), "value": value})


def source_pairs(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """lang, source, item and value for every two sources of a language.

    ``groups`` holds lang, source, kept (terms of the language) and none (the share of a term the source lacks), ``counts`` the
    shares ``p`` of the terms it has. Terms and sources are dealt into cells, so no task holds a whole language.
    """
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / SOURCES).cast("int").alias("blocks"),
                                       F.greatest(F.ceil(F.max("kept") / TERMS), F.lit(1)).cast("int").alias("shards"))
    heads = groups.join(sizes, "lang").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).select(
        "lang", "source", F.lit(None).cast("string").alias("term"), F.coalesce("none", F.lit(1)).alias("p"),
        F.when(F.col("shard") == 0, F.col("kept")).otherwise(0).alias("absent"), "blocks", "shard")
    held = counts.join(sizes, "lang").select("lang", "source", "term", "p", F.lit(0).cast("long").alias("absent"), "blocks",
                                             F.pmod(F.xxhash64("term"), "shards").cast("int").alias("shard"))
    block = F.pmod(F.xxhash64("source"), "blocks").cast("int")
    cells = (heads.union(held).withColumn("own", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other"), "side": (F.col("own") > F.col("other")).cast("int")}))
    found = cells.groupBy("lang", "shard", "first", "second").applyInArrow(compared_sources, "lang string, source string, item string, value long")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least: int = 10, top: int = 10, levels: Sequence[int] = (4, 8)) -> DataFrame:
    """Compare the wording of every source of a language (text, lang, source; nulls count as empty) with the rest.

    The terms are those in at least ``least`` documents of the language. A term's share is smoothed and a whole number of
    billionths, so results are exact. Returns lang, source, part, item, value and rank: part ``pair`` lists all other sources of
    the language by the distance of their shares, part ``term`` the ``top`` terms that the source uses more than its language does.
    A language without such terms has distances of 0. Repeated rows are documents of their own.
    ``levels`` are the lengths, in bytes, at which beginnings are counted before complete terms.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = term_counts(docs, least, levels)
    of_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"))
    langs = of_lang.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n_lang").alias("total_lang"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    groups = written(groups.withColumn("none", share(F.lit(0), F.col("total"), F.col("kept"))), "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("kept")))
    in_order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    pairs = source_pairs(groups, shares).withColumn("rank", F.row_number().over(in_order))

    compared = shares.join(of_lang, ["lang", "term"]).withColumn("q", share(F.col("n_lang"), F.col("total_lang"), F.col("kept"))).filter("p > q")
    telling = compared.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    telling = top_n(telling, ["lang", "source"], [F.desc("value"), F.asc("item")], top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(telling.withColumn("part", F.lit("term")).select(columns))


def audited_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The wording of all sources of the documents."""
    return audit_sources(spark.read.parquet(table_path(sf_dir, "documents")))

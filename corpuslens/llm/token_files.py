"""Compressed files of token ids.

Ids are coded with one canonical Huffman code whose word lengths are limited
and come from the counts of all ids. A file is Parquet with a row per block:
the documents of the block, its code bits, and the bit offset of every 256th id.
Blocks are read independently of each other, and the ids between two offsets
independently too, so decoding looks up one id of every stretch at a time.

A folder of token files holds ``blocks`` and ``code`` (id, bits); the code
words follow from the lengths, in order of (length, id).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.llm.batches import load_tokenizer, steps, token_ids
from corpuslens.llm.packing import default_tokenizer
from corpuslens.session import scratch_path, table_path

STRETCH = 256
BLOCK_IDS = 1 << 16
MAX_BITS = 18


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Word lengths of the best prefix code with no word over ``max_bits`` (package-merge).

    Ids that never occur get length 0. A single id gets one bit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need words of more than {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    level, packaged = leaves, []
    for _ in range(max_bits - 1):
        pairs = level[:len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        order = np.argsort(both, kind="stable")
        level = both[order]
        packaged.append(order >= len(leaves))
    taken = 2 * len(leaves) - 2
    for is_pair in reversed(packaged):
        pairs = int(is_pair[:taken].sum())
        lengths[used[:taken - pairs]] += 1
        taken = 2 * pairs
    lengths[used[:taken]] += 1
    return lengths


def code_words(lengths: np.ndarray) -> np.ndarray:
    """The canonical code word of each id, from the word lengths alone."""
    words = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    bits = lengths[order].astype(np.uint64)
    if len(order):
        top = np.uint64(bits.max())
        shares = np.left_shift(np.uint64(1), top - bits)
        words[order] = np.right_shift(np.cumsum(shares) - shares, top - bits)
    return words


def encode(ids: np.ndarray, lengths: np.ndarray, words: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Code bits of the ids, and the bit offset of every stretch."""
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    at = ends - bits
    total = int(ends[-1]) if len(ids) else 0
    cells = np.zeros(total // 32 + 3, np.uint64)
    shifted = np.left_shift(words[ids], (64 - (at & 31) - bits).astype(np.uint64))
    cell = at >> 5
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    if len(ids):
        high, low = shifted >> np.uint64(32), shifted & np.uint64(0xFFFFFFFF)
        cells[cell[first]] += np.add.reduceat(high, first)
        cells[cell[first] + 1] += np.add.reduceat(low, first)
    return cells.astype(">u4").tobytes(), at[::STRETCH].astype(np.int32)


def decode(payloads: list[bytes], checkpoints: list[np.ndarray], counts: np.ndarray, table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ids of several blocks, one after the other."""
    ids_of, bits_of, top = table
    cells = np.frombuffer(b"".join(payloads), ">u4").astype(np.uint64)
    sizes = np.array([len(p) * 8 for p in payloads], np.int64)
    at = np.concatenate([c + base for c, base in zip(checkpoints, np.cumsum(sizes) - sizes, strict=True)]).astype(np.int64)
    stretches = [np.minimum(STRETCH, n - np.arange(0, n, STRETCH)) for n in counts]
    left = np.concatenate(stretches)
    begins = np.cumsum(left) - left
    out = np.empty(int(left.sum()), np.uint32)
    for step in range(int(left.max(initial=0))):
        if step >= left.min():
            on = left > step
            at, begins, left = at[on], begins[on], left[on]
        cell = at >> 5
        seen = (cells[cell] << np.uint64(32) | cells[cell + 1]) >> (64 - top - (at & 31)).astype(np.uint64) & np.uint64((1 << top) - 1)
        out[begins + step] = ids_of[seen]
        at = at + bits_of[seen]
    return out


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For every possible run of the longest word's bits: the id it starts with, and that id's bits."""
    top = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (top - lengths[order].astype(np.int64))
    ids_of, bits_of = np.zeros(1 << top, np.uint32), np.ones(1 << top, np.int64)
    ids_of[:spans.sum()] = np.repeat(order, spans)
    bits_of[:spans.sum()] = np.repeat(lengths[order], spans)
    return ids_of, bits_of, top


def write_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenise whole texts in ascending doc_id order (nulls first) into a plain table.

    Rows: part (a range of doc_ids), start (ids before the row in its part), doc_id, ids.
    """
    narrow = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        kind = np.min_scalar_type(max(end_id, load_tokenizer(tokenizer_path).full.get_vocab_size() - 1))
        for batch in steps(batches, "text"):
            offsets, ids = token_ids(batch.column("text"), tokenizer_path)
            ids = np.insert(ids, offsets[1:], end_id).astype(kind)
            offsets = offsets + np.arange(len(offsets))
            values = [ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.record_batch({
                "part": pa.array(np.full(len(values), part, np.int32)), "start": pa.array(start + offsets[:-1]),
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.diff(offsets)),
                "width": pa.array(np.full(len(values), ids.itemsize, np.int32)), "ids": pa.array(values, pa.binary())})
            start += int(offsets[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    (narrow.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .mapInArrow(run, f"part int, start long, doc_id {kind}, n_tokens long, width int, ids binary")
     .write.option("compression", "zstd").parquet(path))


def joined_ids(batch: pa.RecordBatch) -> np.ndarray:
    """All ids of a batch of the plain table, one row after the other."""
    width = batch.column("width")[0].as_py()
    return np.frombuffer(b"".join(batch.column("ids").to_pylist()), f"<u{width}")


def count_ids(ids: DataFrame) -> DataFrame:
    """How often each id occurs; a task sends one row per id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in steps(batches, "ids"):
            found = np.bincount(joined_ids(batch), minlength=len(counts))
            found[:len(counts)] += counts
            counts = found
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"id": pa.array(seen.astype(np.int32)), "n": pa.array(counts[seen])})

    return ids.select("width", "ids").mapInArrow(run, "id int, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, block_ids: int = BLOCK_IDS) -> None:
    """Write the token ids of all texts (doc_id, text; null text: empty) as compressed files.

    Each document is its text's ids and ``end_id``. Repeated rows and repeated
    doc_ids are kept, each as a document. An empty table gives empty files.
    """
    spark = docs.sparkSession
    plain = scratch_path(spark, "token-ids")
    write_ids(docs, plain, tokenizer_path, end_id)
    ids = spark.read.parquet(plain)
    counted = count_ids(ids).toPandas()  # a row per id of the vocabulary at most
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts)
    code = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(code, "id int, bits int").coalesce(1).write.parquet(f"{path}/code")

    def block(rows: list[pa.RecordBatch], words: np.ndarray) -> pa.RecordBatch:
        rows = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        flat = joined_ids(rows)
        payload, checkpoints = encode(flat, lengths, words)
        return pa.record_batch({
            "part": rows.column("part")[:1], "start": rows.column("start")[:1], "n_ids": pa.array([len(flat)], pa.int64()),
            "doc_ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(rows.schema.field("doc_id").type)),
            "n_tokens": pa.array([rows.column("n_tokens").to_pylist()], pa.list_(pa.int64())),
            "checkpoints": pa.array([checkpoints], pa.list_(pa.int32())), "payload": pa.array([payload], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = code_words(lengths), [], 0
        for batch in batches:
            parts, counts = (batch.column(c).to_numpy() for c in ("part", "n_tokens"))
            begin = 0
            for row in range(batch.num_rows):
                other = held[0].column("part")[0].as_py() if held and row == 0 else parts[row - 1] if row else parts[row]
                if size >= block_ids or other != parts[row]:
                    if row > begin:
                        held.append(batch.slice(begin, row - begin))
                    yield block(held, words)
                    held, size, begin = [], 0, row
                size += int(counts[row])
            if batch.num_rows > begin:
                held.append(batch.slice(begin))
        if held:
            yield block(held, words)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"part int, start long, n_ids long, doc_ids array<{kind}>, n_tokens array<long>, checkpoints array<int>, payload binary"
    ids.mapInArrow(run, schema).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before
    it), n_tokens, and ids (little-endian unsigned 32-bit integers)."""
    code = spark.read.parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.uint8)
    lengths[code["id"]] = code["bits"]
    blocks = spark.read.parquet(f"{path}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in steps(batches, "payload", 1 << 20):
            checkpoints = [np.asarray(c, np.int64) for c in batch.column("checkpoints").to_pylist()]
            ids = decode(batch.column("payload").to_pylist(), checkpoints, batch.column("n_ids").to_numpy(), table)
            docs = batch.column("doc_ids")
            per_block = np.diff(docs.offsets.to_numpy())
            counts = batch.column("n_tokens").flatten().to_numpy()
            ends = np.cumsum(counts)
            before = ends - counts
            block_ids = np.cumsum(batch.column("n_ids").to_numpy()) - batch.column("n_ids").to_numpy()
            start = before + np.repeat(batch.column("start").to_numpy() - block_ids, per_block)
            yield pa.record_batch({
                "part": pa.array(np.repeat(batch.column("part").to_numpy(), per_block)), "doc_id": docs.flatten(), "start": pa.array(start),
                "n_tokens": pa.array(counts), "ids": pa.array([ids[a:b].tobytes() for a, b in zip(before, ends, strict=True)], pa.binary())})

    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    docs = blocks.mapInArrow(run, f"part int, doc_id {kind}, start long, n_tokens long, ids binary")
    starts = F.broadcast(parts.select("part", before.alias("before")))  # a row per range of the sort, not per document
    return (docs.join(starts, "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids"))


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(sf_dir, "documents")), path, default_tokenizer())
    return read_token_files(spark, path).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")

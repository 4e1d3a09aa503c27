"""Packing documents into training sequences of a fixed number of tokens.

The packer is harmonic: a piece of a document belongs to class k when k of
its kind fill a sequence, that is when its length lies in
(capacity / (k + 1), capacity / k], and every sequence of class k takes exactly
k pieces. Each task fills the sequences of its own documents, so nothing is
shuffled and no task waits for another.

Documents are cut so that pieces fit their class: whole sequences first, then
pieces of exactly capacity / k tokens while the rest is long. Only what a task
has left in unfinished sequences at its end is laid end to end.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslens.llm.batches import steps, token_ids
from corpuslens.session import table_path

#: Sequences that one task can number.
TASK_SEQUENCES = 1 << 40


@lru_cache(maxsize=None)
def cuts(length: int, capacity: int, fine: int) -> tuple[tuple[int, int], ...]:
    """(length, class) of the pieces of what is left of a document after its
    whole sequences. A rest of at most ``capacity / fine`` tokens stays whole."""
    pieces = []
    while length * fine > capacity:
        k = -(-capacity // length)
        pieces.append((capacity // k, k))
        length -= capacity // k
    if length:
        pieces.append((length, capacity // length))
    return tuple(pieces)


class Packer:
    """The unfinished sequences of one task; pieces are (doc_id, start, ids, doc_tokens)."""

    def __init__(self, first_sequence: int, capacity: int, fine: int):
        self.sequence, self.capacity, self.fine = first_sequence, capacity, fine
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole, total = len(ids) - len(ids) % self.capacity, len(ids)
        for start in range(0, whole, self.capacity):
            self.close([(doc_id, start, ids[start:start + self.capacity], total)])
        start = whole
        for length, k in cuts(total - whole, self.capacity, self.fine):
            self.waiting[k].append((doc_id, start, ids[start:start + length].copy(), total))
            start += length
            if len(self.waiting[k]) == k:
                self.close(self.waiting.pop(k))

    def finish(self) -> None:
        """Lay the pieces of unfinished sequences end to end, cut at each full sequence."""
        pieces, room = [], self.capacity
        for k in sorted(self.waiting):
            for doc_id, start, ids, total in self.waiting[k]:
                while len(ids):
                    pieces.append((doc_id, start, ids[:room], total))
                    start, used, ids = start + room, len(ids[:room]), ids[room:]
                    room -= used
                    if not room:
                        self.close(pieces)
                        pieces, room = [], self.capacity
        if pieces:
            self.close(pieces)
        self.waiting.clear()

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self.rows, strict=True)) or [[]] * len(schema)
        self.rows = []
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, fine: int = 16) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text; other columns are ignored).

    A document's tokens are the ids of its whole text, then ``end_id``; a null
    or empty text has that id alone. Repeated rows are documents of their own.
    Returns a row per piece: doc_id, start (the document's tokens before it),
    length, ids (little-endian unsigned 32-bit integers), doc_tokens,
    sequence_id, and offset in that sequence. An empty table gives no rows.
    """
    long = T.LongType()
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("start", long), T.StructField("length", long),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", long), T.StructField("sequence_id", long),
        T.StructField("offset", long)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, out = Packer(TaskContext.get().partitionId() * TASK_SEQUENCES, capacity, fine), None
        for batch in steps(batches, "text"):
            offsets, ids = token_ids(batch.column("text"), tokenizer_path)
            out = pa.schema([("doc_id", batch.schema.field("doc_id").type), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                             ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            for row, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                packer.add(doc_id, np.append(ids[offsets[row]:offsets[row + 1]], np.uint32(end_id)))
            yield packer.take(out)
        if out:
            packer.finish()
            yield packer.take(out)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def default_tokenizer() -> str:
    """The word-level tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(table_path(sf_dir, "documents")), default_tokenizer())
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")

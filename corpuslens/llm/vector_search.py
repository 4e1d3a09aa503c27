"""The nearest vectors of many queries, by a block matrix join.

Queries and candidates are dealt into blocks, and every block of queries meets every
strip of candidates in a cell of its own. A cell first multiplies 8-bit codes, one tile
at a time. What the codes leave out of a vector bounds how far a coded distance can be
off, so only pairs that may still be among the nearest are measured on the original
vectors. Each query keeps its best candidates in a heap, and the heaps of its cells are merged.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.llm.batches import whole_groups
from corpuslens.llm.tables import written
from corpuslens.operators.ranking import top_n
from corpuslens.session import table_path

#: Vector components in a block of queries and in a strip of candidates (at 64 components, 8,192 and 131,072 vectors).
QUERY_VALUES, STRIP_VALUES = 1 << 19, 1 << 23
#: Coded distances computed at once, and pairs measured at once.
TILE, PAIRS = 1 << 20, 1 << 15


class Coded:
    """Vectors as 8-bit codes: a scale each, the squared length of what the codes say, and how far off that is."""

    def __init__(self, vectors: np.ndarray):
        # Products of codes are whole numbers below 2^24 for up to 1,040 components, which single precision holds exactly.
        kind = np.float32 if vectors.shape[1] <= 1040 else np.float64
        self.scale = np.maximum(np.abs(vectors).max(axis=1) / 127, 1e-300)
        codes = np.rint(vectors / self.scale[:, None])
        said = codes * self.scale[:, None]
        self.codes, self.square = codes.astype(np.int8).astype(kind), np.square(said).sum(axis=1)
        # The last part covers rounding in the squares below.
        self.off = np.sqrt(np.square(vectors - said).sum(axis=1)) + 1e-7 * np.sqrt(self.square)


def nearest(asked: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query, a heap of the ``k`` nearest vectors with other ids, as (-distance, -id)."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in asked]
    worst = np.full(len(asked), np.inf)
    a, b = Coded(queries), Coded(vectors)
    width = max(1, TILE // len(asked))
    for start in range(0, len(ids), width):
        part = slice(start, start + width)
        square = a.square[:, None] + b.square[part] - 2 * a.scale[:, None] * b.scale[part] * (a.codes @ b.codes[part].T)
        about, off = np.sqrt(np.maximum(square, 0)), a.off[:, None] + b.off[part]
        limit = worst
        if about.shape[1] > k:  # one of them may be the query's own row
            limit = np.minimum(worst, np.partition(about + off, k, axis=1)[:, k])
        query, row = np.nonzero(~(about - off > limit[:, None]))
        row += start
        for first in range(0, len(query), PAIRS):
            q, r = query[first:first + PAIRS], row[first:first + PAIRS]
            distance = np.sqrt(np.square(queries[q] - vectors[r]).sum(axis=1))
            near = (distance <= worst[q]) & (asked[q] != ids[r])
            for q, entry in zip(q[near].tolist(), zip((-distance[near]).tolist(), (-ids[r[near]]).tolist(), strict=True), strict=True):
                if len(heaps[q]) < k:
                    heapq.heappush(heaps[q], entry)
                else:
                    heapq.heappushpop(heaps[q], entry)
                if len(heaps[q]) == k:
                    worst[q] = -heaps[q][0][0]
    return heaps


def search_cells(rows: DataFrame, cells: int, k: int) -> DataFrame:
    """The ``k`` nearest candidates of each query within its cell (cell, copy, vec_id, embedding); ``copy`` is null for candidates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "cell"):
            cell, ids = (batch.column(c).to_numpy() for c in ("cell", "vec_id"))
            asks, lengths = (f(batch.column(c)).to_numpy(zero_copy_only=False) for f, c in ((pc.is_valid, "copy"), (pc.list_value_length, "embedding")))
            # Only vectors of one length can be compared.
            for length, own in sorted({(int(n), int(c)) for n, c in zip(lengths, cell, strict=True)}):
                places = [np.flatnonzero((lengths == length) & (cell == own) & (asks == side)) for side in (True, False)]
                if min(map(len, places)):
                    queries, vectors = (batch.column("embedding").take(pa.array(p)).flatten().to_numpy().astype(float).reshape(-1, length) for p in places)
                    heaps = nearest(ids[places[0]], queries, ids[places[1]], vectors, k)
                    query = np.repeat(places[0], [len(h) for h in heaps])
                    found = np.array([entry for heap in heaps for entry in heap], [("score", float), ("id", np.int64)])
                    yield pa.record_batch({"query_id": pa.array(ids[query]), "copy": batch.column("copy").take(pa.array(query)),
                                           "vec_id": pa.array(-found["id"]), "score": pa.array(-found["score"])})

    dealt = rows.select("cell", "copy", "vec_id", "embedding").repartitionById(cells, "cell").sortWithinPartitions("cell")
    return dealt.mapInArrow(run, "query_id long, copy long, vec_id long, score double")


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows with an id and a finite vector other than zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return (vectors.filter("vec_id is not null and embedding is not null").filter(finite & F.exists("embedding", lambda x: x != 0))
            .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the smallest Euclidean distance to each query, ties to the smaller vec_id.

    Both tables hold vec_id and embedding. Returns query_id, rank (from 1), vec_id and score (the distance), with fewer rows
    where there are fewer candidates. Rows with the query's own id are never its neighbours. Rows without an id,
    and vectors that are null, empty, zero or hold null or non-finite components take no part; vectors of another length than the query's
    aren't compared with it. Repeated queries count once; a repeated candidate is a candidate of its own.
    """
    # Of equal vectors only the smallest ids can be found, and one of them may be the query itself.
    # That keeps a vector which a third of all rows share from being compared and ranked row by row.
    candidates = top_n(usable(vectors), ["embedding"], [F.asc("vec_id")], k + 1, "_place").drop("_place")
    candidates = written(candidates, "search-candidates")
    asked = written(usable(queries).distinct(), "search-queries")
    blocks, strips = (max(1, math.ceil((table.agg(F.sum(F.size("embedding"))).first()[0] or 0) / most))
                      for table, most in ((asked, QUERY_VALUES), (candidates, STRIP_VALUES)))
    block, strip = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)), F.pmod(F.xxhash64("vec_id", F.lit(2)), F.lit(strips))
    every_strip, every_block = F.explode(F.sequence(F.lit(0), F.lit(strips - 1))), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    columns = [(F.col("block") * strips + F.col("strip")).cast("int").alias("cell"), "copy", "vec_id", "embedding"]
    rows = (asked.withColumns({"copy": F.xxhash64("embedding"), "block": block}).withColumn("strip", every_strip).select(columns)
            .union(candidates.withColumns({"copy": F.lit(None).cast("long"), "strip": strip}).withColumn("block", every_block).select(columns)))
    found = search_cells(rows, blocks * strips, k)
    return top_n(found, ["query_id", "copy"], [F.asc("score"), F.asc("vec_id")], k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    embeddings = spark.read.parquet(table_path(sf_dir, "embeddings"))
    return nearest_vectors(embeddings.filter("vec_id % 100 = 0"), embeddings)

"""Cosine similarity of every pair of keys (members, parties) over weighted
term vectors, computed as a blocked sparse matrix product.

A self-join on the term would emit one row per pair of keys *per shared
term*: a term used by d keys makes d^2/2 rows, and frequent terms make that
quadratic blow-up the whole cost. Instead the keys are hashed into blocks,
and every pair of blocks is one task's work. The vocabulary is hashed into
shards, which the task reads one after another: it fills two small dense matrices
per shard, multiplies them with numpy and adds the result to the one product
that it keeps. So each pair leaves a task once, with its whole cosine, and a
task's memory is bounded by the block size and the shard size.

Vectors are L2-normalised first, so the dot product is the cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from corpuslens.session import written

# Keys per block: a dense block-by-block product holds KEY_BLOCK^2 doubles.
KEY_BLOCK = 4096
# Blocks that a single scope gets at least if it has enough keys, so that many tasks share the work.
LEAST_BLOCKS, LEAST_KEYS = 6, 64
# Weights that a task reads at once: those of one shard of the vocabulary.
ROWS_PER_TASK = 500_000
# Terms multiplied at once inside a task (bounds the dense matrices).
TERM_CHUNK = 1024


def normalize_vectors(weights: DataFrame, scope: Sequence[str], key: str) -> DataFrame:
    """Scale each (scope, key) vector to unit length; zero vectors vanish.

    The weights are read for the lengths and again for the scaling. They are written first, so they are derived once.
    """
    weights = written(weights, "weights")
    norms = (weights.groupBy(*scope, key)
             .agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
             .where(F.col("_norm") > 0))
    return (weights.where(F.col("w") != 0).join(norms, [*scope, key])
            .select(*scope, key, "term", (F.col("w") / F.col("_norm")).alias("w")))


def _plan_sizes(unit: DataFrame, scope: Sequence[str], key: str) -> tuple[int, int]:
    """Blocks per scope and term shards, from the keys and weights of the largest scope."""
    stats = (unit.groupBy(*scope).agg(F.countDistinct(key).alias("m"), F.count(F.lit(1)).alias("n"))
             .agg(F.max("m").alias("m"), F.max("n").alias("n")).first())
    m, n = int(stats["m"] or 0), int(stats["n"] or 0)
    least = 1 if scope else min(LEAST_BLOCKS, m // LEAST_KEYS)
    nb = max(1, least, math.ceil(m / KEY_BLOCK))
    return nb, max(1, math.ceil(2 * n / nb / ROWS_PER_TASK))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one shard of one block pair at a time; they follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cell, shard = batch.column("_cell").to_numpy(), batch.column("_s").to_numpy()
        cuts = np.flatnonzero((np.diff(cell) != 0) | (np.diff(shard) != 0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            piece = batch.slice(start, end - start)
            if held and any(held[0].column(c)[0] != piece.column(c)[0] for c in ("_cell", "_s")):
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            if piece.num_rows:
                held.append(piece)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


class _BlockProduct:
    """The dot products of the keys of two blocks, or of one block with itself, added up over shards."""

    def __init__(self, first: pa.Table):
        self.first = first.slice(0, 1)
        self.cell = first["_cell"][0]
        self.same = first["_bi"][0] == first["_bj"][0]
        self.places: tuple[dict, dict] = ({}, {})
        self.dots = np.zeros((0, 0))

    def add(self, rows: pa.Table, key: str) -> None:
        side, keys, vectors = rows["_side"].to_numpy(), rows[key].to_pylist(), rows["_x"].combine_chunks()
        lengths = np.diff(vectors.offsets.to_numpy())
        term, w = (vectors.flatten().field(c).to_numpy() for c in ("t", "w"))
        place = np.array([self.places[s].setdefault(k, len(self.places[s])) for s, k in zip(side, keys, strict=True)])
        place, side = np.repeat(place, lengths), np.repeat(side, lengths)
        sizes = len(self.places[0]), len(self.places[0 if self.same else 1])
        if sizes != self.dots.shape:
            grown = np.zeros(sizes)
            grown[:self.dots.shape[0], :self.dots.shape[1]] = self.dots
            self.dots = grown
        column = np.unique(term, return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        column, place, side, w = column[order], place[order], side[order], w[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, TERM_CHUNK):
            part = slice(*np.searchsorted(column, [start, start + TERM_CHUNK]))
            left, right = (self._dense(n, column[part] - start, place[part], w[part], side[part] == s)
                           for s, n in enumerate(sizes if not self.same else (sizes[0], 0)))
            self.dots += left @ (left if self.same else right).T

    @staticmethod
    def _dense(keys: int, column: np.ndarray, place: np.ndarray, w: np.ndarray, own: np.ndarray) -> np.ndarray:
        out = np.zeros((keys, int(column[-1]) + 1))
        np.add.at(out, (place[own], column[own]), w[own])
        return out

    def pairs(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """Each pair with a positive cosine, the smaller key first, some rows of the product at a time."""
        left, right = list(self.places[0]), list(self.places[0 if self.same else 1])
        names = sorted({*left, *right})
        ranks = {k: n for n, k in enumerate(names)}
        rows, columns = (np.array([ranks[k] for k in x], np.int64) for x in (left, right))
        names = pa.array(names, schema.field("key_1").type)
        step = max(1, 1_000_000 // max(1, len(right)))
        for start in range(0, len(left), step):
            dots = self.dots[start:start + step]
            i, j = np.nonzero(dots > 0)
            a, b = rows[start + i], columns[j]
            kept = a < b if self.same else a != b
            a, b, cosine = a[kept], b[kept], np.minimum(dots[i, j][kept], 1.0)
            found = {"key_1": names.take(pa.array(np.minimum(a, b))), "key_2": names.take(pa.array(np.maximum(a, b))), "cosine": pa.array(cosine)}
            of_scope = pa.array(np.zeros(len(a), np.int64))
            yield pa.record_batch([found[f.name] if f.name in found else self.first[f.name].combine_chunks().take(of_scope).cast(f.type)
                                   for f in schema], schema=schema)


def pair_cosines(weights: DataFrame, key: str, scope: Sequence[str] = (),
                 normalized: bool = False) -> DataFrame:
    """``(scope.., key_1, key_2, cosine)`` for every pair key_1 < key_2 of a
    scope whose vectors share a term with non-zero weight.

    ``weights`` holds ``(scope.., key, term, w)`` with one row per (key, term).
    """
    scope = list(scope)
    unit = weights if normalized else normalize_vectors(weights, scope, key)
    # The unit vectors are written once: the sizing counts and the product
    # read them back instead of re-deriving them from the speeches.
    unit = written(unit, "unit-vectors")
    nb, shards = _plan_sizes(unit, scope, key)

    # A key's weights of one shard travel as one row, to each block pair that contains
    # the key's block; in the pair (b, b) it appears once.
    of_term = F.xxhash64("term")
    vectors = (unit.groupBy(*scope, key, F.pmod(of_term, F.lit(shards)).cast("int").alias("_s"))
               .agg(F.collect_list(F.struct(of_term.alias("t"), "w")).alias("_x")))
    routed = (vectors.withColumn("_b", F.pmod(F.xxhash64(F.col(key)), F.lit(nb)).cast("int"))
              .withColumn("_o", F.explode(F.sequence(F.lit(0), F.lit(nb - 1))))
              .select(*scope, key, "_s", "_x", F.least("_b", "_o").alias("_bi"), F.greatest("_b", "_o").alias("_bj"),
                      F.when(F.col("_b") <= F.col("_o"), 0).otherwise(1).alias("_side"))
              .withColumn("_cell", F.xxhash64(*scope, "_bi", "_bj")))

    scope_fields = [f for f in unit.schema.fields if f.name in scope]
    key_type = unit.schema[key].dataType
    out_schema = T.StructType(
        scope_fields + [T.StructField("key_1", key_type), T.StructField("key_2", key_type),
                        T.StructField("cosine", T.DoubleType())])
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = None
        for rows in _shards(batches):
            if product is not None and product.cell != rows["_cell"][0]:
                yield from product.pairs(arrow_schema)
                product = None
            product = product or _BlockProduct(rows)
            product.add(rows, key)
        if product is not None:
            yield from product.pairs(arrow_schema)

    return routed.repartition("_cell").sortWithinPartitions("_cell", "_s", "_side", key).mapInArrow(run, out_schema)

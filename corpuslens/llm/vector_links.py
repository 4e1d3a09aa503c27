"""Near-equal vectors, found through learnt binary codes.

Iterative quantisation learns rotations after which the signs of a vector's components keep
most of its direction and are balanced. The signs are cut into short codes, each with a
table of its own, and vectors that share a code in any table are compared by their
original components. Codes only decide what is compared, never what is linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.llm.batches import whole_groups
from corpuslens.llm.links import components
from corpuslens.llm.tables import unit_draw, written
from corpuslens.session import table_path

#: The shortest codes, and how rarely a pair at the threshold may share no code of any table.
LEAST_BITS, MISSED = 14, 5e-5
#: Vectors compared with each other in one step; fuller cells are dealt into blocks.
BLOCK = 1000


def unit_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can be compared, and their vectors scaled to length 1 in double precision.

    Null, empty, zero and non-finite vectors, and those with null components, are left out.
    """
    rows = [(n, np.array(v, float)) for n, v in enumerate(vectors.to_pylist()) if v and None not in v]
    rows = [(n, v) for n, v in rows if np.isfinite(v).all() and v.any()]
    rows = [(n, v / np.abs(v).max()) for n, v in rows]
    return np.array([n for n, _ in rows], np.int64), np.array([v / np.linalg.norm(v) for _, v in rows], object if len({len(v) for _, v in rows}) > 1 else float)


def code_shape(vectors: int, least: float) -> tuple[int, int]:
    """Bits of a code and number of tables for so many vectors of one label.

    Each doubling of the vectors adds a bit, so a cell's size stays the same and the comparisons grow with the
    vectors, not with their square. Longer codes agree less often, which more tables make up for.
    """
    bits = min(62, max(LEAST_BITS, math.ceil(math.log2(max(2, vectors)))))
    agree = 1 - math.acos(min(1.0, max(-1.0, least))) / math.pi
    return bits, max(1, math.ceil(math.log(MISSED) / math.log1p(-min(agree ** bits, 1 - MISSED))))


def learn_rotations(sample: np.ndarray, bits: int, tables: int, rounds: int = 30, seed: int = 5) -> list[np.ndarray]:
    """Rotations for the codes of all tables, fitted from different starts by turns of signs and best rotation."""
    size = sample.shape[1]
    per_rotation = max(1, size // bits)
    rng, out = np.random.default_rng(seed), []
    for _ in range(-(-tables // per_rotation)):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(sample @ turn >= 0, 1.0, -1.0).T @ sample)
            turn = (u @ v).T
        out += [turn[:, i * bits:(i + 1) * bits] for i in range(per_rotation)]
    return out[:tables]


def encode(vectors: DataFrame, bits: int, tables: int, sample: int = 5000) -> DataFrame:
    """node, label, vector (doubles of length 1, as bytes) and codes, for every row that can be compared.

    The rotations come from at most ``sample`` vectors, drawn by node; the
    codes cover every row. Vectors of another length than most have codes of zeros.
    """
    usable = vectors.filter("label is not null and embedding is not null")
    drawn = usable.select("node").orderBy(unit_draw(F.lit("vectors"), F.col("node")), "node").limit(sample)
    drawn = vectors.join(F.broadcast(drawn), "node").orderBy("node").select("embedding").toArrow()
    units = unit_vectors(drawn.column("embedding").combine_chunks())[1]
    lengths = np.array([len(v) for v in units], np.int64)
    common = int(np.bincount(lengths).argmax()) if len(units) else 1
    usual = np.array([v for v in units if len(v) == common], float).reshape(-1, common)
    middle = usual.mean(axis=0) if len(usual) else np.zeros(common)
    turns = learn_rotations(usual - middle, bits, tables) if len(usual) else [np.zeros((common, 1))] * tables

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = unit_vectors(batch.column("embedding"))
            codes = np.zeros((len(rows), tables), np.int64)
            same = np.flatnonzero([len(v) == common for v in found])
            if len(same):
                inside = np.array([found[n] for n in same], float) - middle
                for t, turn in enumerate(turns):
                    codes[same, t] = ((inside @ turn) >= 0) @ (np.int64(1) << np.arange(turn.shape[1]))
            yield pa.record_batch({
                "node": batch.column("node").take(pa.array(rows)), "label": batch.column("label").take(pa.array(rows)),
                "vector": pa.array([np.asarray(v, float).tobytes() for v in found], pa.binary()),
                "codes": pa.array(list(codes), pa.list_(pa.int64()))})

    kind = vectors.schema["label"].dataType.simpleString()
    rows = vectors.filter("label is not null").select("node", "label", "embedding")
    return written(rows.mapInArrow(run, f"node long, label {kind}, vector binary, codes array<long>"), "vector-codes")


def compare(rows: DataFrame, least: float) -> DataFrame:
    """Compare the vectors of each cell (cell, half, table, node, vector, codes).

    Cells of two halves compare across them only. A pair that shares codes of several tables counts in the first. Returns a row
    per vector with its number of links (a, null, n), and links (a, b, 0) that join what is linked.
    """
    def pairs(nodes: np.ndarray, half: np.ndarray, table: int, vectors: np.ndarray, codes: np.ndarray) -> Iterator[tuple]:
        near = vectors @ vectors.T >= least
        np.fill_diagonal(near, False)
        if half.any():
            near &= half[:, None] != half[None, :]
        for t in range(table):
            near &= codes[:, None, t] != codes[None, :, t]
        counts = near.sum(axis=1)
        left = counts > 0
        yield nodes[left], np.full(left.sum(), -1), counts[left]
        while left.any():
            start = int(left.argmax())
            reached = near[start] | (np.arange(len(nodes)) == start)
            while (more := reached | near[reached].any(axis=0)).sum() > reached.sum():
                reached = more
            left &= ~reached
            yield nodes[reached], np.full(reached.sum(), nodes[start]), np.zeros(reached.sum(), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "cell"):
            cells, half, tables, nodes = (batch.column(c).to_numpy() for c in ("cell", "half", "table", "node"))
            vectors, codes = batch.column("vector").to_pylist(), np.array(batch.column("codes").to_pylist())
            cuts, found = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1, append=cells[-1] + 1)), []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                for size in {len(v) for v in vectors[a:b]}:
                    own = np.array([n for n in range(a, b) if len(vectors[n]) == size])
                    if len(own) > 1:
                        matrix = np.frombuffer(b"".join(vectors[n] for n in own)).reshape(len(own), -1)
                        found += pairs(nodes[own], half[own], int(tables[a]), matrix, codes[own])
            if found:
                a, b, n = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.record_batch({"a": pa.array(a), "b": pa.array(b, mask=b < 0), "n": pa.array(n.astype(np.int64))})

    columns = rows.select("cell", "half", "table", "node", "vector", "codes")
    return columns.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long, n long")


def link_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of equal labels whose cosine is ``least`` or more.

    Returns vec_id, n_links, component_id (the smallest vec_id that links reach, the row's own included) and kept, for every
    row. Rows without a label or a usable vector have no links. Repeated rows are vectors of their own.
    """
    numbered = written(vectors.select("vec_id", "embedding", "label").withColumn("node", F.monotonically_increasing_id()), "vectors")
    largest = numbered.filter("label is not null").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    coded = encode(numbered, *code_shape(largest, least))
    keys = coded.select("node", "label", F.posexplode("codes").alias("table", "code")).withColumn("key", F.xxhash64("label", "table", "code"))
    cells = keys.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    found = keys.join(cells, "key").select("node", "table", "key", blocks.alias("blocks"), F.pmod(F.hash("node", "table"), blocks).alias("own"))
    found = found.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = found.select("node", "table", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
                         (F.col("own") > F.col("other")).alias("upper"), (F.col("own") < F.col("other")).alias("lower"))
    found = found.withColumn("half", F.when(F.col("upper"), 1).when(F.col("lower"), 2).otherwise(0))
    links = written(compare(found.join(coded.select("node", "vector", "codes"), "node"), least), "vector-links")
    counts = links.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    joining = links.filter("b is not null").select("a", "b")
    groups = components(joining, joining.count())
    placed = numbered.select("node", "vec_id").join(counts, "node", "left").join(groups, "node", "left")
    placed = written(placed.withColumn("component", F.coalesce("component", "node")), "vector-groups")
    lowest = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return placed.join(lowest, "component").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.98."""
    return link_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")))

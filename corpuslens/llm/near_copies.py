"""Near copies of texts, by weighted minhash signatures made with darts.

A text is the bag of its runs of five words. Every run, and every repeat of it, is
a strip at which the same endless series of darts is thrown, whichever text it stands in. Each dart
has a time and a place in the signature, and the earliest at each place counts. The
fewer runs a text has, the longer its darts are followed, so all texts cost about
the same. Two texts agree at a place with the probability of their similarity:
shared runs over all runs, repeats counted.

Texts that agree in a whole band of places form families. Within families,
similarities are exact, so only links of the least similarity or more join texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.llm.batches import split_words, steps, take_ranges, whole_groups
from corpuslens.llm.links import components
from corpuslens.llm.tables import matched_rows, written
from corpuslens.session import table_path

RUN = 5
#: 50 bands of 8 places: a pair of similarity 0.8 is missed once in ten thousand times.
BANDS, PLACES = 50, 8
#: Texts compared within one task at a time, in characters.
CELL_CHARS = 4_000_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of a common hash)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def strips(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets and hashes of each text's strips, and two hashes of its whole series of words.

    A text of fewer than five words is one run; a text without words has none.
    """
    offsets, codes, distinct = split_words(texts)
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False).astype(object), categorize=False)[codes]
    lengths = np.diff(offsets)
    place = np.arange(len(codes), dtype=np.int64) - np.repeat(offsets[:-1], lengths)
    salted = np.stack([mixed(hashes * np.uint64(3) + mixed(place.astype(np.uint64) + np.uint64(s))) for s in (1 << 40, 1 << 41)])
    sums = np.concatenate([np.zeros((2, 1), np.uint64), np.cumsum(salted, axis=1, dtype=np.uint64)], axis=1)
    whole = sums[:, offsets[1:]] - sums[:, offsets[:-1]]
    runs = np.where(lengths > 0, np.maximum(1, lengths - RUN + 1), 0)
    padded = np.concatenate([hashes, np.zeros(RUN, np.uint64)])
    total = np.zeros(len(codes), np.uint64)
    left = np.repeat(lengths, lengths) - place
    for k in range(RUN):
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[k:k + len(codes)], 0).astype(np.uint64)
    total = take_ranges(mixed(total), offsets[:-1], runs)
    ends = np.cumsum(runs)
    doc = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
    keyed = total ^ mixed(doc + np.uint64(1 << 50))
    order = np.argsort(keyed)
    begins = np.flatnonzero(np.diff(keyed[order], prepend=keyed[order[:1]] ^ np.uint64(1)))
    repeat = np.arange(len(order)) - np.repeat(begins, np.diff(begins, append=len(order)))
    again = np.zeros(len(order), np.uint64)
    again[order] = repeat
    return np.concatenate([[0], ends]), mixed(total + again * np.uint64(0xD6E8FEB86659FD93)), whole.astype(np.int64)


def signatures(offsets: np.ndarray, hashes: np.ndarray, size: int = BANDS * PLACES) -> np.ndarray:
    """The time of the earliest dart at each place, for every text (without strips: infinity)."""
    counts = np.diff(offsets)
    earliest = np.full((len(counts), size), np.inf)
    open_docs, until = np.flatnonzero(counts), size * (np.log(size) + 3.0)
    while len(open_docs):
        strip = take_ranges(hashes, offsets[open_docs], counts[open_docs])
        doc = np.repeat(open_docs, counts[open_docs])
        end, time, thrown = until / counts[doc], np.zeros(len(doc)), 0
        while len(strip):
            several = int(np.clip(100_000 // len(strip), 1, 256))
            dart = mixed(strip[:, None] + np.arange(thrown + 1, thrown + 1 + several, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            waits = -np.log(((dart >> np.uint64(12)).astype(float) + 0.5) / (1 << 52))
            waits[:, 0] += time
            times = np.cumsum(waits, axis=1)
            row, column = np.nonzero(times < end[:, None])
            place = (mixed(dart[row, column]) % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest.reshape(-1), doc[row] * size + place, times[row, column])
            going = times[:, -1] < end
            strip, doc, end, time = strip[going], doc[going], end[going], times[going, -1]
            thrown += several
        open_docs, until = open_docs[np.isinf(earliest[open_docs]).any(axis=1)], until * 2
    return earliest


def band_keys(earliest: np.ndarray) -> np.ndarray:
    """One key for each band of a signature."""
    places = earliest.view(np.uint64).reshape(len(earliest), BANDS, PLACES)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), places.shape[:2])
    for k in range(PLACES):
        keys = mixed(keys * np.uint64(31) + places[:, :, k])
    return keys.astype(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: node (a number for the row), doc_id, digest, word_key, chars and bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in steps(batches, "text", 1 << 20):
            for start in range(0, step.num_rows, 500):
                batch = step.slice(start, 500)
                offsets, hashes, whole = strips(batch.column("text"))
                keys = band_keys(signatures(offsets, hashes))
                filled = np.diff(offsets) > 0
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32), keys[filled].ravel())
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id"), "digest": batch.column("digest"), "word_key": pa.array(whole[0]), "word_check": pa.array(whole[1]),
                    "chars": pc.fill_null(pc.utf8_length(batch.column("text")), 0).cast(pa.int64()), "bands": lists})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text").mapInArrow(
        run, f"doc_id {kind}, digest long, word_key long, word_check long, chars long, bands array<long>")
    return written(rows.withColumn("node", F.monotonically_increasing_id()), "sketches")


def cell_steps(batch: pa.RecordBatch, step_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of whole cells whose texts add up to about ``step_bytes``; a larger cell is a run of its own."""
    cells = batch.column("cell").to_numpy()
    starts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1))
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    step = np.cumsum(np.add.reduceat(sizes, starts)) // step_bytes
    begins = starts[np.flatnonzero(np.diff(step, prepend=-1))]
    for a, b in zip(begins, [*begins[1:], batch.num_rows], strict=True):
        yield batch.slice(int(a), int(b - a))


def cell_links(rows: DataFrame, least: float) -> DataFrame:
    """Links a, b between similar texts of the same cell (cell, node, text, probe).

    Without probes, the links join all texts of a cell that any links join. A
    probe is linked with every similar text of its cell.
    """
    def linked(nodes: np.ndarray, probe: np.ndarray, sizes: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        codes = np.unique(hashes, return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        marked = np.zeros(len(codes) + 1, bool)

        def similar(n: int) -> np.ndarray:
            own = codes[starts[n]:starts[n] + sizes[n]]
            marked[own] = True
            shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)
            marked[own] = False
            return np.flatnonzero(shared >= least * (sizes[n] + sizes - shared) - 1e-9)

        if probe.any():
            for n in np.flatnonzero(probe):
                found = similar(n)
                yield np.full(len(found), nodes[n]), nodes[found]
            return
        group, asked = np.arange(len(nodes)), np.zeros(len(nodes), bool)

        def ask(n: int) -> tuple[np.ndarray, np.ndarray]:
            found = similar(n)
            group[np.isin(group, group[found])] = group[n]
            asked[n] = True
            return np.full(len(found), nodes[n]), nodes[found]

        reached = np.zeros(len(nodes), bool)
        for n in range(len(nodes)):
            if not reached[n]:
                yield (pair := ask(n))
                reached |= np.isin(nodes, pair[1])
        # Any link still unknown has an end outside the largest group.
        while len(rest := np.flatnonzero(~asked & (group != np.bincount(group).argmax()))):
            yield ask(rest[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in whole_groups(batches, "cell"):
            for batch in cell_steps(whole):
                offsets, hashes, _ = strips(batch.column("text"))
                cells, nodes, probe = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "node", "probe"))
                cuts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1, append=cells[-1] + 1))
                pairs = [(np.zeros(0, np.int64),) * 2]
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    if b - a > 1:
                        pairs += linked(nodes[a:b], probe[a:b], np.diff(offsets[a:b + 1]), hashes[offsets[a]:offsets[b]])
                a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
                yield pa.record_batch({"a": pa.array(a[a != b]), "b": pa.array(b[a != b])})

    return rows.select("cell", "node", "text", "probe").repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(run, "a long, b long")


def family_links(docs: DataFrame, sketches: DataFrame, families: DataFrame, least: float, cell_chars: int) -> DataFrame:
    """Links that join all similar texts of each family (node, component).

    A large family is dealt into blocks, and its first text goes to all of them, so
    most blocks join through it. Texts that it does not reach are then compared with the whole family.
    """
    rows = families.count()
    members = sketches.select("node", "doc_id", "digest", "chars").join(families, "node")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("chars") / cell_chars).cast("int").alias("blocks"))
    members = written(members.join(sizes, "component"), "family-members", rows)
    texts = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.xxhash64("text").alias("digest"), "text")

    def with_text(placed: DataFrame) -> DataFrame:
        placed = placed.withColumn("cell", F.xxhash64("component", "block", "part"))
        # Families grow with the corpus: their members are dealt out by id, never broadcast.
        found = texts.hint("merge").join(placed.withColumn("_id", F.coalesce("doc_id", F.lit(-1))), ["_id", "digest"])
        return found.select("cell", "node", "text", "probe")

    own = F.pmod(F.hash("node"), F.greatest("blocks", F.lit(1)))
    everywhere = F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)
    blocks = F.when(F.col("node") == F.col("component"), everywhere).otherwise(F.array(own))
    first = members.withColumn("block", F.explode(blocks)).withColumns({"part": F.lit(0), "probe": F.lit(False)})
    links = written(cell_links(with_text(first), least), "family-links", rows)

    large = members.filter("blocks > 1")
    if large.isEmpty():
        return links
    reached = components(links, rows).withColumnRenamed("component", "reached")
    large = written(large.join(reached, "node", "left").withColumn("probe", ~F.coalesce(F.col("reached") == F.col("component"), F.col("node") == F.col("component"))), "large-families", rows)
    parts = large.filter("probe").groupBy("component").agg(F.ceil(F.sum("chars") / cell_chars).cast("int").alias("parts"))
    large = large.join(parts, "component")
    part = F.pmod(F.hash("node", F.lit(1)), "parts")
    probes = large.filter("probe").withColumn("part", part).withColumn("block", F.explode(everywhere))
    others = large.withColumn("block", own).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("probe", F.lit(False))
    columns = ["component", "block", "part", "node", "doc_id", "digest", "probe"]
    return links.union(cell_links(with_text(probes.select(columns).union(others.select(columns))), least))


def near_copies(docs: DataFrame, least: float = 0.8, cell_chars: int = CELL_CHARS) -> DataFrame:
    """Classes of near copies among ``docs`` (doc_id, text).

    Returns a row per row of ``docs``: doc_id, digest (hash of the text), class_id (the
    doc_id of the one document of its class that stays) and kept. Texts are in a class if links of similarity ``least``
    or more join them. Texts with the same words are copies, whatever white space is between them; so
    are all texts without words, null texts included. Repeated rows are copies too.
    """
    sketches = sketch(docs)
    copies = sketches.groupBy("word_key", "word_check").agg(F.min("node").alias("text_node"))
    distinct = sketches.join(copies.select(F.col("text_node").alias("node")), "node").select("node", F.explode("bands").alias("band"))
    shared = distinct.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least < most")
    # A text's bands may have several smallest texts. It joins the lowest of them, and so do the others.
    joined = distinct.join(shared, "band").filter("node > least").groupBy("node").agg(F.collect_set("least").alias("found"))
    joined = joined.select(F.explode(F.concat(F.array("node"), "found")).alias("a"), F.array_min("found").alias("b"))
    links = family_links(docs, sketches, components(joined, sketches.count()), least, cell_chars)
    classes = components(links, sketches.count()).select(F.col("node").alias("text_node"), F.col("component").alias("class_node"))
    placed = (sketches.select("node", "doc_id", "digest", "word_key", "word_check").join(copies, ["word_key", "word_check"])
              .join(classes, "text_node", "left").withColumn("class_node", F.coalesce("class_node", "text_node")))
    heads = sketches.select(F.col("node").alias("class_node"), F.col("doc_id").alias("class_id"))
    return placed.join(heads, "class_node").select("doc_id", "digest", "class_id", (F.col("node") == F.col("class_node")).alias("kept"))


def without_near_copies(docs: DataFrame, **options) -> DataFrame:
    """One document of every class of near copies, with the columns of ``docs``."""
    return matched_rows(docs, near_copies(docs, **options).filter("kept")).select("row.*")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-copy class of every document."""
    return near_copies(spark.read.parquet(table_path(sf_dir, "documents"))).drop("digest")

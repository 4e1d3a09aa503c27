"""Quality rules for texts, and a comparison of their wording with trusted texts.

Words and marks, alone and each with the one before it, are hashed into buckets. Each bucket has a
log-likelihood ratio: how much more often trusted texts fill it than the whole corpus does.
A text's score is the mean ratio of what it holds, so long and short
texts compare, and texts below one fixed threshold are rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.llm.tables import WORD, unit_draw
from corpuslens.session import table_path

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
PARTS = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"
#: A text is rejected below this mean log-likelihood ratio.
LEAST_SCORE = -0.15


def hashed_parts(text: Column) -> Column:
    """A hash of every word and every run of marks, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(PARTS), F.lit(0)), lambda x: F.xxhash64(x))


def pair(before: Column, part: Column) -> Column:
    return F.shiftleft(before, 1).bitwiseXOR(part)


def bucket(part: Column) -> Column:
    return F.shiftrightunsigned(part, 64 - BUCKET_BITS).cast("int")


def ratios(docs: DataFrame, trusted: DataFrame, sample: int = 20_000, smoothing: float = 1.0) -> list[float]:
    """The log-likelihood ratio of each bucket.

    The corpus side counts every text of ``docs``. The trusted side counts the
    documents in ``trusted`` (doc_id), at most ``sample`` of them, drawn by id.
    Without trusted texts all ratios are 0.
    """
    drawn = (trusted.select("doc_id").filter("doc_id is not null").distinct()
             .orderBy(unit_draw(F.lit("trusted"), F.col("doc_id")), "doc_id").limit(sample).withColumn("good", F.lit(1)))
    marked = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id", "left")
    # Parts become rows before they are hashed, so that the hashing is compiled and not interpreted.
    parts = F.regexp_extract_all("text", F.lit(PARTS), F.lit(0))
    rows = marked.select("good", parts.alias("part")).select("good", F.explode(
        F.arrays_zip("part", F.concat(F.array(F.lit(None).cast("string")), "part").alias("before"))).alias("p"))
    part, before = F.xxhash64("p.part"), F.when(F.col("p.before").isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64("p.before"))
    rows = rows.where("p.part is not null").select("good", part.alias("part"), pair(before, part).alias("pair"))
    counts = (rows.select("good", F.explode(F.array(bucket(F.col("part")), bucket(F.col("pair")))).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count("good").alias("n_good")))
    every, added = Window.partitionBy(), smoothing * BUCKETS
    ratio = (F.log((F.col("n_good") + smoothing) / (F.sum("n_good").over(every) + added))
             - F.log((F.col("n") + smoothing) / (F.sum("n").over(every) + added)))
    found = dict(counts.select("bucket", F.when(F.sum("n_good").over(every) > 0, ratio).otherwise(0.0)).collect())
    return [found.get(b, 0.0) for b in range(BUCKETS)]


def repeated_words(words: str, run: int = 5) -> str:
    """SQL for the number of words inside runs of ``run`` words that occur twice or more; needs the
    column ``windows`` with a hash of every run, and ``sorted`` with (hash, place) in order where any repeats."""
    same = "(i > 0 and sorted[i - 1].hash = x.hash) or (i < size(sorted) - 1 and sorted[i + 1].hash = x.hash)"
    places = f"sort_array(transform(filter(sorted, (x, i) -> {same}), x -> x.place))"
    covered = f"named_struct('end', at + {run}, 'n', s.n + at + {run} - greatest(at, s.end))"
    return f"aggregate({places}, named_struct('end', 0, 'n', 0), (s, at) -> {covered}, s -> s.n)"


def measure(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Rule measures, ``score`` and verdicts for every text of ``docs`` (doc_id, text).

    Null texts count as empty, and texts without words score 0. ``base_failed``:
    under 10 words, or more than a fifth of them in repeated runs of five.
    ``kept``: not failed, and a score of at least ``LEAST_SCORE``.
    """
    text, blank = F.col("text"), " \t\n\x0b\x0c\r"
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, blank, "")) > 0)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ratio = F.split(F.lit(",".join(f"{w:.5f}" for w in weights)), ",").cast("array<double>")  # folded into one constant
    before = F.concat(F.array(F.lit(0).cast("long")), "parts")
    each = F.zip_with("parts", F.slice(before, F.lit(1), F.size("parts")), lambda x, b: F.get(ratio, bucket(x)) + F.get(ratio, bucket(pair(b, x))))
    rows = rows.select(
        "doc_id", F.length(F.translate(text, blank, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"), hashed_parts(text).alias("parts"),
        F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda x: F.xxhash64(x)).alias("words"))
    rows = rows.select(
        "doc_id", "word_chars", "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("words").cast("long").alias("n_words"),
        F.expr("if(size(words) < 5, array(), transform(sequence(0, size(words) - 5), "
               "i -> xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])))").alias("windows"),
        F.when(F.size("parts") > 0, F.aggregate(each, F.lit(0.0), lambda s, x: s + x) / (2 * F.size("parts")))
        .otherwise(0.0).alias("score"))
    order = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    rows = rows.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), order))
    rows = rows.withColumn("n_repeat_words", F.coalesce(F.expr(repeated_words("words")), F.lit(0)).cast("long"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score",
                       failed.alias("base_failed"), (~failed & (F.col("score") >= LEAST_SCORE)).alias("kept"))


def rated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures and verdicts for all documents; texts labelled good are the trusted ones."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    trusted = spark.read.parquet(table_path(sf_dir, "labels")).filter("quality = 1")
    return measure(docs, ratios(docs, trusted))

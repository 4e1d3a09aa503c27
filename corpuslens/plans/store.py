"""The keyword stores of members and parties: keywords written partitioned by year, read
back one year at a time, exported as text, refreshed for missing years and
updated for late-arriving speeches.

Every write replaces whole year partitions (dynamic partition overwrite), so
a year is either absent or complete; a stopped run leaves staging files
only, and a rerun recomputes exactly the years it finds missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.text import keyword_line
from corpuslens.plans.corpus import Corpus
from corpuslens.plans.keywords import member_keywords, party_keywords
from corpuslens.session import scratch_path


def _overwrite_years(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year").format(fmt).save(path))


def write_keywords(keywords: DataFrame, path: str) -> None:
    """Store keywords; each year present in ``keywords`` is replaced whole."""
    _overwrite_years(keywords, path)


def read_keywords(spark: SparkSession, path: str, key: str = "member") -> DataFrame:
    """Stored keywords; the declared schema also reads a store without any. Rows without a rank mark years that have none."""
    stored = spark.read.schema(f"{key} string, rank int, term string, tf long, year int").parquet(path).where("rank is not null")
    return stored.select(key, "year", "rank", "term", "tf")


def stored_member_keywords(c: Corpus, path: str | None = None, **options) -> DataFrame:
    """Write the keywords of members by year to ``path`` and return the stored table.

    ``options`` are those of :func:`corpuslens.plans.keywords.member_keywords`.
    """
    path = path or scratch_path(c.spark, "member_keywords")
    write_keywords(member_keywords(c, **options), path)
    return read_keywords(c.spark, path)


def stored_party_keywords(c: Corpus, path: str | None = None, **options) -> DataFrame:
    """The same for parties."""
    path = path or scratch_path(c.spark, "party_keywords")
    write_keywords(party_keywords(c, **options), path)
    return read_keywords(c.spark, path, "party")


def stored_years(spark: SparkSession, path: str) -> list[int]:
    """Years with a committed partition in the store (empty if none).

    Only the folder listing is read: ``year`` is a partition column.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    years = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("year="):
            years.append(int(name.split("=", 1)[1]))
    return sorted(years)


def keyword_lookup(spark: SparkSession, path: str, year: int) -> DataFrame:
    """Keywords of one year as ``(member, words)``, words in rank order.

    The filter on the partition column prunes the scan to that year's
    folder; a year without a folder gives an empty result.
    """
    if year not in stored_years(spark, path):
        return spark.createDataFrame([], "member string, words array<string>")
    one = read_keywords(spark, path).where(F.col("year") == F.lit(year))
    return (one.groupBy("member").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("p"))
            .select("member", F.transform("p", lambda x: x["term"]).alias("words")))


def keyword_text_lines(keywords: DataFrame) -> DataFrame:
    """``(year, member, line)`` in the printed form ``(member,(year,(w1,w2,...))``."""
    grouped = keywords.groupBy("year", "member").agg(
        F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("p"))
    words = F.transform("p", lambda x: x["term"])
    return grouped.select("year", "member", keyword_line(F.col("member"), F.col("year"), words).alias("line"))


def keyword_text_export(c: Corpus, path: str | None = None) -> DataFrame:
    """Write the printed lines of member keywords as text, one folder per year
    (each year's folder replaced whole), and return the lines."""
    path = path or scratch_path(c.spark, "keyword_text")
    lines = keyword_text_lines(member_keywords(c))
    _overwrite_years(lines.select("year", "line"), path, "text")
    return lines


def refresh_missing_years(c: Corpus, path: str) -> DataFrame:
    """Compute member keywords only for the years with speeches that the
    store lacks, write them (each year atomically) and return the store.

    Keyword lists of a year depend only on that year's speeches, so
    restricting the input to the missing years gives the same rows as a
    full run; years already stored are not rewritten.
    """
    have = set(stored_years(c.spark, path))
    missing = c.speeches.where(~F.col("year").isin(sorted(have))) if have else c.speeches
    sub = c.with_speeches(missing)
    fresh = member_keywords(sub)
    write_keywords(fresh, path)
    return read_keywords(c.spark, path)


def upsert_late_rows(c: Corpus, path: str, cut) -> DataFrame:
    """Fold speeches ingested after ``cut`` into a store built from the rows
    up to ``cut``: the sitting years of the new valid (first-delivered)
    speeches are recomputed over all speeches and replaced; other years are
    left untouched. A year that is left without keywords gets a row that says so. Returns the store.
    """
    late = c.speeches.where(F.col("ingested_at") > F.lit(cut))
    years = sorted(r["year"] for r in late.select("year").distinct().collect())
    if years:
        affected = c.speeches.where(F.col("year").isin(years))
        sub = c.with_speeches(affected)
        marks = c.spark.createDataFrame([(year,) for year in years], "year int").select(
            F.lit(None).cast("string").alias("member"), "year", F.lit(None).cast("int").alias("rank"),
            F.lit(None).cast("string").alias("term"), F.lit(None).cast("long").alias("tf"))
        write_keywords(member_keywords(sub).unionByName(marks), path)
    return read_keywords(c.spark, path)


def latest_keywords(c: Corpus, year: int | None = None, path: str | None = None) -> DataFrame:
    """Store member keywords, then read back one year (default: the latest)."""
    path = path or scratch_path(c.spark, "keyword_store")
    write_keywords(member_keywords(c), path)
    years = stored_years(c.spark, path)
    return keyword_lookup(c.spark, path, year if year is not None else max(years, default=0))

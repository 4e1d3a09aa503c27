"""Validation, de-duplication and storage of the speech feed.

The feed is dirty: speakers and texts may be missing, dates come in several
shapes, and about one row in a hundred is a re-delivery of an earlier speech.
:func:`classify_speeches` gives every raw row either a typed, cleaned form or
one rejection reason in a single pass with one shuffle (the copy detection
window); :func:`valid_speeches` and :func:`quarantined_speeches` split it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.functions.text import normalize_gender, normalize_member
from corpuslens.sources.tables import RAW_SPEECH_COLUMNS, RAW_SPEECH_SCHEMA

DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}$"
DATE_FORMAT = "dd/MM/yyyy"

REASON_MISSING_MEMBER = "missing_member"
REASON_MISSING_SPEECH = "missing_speech"
REASON_BAD_DATE = "bad_date"
REASON_REDELIVERED = "redelivered"

VALID_COLUMNS = [
    "speech_id", "member", "sitting_date", "year", "political_party",
    "member_region", "roles", "member_gender", "speech", "ingested_at",
]

QUARANTINE_COLUMNS = ["speech_id", "reason", "raw_sitting_date", "ingested_at"]


def parse_sitting_date(col: Column) -> Column:
    """Strict ``dd/MM/yyyy``: two-digit day and month, four-digit year, a real
    calendar date; anything else is null (never an error)."""
    return F.when(col.rlike(DATE_PATTERN), F.try_to_date(col, DATE_FORMAT))


def _is_blank(col: Column) -> Column:
    """Null, empty or only white space; the search stops at the first
    non-space character, so long texts cost almost nothing."""
    return col.isNull() | ~col.rlike(r"\S")


def precheck(raw: DataFrame) -> DataFrame:
    """Raw rows with ``_precheck``: the first of missing member, missing
    speech or bad date that applies, or null."""
    date = parse_sitting_date(F.col("sitting_date"))
    reason = (
        F.when(_is_blank(F.col("member_name")), F.lit(REASON_MISSING_MEMBER))
        .when(_is_blank(F.col("speech")), F.lit(REASON_MISSING_SPEECH))
        .when(date.isNull(), F.lit(REASON_BAD_DATE))
    )
    return raw.withColumn("_precheck", reason)


def fingerprint() -> Column:
    """SHA-256 of all raw columns except ``speech_id`` and ``ingested_at``:
    equal exactly for re-delivered copies (nulls included)."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in RAW_SPEECH_COLUMNS])), 256)


def cleaned_columns(reason: Column) -> list[Column]:
    """Typed, cleaned output columns of a checked raw row."""
    date = parse_sitting_date(F.col("sitting_date"))
    return [
        F.col("speech_id"),
        reason.alias("reason"),
        F.col("sitting_date").alias("raw_sitting_date"),
        normalize_member("member_name").alias("member"),
        date.alias("sitting_date"),
        F.year(date).alias("year"),
        F.trim("political_party").alias("political_party"),
        F.trim("member_region").alias("member_region"),
        F.trim("roles").alias("roles"),
        normalize_gender("member_gender").alias("member_gender"),
        F.col("speech"),
        F.col("ingested_at"),
    ]


def classify_speeches(raw: DataFrame) -> DataFrame:
    """Every raw row with its cleaned columns and ``reason`` (null when kept).

    The first failing check gives the reason: missing member, missing
    speech, bad date; among otherwise valid rows equal in all raw columns the
    earliest ``ingested_at`` (then smallest ``speech_id``) is kept and the
    others are ``redelivered``. Copies agree in every checked column, so the
    copy window only ranks rows of one validity; it partitions by the raw
    columns themselves, so the comparison is exact.
    """
    copies = Window.partitionBy(*RAW_SPEECH_COLUMNS).orderBy("ingested_at", "speech_id")
    ranked = precheck(raw).withColumn("_copy_rank", F.row_number().over(copies))
    reason = F.coalesce(F.col("_precheck"), F.when(F.col("_copy_rank") > 1, F.lit(REASON_REDELIVERED)))
    return ranked.select(*cleaned_columns(reason))


def valid_speeches(raw: DataFrame) -> DataFrame:
    """One row per valid, first-delivered speech (the speech table)."""
    return classify_speeches(raw).where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def quarantined_speeches(raw: DataFrame) -> DataFrame:
    """One row per rejected raw row with the first reason that applies."""
    return classify_speeches(raw).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def write_year_partitioned(df: DataFrame, path: str) -> None:
    """Write a table partitioned by ``year``, replacing whole year partitions.

    Dynamic partition overwrite stages the new files and swaps each year's
    folder at commit, so a rerun after a stop replaces every year it
    produces instead of appending to a partial one. Rows are brought together
    by year first, large years in several tasks, so files stay few and large.
    """
    (df.hint("rebalance", F.col("year")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("year")
     .parquet(path))


def read_speech_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored speech table with the contract column order."""
    stored = spark.createDataFrame([], RAW_SPEECH_SCHEMA)
    return spark.read.schema(valid_speeches(stored).schema).parquet(path).select(*VALID_COLUMNS)

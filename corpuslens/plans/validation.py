"""Loading and validating the feed: the speech table, its quarantine, the
stop-word set, speaker spellings against the roster, and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions.text import clean_roles, is_deputy_minister, is_minister, is_plain_member, normalize_member, role_array
from corpuslens.plans.corpus import Corpus
from corpuslens.session import scratch_path
from corpuslens.sources.speeches import quarantined_speeches, read_speech_table, write_year_partitioned
from corpuslens.sources.tables import read_speeches_csv


def load_speech_table(c: Corpus, path: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Validate the raw feed and return the stored speech table.

    Valid speeches go to ``path`` by year, rejected rows with their reason to
    ``quarantine``. A rerun with the same paths replaces what it finds there, whole years
    at a time, so a stopped run leaves neither partial nor doubled years.
    """
    path = path or scratch_path(c.spark, "speeches")
    write_quarantine(c, quarantine)
    write_year_partitioned(c.speeches, path)
    return read_speech_table(c.spark, path)


def write_quarantine(c: Corpus, path: str | None = None) -> DataFrame:
    """Write rejected rows with their reason and return the stored table."""
    path = path or scratch_path(c.spark, "speech_quarantine")
    quarantined_speeches(c.raw).write.mode("overwrite").parquet(path)
    return c.spark.read.parquet(path)


def speech_quarantine(c: Corpus) -> DataFrame:
    return quarantined_speeches(c.raw)


def load_speech_csv(spark: SparkSession, files: str, path: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """:func:`load_speech_table` for speeches delivered as CSV files with a header."""
    return load_speech_table(Corpus(spark, raw=read_speeches_csv(spark, files)), path, quarantine)


def role_lists(c: Corpus) -> DataFrame:
    """Each distinct printed role list parsed, with office flags and row count."""
    counted = c.raw.where(F.col("roles").isNotNull()).groupBy("roles").agg(F.count(F.lit(1)).alias("rows"))
    clean = clean_roles(F.col("roles"))
    return counted.select(
        "roles", clean.alias("roles_clean"), role_array(F.col("roles")).alias("role_list"),
        is_plain_member(clean).alias("plain_member"), is_minister(clean).alias("minister"),
        is_deputy_minister(clean).alias("deputy_minister"), "rows")


def speaker_resolution(c: Corpus) -> DataFrame:
    """Each raw speaker spelling with the roster name it resolves to."""
    spellings = (c.raw.where(F.col("member_name").isNotNull())
                 .groupBy(F.col("member_name").alias("raw_name")).agg(F.count(F.lit(1)).alias("rows")))
    roster = c.members.select(F.col("member_name").alias("canonical"))
    resolved = spellings.join(roster, normalize_member(F.col("raw_name")) == F.col("canonical"), "left")
    return resolved.select("raw_name", "canonical", "rows",
                           F.coalesce(F.col("raw_name") == F.col("canonical"), F.lit(False)).alias("exact_match"))


def unmatched_speakers(c: Corpus) -> DataFrame:
    """Valid speeches whose speaker is not in the roster or outside service."""
    roster = c.members.select(F.col("member_name").alias("member"), "first_year", "last_year")
    joined = c.speeches.select("speech_id", "member", "year").join(roster, "member", "left")
    problem = (F.when(F.col("first_year").isNull(), F.lit("not_in_roster"))
               .when((F.col("year") < F.col("first_year")) | (F.col("year") > F.col("last_year")),
                     F.lit("outside_service")))
    return (joined.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("speech_id", "member", "year", "problem"))


DAY_MICROS = 86_400_000_000


def late_speech_arrivals(c: Corpus) -> DataFrame:
    """Per sitting year, speeches by arrival delay band (whole days)."""
    delay = F.floor((F.unix_micros("ingested_at") - F.unix_date("sitting_date").cast("long") * F.lit(DAY_MICROS))
                    / F.lit(float(DAY_MICROS))).cast("long")
    band = (F.when(F.col("delay_days") < 0, "before_sitting")
            .when(F.col("delay_days") <= 7, "on_time")
            .when(F.col("delay_days") <= 30, "late")
            .otherwise("very_late"))
    return (c.speeches.select("year", delay.alias("delay_days"))
            .withColumn("band", band)
            .groupBy("year", "band")
            .agg(F.count(F.lit(1)).alias("speeches"), F.max("delay_days").alias("max_delay_days")))

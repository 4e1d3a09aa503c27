"""Readers for the corpus tables: speeches (Parquet or CSV), the members
roster, the raw stop-word lines and the event phases.

Schemas are declared, never inferred, so a malformed file cannot silently
change a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpuslens.session import table_path

RAW_SPEECH_COLUMNS = [
    "member_name", "sitting_date", "parliamentary_period", "parliamentary_sitting",
    "political_party", "member_region", "roles", "member_gender", "speech",
]

RAW_SPEECH_SCHEMA = T.StructType(
    [T.StructField("speech_id", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in RAW_SPEECH_COLUMNS]
    + [T.StructField("ingested_at", T.TimestampType(), False)]
)

MEMBERS_SCHEMA = T.StructType([
    T.StructField("member_name", T.StringType(), False),
    T.StructField("member_gender", T.StringType(), True),
    T.StructField("member_region", T.StringType(), True),
    T.StructField("first_year", T.IntegerType(), False),
    T.StructField("last_year", T.IntegerType(), False),
])

STOPWORD_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])

EVENT_PHASES_SCHEMA = T.StructType([
    T.StructField("phase_id", T.IntegerType(), False),
    T.StructField("event_name", T.StringType(), False),
    T.StructField("phase", T.StringType(), False),
    T.StructField("first_year", T.IntegerType(), False),
    T.StructField("last_year", T.IntegerType(), False),
])


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_speeches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw speeches as delivered by the feed (``speeches.parquet``)."""
    return read_parquet(spark, table_path(data_dir, "speeches"), RAW_SPEECH_SCHEMA)


def read_speeches_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw speeches from CSV files with a header, columns found by their names in each file's own header.

    Quoted fields may hold commas, quotes and line breaks, and come through
    unchanged. An empty field is null, a quoted empty one is an empty text.
    """
    # Spark takes the names from one file for all that it reads together, so files are read by header.
    begins = (spark.read.option("lineSep", "\n").text(path).select(
        "value", F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))").alias("file_path"), "_metadata.file_block_start")
              .where("file_block_start = 0").withColumn("line", F.monotonically_increasing_id()))
    headers = begins.groupBy("file_path").agg(F.min_by("value", "line").alias("header")).groupBy("header").agg(F.collect_list("file_path").alias("files"))
    groups = [row["files"] for row in headers.orderBy("header").collect()]
    found = None
    for files in groups if len(groups) > 1 else [path]:
        # Spark reads fields equal to the null value as null, so it must be one that no text has.
        text = (spark.read.option("nullValue", "\u0000").option("header", True).option("multiLine", True).option("lineSep", "\n")
                .option("quote", '"').option("escape", '"').csv(files))
        rows = text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SPEECH_SCHEMA])
        found = rows if found is None else found.union(rows)
    return found


def read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "members"), MEMBERS_SCHEMA)


def read_stopword_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "stopword_lines"), STOPWORD_LINES_SCHEMA)


def read_stopword_text(spark: SparkSession, path: str) -> DataFrame:
    """A stop-word text file, one word per line, as ``(line_no, line)``.

    Line numbers come from the file order within each split, so they are
    unique but only dense for a single-split file.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")))


def read_event_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "event_phases"), EVENT_PHASES_SCHEMA)

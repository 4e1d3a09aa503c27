"""Careers: the spells during which members held their roles, and the speeches given in office."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.text import PLAIN_MEMBER_ROLE, role_array
from corpuslens.plans.corpus import Corpus


def role_spells(c: Corpus) -> DataFrame:
    """Unbroken spells of each member and title, with first and last day.

    A spell is a longest run of a member's successive days with titles that all carry
    the title. Days without a recorded title neither end nor lengthen it.
    """
    titles = F.filter(role_array("roles"), lambda t: F.length(t) > 0)
    days = (c.speeches.select("member", "sitting_date", F.explode(titles).alias("title"))
            .groupBy("member", "sitting_date").agg(F.collect_set("title").alias("titles")))
    # Days are numbered per member; within a run of one title, the day's number and
    # its number among the title's days grow together, so their difference names the run.
    numbered = days.withColumn("day", F.row_number().over(Window.partitionBy("member").orderBy("sitting_date")))
    held = numbered.select("member", "sitting_date", "day", F.explode("titles").alias("title"))
    of_title = Window.partitionBy("member", "title").orderBy("sitting_date")
    return (held.withColumn("run", F.col("day") - F.row_number().over(of_title))
            .groupBy("member", "title", "run")
            .agg(F.min("sitting_date").alias("first_date"), F.max("sitting_date").alias("last_date"),
                 F.count(F.lit(1)).alias("days")).drop("run"))


def speeches_in_office(c: Corpus) -> DataFrame:
    """One row per speech and office that its speaker held that day, whether or not the speech's own roles name it.

    An office is any title but plain membership, held from the first to the last day of its spell. Spells
    are dealt into calendar years, so speeches meet only those of their member and year.
    """
    spells = role_spells(c).where(F.col("title") != PLAIN_MEMBER_ROLE).select(
        "member", F.col("title").alias("office"), "first_date", "last_date",
        F.explode(F.sequence(F.year("first_date"), F.year("last_date"))).alias("year"))
    speeches = c.speeches.select("speech_id", "member", "member_gender", "sitting_date", "year", role_array("roles").alias("titles"))
    held = speeches.join(spells, ["member", "year"]).where(F.col("sitting_date").between(F.col("first_date"), F.col("last_date")))
    return held.select("speech_id", "office", "member", "member_gender", F.col("first_date").alias("since"),
                       F.coalesce(F.array_contains("titles", F.col("office")), F.lit(False)).alias("recorded"))

"""Who speaks, how much, in which role: yearly activity and shares by
gender, office and party.

Shares are computed with window sums over the year (one shuffle of the small
grouped table) instead of collecting totals to the driver; a gender or party
without rows in a category gets a zero count, not a missing row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.functions.text import clean_roles, is_deputy_minister, is_minister, is_plain_member, percent
from corpuslens.operators.ranking import top_n
from corpuslens.plans.corpus import Corpus
from corpuslens.plans.text_jobs import with_term_totals

NO_PARTY = "(none)"
UNKNOWN_REGION = "(unknown)"


def yearly_activity(c: Corpus) -> DataFrame:
    """Per year: sittings, speeches, speakers, terms and characters."""
    s = with_term_totals(c)
    return (s.groupBy("year")
            .agg(F.countDistinct("sitting_date").alias("sittings"),
                 F.count(F.lit(1)).alias("speeches"),
                 F.countDistinct("member").alias("members"),
                 F.sum("n_terms").cast("long").alias("terms"),
                 F.sum(F.length("speech")).cast("long").alias("chars")))


def gender_share_by_year(c: Corpus) -> DataFrame:
    """Per year and gender: distinct speaking members and their percentage."""
    pairs = (c.speeches.where(F.col("member_gender").isNotNull())
             .select("year", "member", "member_gender").distinct())
    counted = pairs.groupBy("year", "member_gender").agg(F.count(F.lit(1)).alias("members"))
    total = F.sum("members").over(Window.partitionBy("year"))
    return counted.select("year", "member_gender", "members", percent(F.col("members"), total).alias("pct"))


def role_share_by_gender(c: Corpus) -> DataFrame:
    """Per year and gender: members in any office, as minister and as deputy
    minister, with percentages of the year's total per category."""
    rc = clean_roles(F.col("roles"))
    grain = (c.speeches.where(F.col("member_gender").isNotNull() & F.col("roles").isNotNull())
             .select("year", "member", "member_gender", rc.alias("roles_clean")).distinct())
    counted = grain.groupBy("year", "member_gender").agg(
        F.count_if(~is_plain_member(F.col("roles_clean"))).alias("office"),
        F.count_if(is_minister(F.col("roles_clean"))).alias("minister"),
        F.count_if(is_deputy_minister(F.col("roles_clean"))).alias("deputy"))
    y = Window.partitionBy("year")
    out = counted
    for col in ("office", "minister", "deputy"):
        total = F.sum(col).over(y)
        out = out.withColumn(f"{col}_pct", F.when(total > 0, percent(F.col(col), total)))
    return out.select("year", "member_gender", "office", "office_pct", "minister",
                      "minister_pct", "deputy", "deputy_pct")


def office_holders_by_year(c: Corpus) -> DataFrame:
    """Who held a minister or deputy minister role each year, with speeches."""
    s = c.speeches.where(F.col("roles").isNotNull()).withColumn("rc", clean_roles(F.col("roles")))
    offices = F.filter(F.array(F.when(is_minister(F.col("rc")), F.lit("minister")),
                               F.when(is_deputy_minister(F.col("rc")), F.lit("deputy_minister"))),
                       lambda x: x.isNotNull())
    held = (s.select("year", "member", F.explode(offices).alias("office"))
            .groupBy("year", "member", "office").agg(F.count(F.lit(1)).alias("speeches")))
    genders = (c.speeches.where(F.col("member_gender").isNotNull())
               .groupBy("year", "member", "member_gender").agg(F.count(F.lit(1)).alias("n")))
    main_gender = top_n(genders, ["year", "member"], [F.desc("n"), F.asc("member_gender")], 1)
    return (held.join(main_gender.select("year", "member", "member_gender"), ["year", "member"], "left")
            .select("year", "member", "office", "member_gender", "speeches"))


def _speech_and_term_share(s: DataFrame, key: str) -> DataFrame:
    counted = s.groupBy("year", key).agg(F.count(F.lit(1)).alias("speeches"),
                                         F.sum("n_terms").cast("long").alias("terms"))
    y = Window.partitionBy("year")
    all_terms = F.sum("terms").over(y)
    return counted.select(
        "year", key, "speeches", "terms",
        (F.col("speeches") / F.sum("speeches").over(y)).alias("speech_share"),
        F.when(all_terms > 0, F.col("terms") / all_terms).alias("term_share"))


def party_speech_share(c: Corpus, speeches: DataFrame | None = None) -> DataFrame:
    """Per year and party: speeches and terms with their shares of the year."""
    s = with_term_totals(c, speeches)
    party = F.trim("political_party")
    s = s.withColumn("party", F.when(party.isNull() | (F.length(party) == 0), F.lit(NO_PARTY)).otherwise(party))
    return _speech_and_term_share(s, "party")


def gender_speech_share(c: Corpus) -> DataFrame:
    """Per year and gender: speeches and terms with their shares."""
    s = with_term_totals(c, c.speeches.where(F.col("member_gender").isNotNull()))
    return _speech_and_term_share(s, "member_gender")


def speaker_activity(c: Corpus, n: int = 25) -> DataFrame:
    """Per year, the n members with the most terms."""
    s = with_term_totals(c)
    counted = s.groupBy("year", "member").agg(F.count(F.lit(1)).alias("speeches"),
                                              F.sum("n_terms").cast("long").alias("terms"))
    counted = counted.withColumn("term_share", F.try_divide("terms", F.sum("terms").over(Window.partitionBy("year"))))
    ranked = top_n(counted, ["year"], [F.desc("terms"), F.desc("speeches"), F.asc("member")], n)
    return ranked.select("year", "rank", "member", "speeches", "terms", "term_share")


def party_switchers(c: Corpus) -> DataFrame:
    """Members who spoke under two or more parties, with years per party."""
    per_party = (c.party_speeches().groupBy("member", "party")
                 .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                      F.count(F.lit(1)).alias("speeches")))
    with_n = per_party.withColumn("parties", F.count(F.lit(1)).over(Window.partitionBy("member")))
    return with_n.where(F.col("parties") >= 2).select(
        "member", "party", "first_year", "last_year", "speeches", F.col("parties").cast("long"))


def region_activity(c: Corpus) -> DataFrame:
    """Per year and constituency: speaking members and speeches, the roster
    region filling a missing feed region."""
    roster = c.members.select(F.col("member_name").alias("member"), F.col("member_region").alias("roster_region"))
    s = c.speeches.select("year", "member", "member_region").join(roster, "member", "left")
    region = F.coalesce(F.col("member_region"), F.trim("roster_region"), F.lit(UNKNOWN_REGION))
    return (s.withColumn("region", region).groupBy("year", "region")
            .agg(F.countDistinct("member").alias("members"), F.count(F.lit(1)).alias("speeches")))

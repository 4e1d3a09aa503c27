"""Who probably gave the speeches that arrived without a speaker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.operators.terms import term_counts
from corpuslens.plans.corpus import Corpus
from corpuslens.session import written
from corpuslens.sources.speeches import REASON_MISSING_MEMBER, classify_speeches

#: What the feed says about a speaker besides the name.
PROFILE = ["political_party", "member_region", "member_gender", "roles"]


def missing_speakers(c: Corpus) -> DataFrame:
    """Suggest a member for each speech that was rejected only because it names no speaker.

    Candidates spoke in the same year with the same party, region, gender and roles, as far as the speech gives them.
    The one whose words fit the speech best is suggested; ``lead`` is how far the next one is behind, as a log
    likelihood. Without candidates, or without terms to tell several apart, ``member`` is null.
    """
    unnamed = classify_speeches(c.raw).where((F.col("reason") == REASON_MISSING_MEMBER) & F.col("speech").rlike(r"\S") & F.col("year").isNotNull())
    given = [F.when(F.length(F.trim(p)) > 0, F.col(p)).alias(p) for p in PROFILE]
    unnamed = written(unnamed.select("speech_id", "year", "speech", *given), "unnamed-speeches")
    # Profiles repeat a lot, so they are matched once each and not speech by speech.
    wanted = unnamed.select("year", *PROFILE).distinct().withColumn("wanted", F.struct("year", *PROFILE))
    known = c.speeches.select("year", "member", *PROFILE).distinct()
    fits = F.lit(True)
    for p in PROFILE:
        fits &= F.col(f"w.{p}").isNull() | F.coalesce(F.col(f"w.{p}") == F.col(f"k.{p}"), F.lit(False))
    matched = (wanted.alias("w").join(known.alias("k"), F.col("w.year") == F.col("k.year")).where(fits)
               .select("wanted", "member").distinct())
    speeches = unnamed.select("speech_id", F.struct("year", *PROFILE).alias("wanted"))
    candidates = speeches.join(matched, speeches["wanted"].eqNullSafe(matched["wanted"])).select("speech_id", "member")

    said = written(term_counts(c.terms(keep=("member",)), ["member"], "c"), "member-terms")
    asked = written(term_counts(c.terms(speeches=unnamed), ["speech_id"], "n"), "unnamed-terms")
    totals = said.groupBy("member").agg(F.sum("c").alias("said"))
    vocabulary = said.select("term").union(asked.select("term")).agg(F.countDistinct("term").alias("vocabulary"))
    lengths = asked.groupBy("speech_id").agg(F.sum("n").alias("terms"))
    # A term that the candidate never said adds nothing but its part of the denominator.
    shared = candidates.join(asked, "speech_id").join(said, ["member", "term"]).groupBy("speech_id", "member").agg(
        F.sum(F.col("n") * F.log(F.col("c") + 1.0)).alias("fit"))
    # The one row with the size of the vocabulary joins every row.
    scored = (candidates.join(lengths, "speech_id", "left").join(totals, "member", "left").join(shared, ["speech_id", "member"], "left")
              .join(F.broadcast(vocabulary))
              .withColumn("score", F.coalesce("fit", F.lit(0.0)) - F.coalesce("terms", F.lit(0)) * F.log(F.coalesce("said", F.lit(0)) + F.col("vocabulary"))))
    best = Window.partitionBy("speech_id").orderBy(F.desc("score"), F.asc("member"))
    ranked = scored.select("speech_id", "member", "terms", "score", F.row_number().over(best).alias("place"),
                           F.count(F.lit(1)).over(Window.partitionBy("speech_id")).alias("candidates"),
                           (F.col("score") - F.lead("score").over(best)).alias("lead")).where("place = 1")
    told = (F.col("candidates") == 1) | (F.col("terms") > 0)
    chosen = ranked.select("speech_id", "candidates", F.when(told, F.col("member")).alias("member"), F.when(told, F.col("lead")).alias("lead"))
    return unnamed.select("speech_id", "year").join(chosen, "speech_id", "left").select(
        "speech_id", "year", F.coalesce("candidates", F.lit(0)).alias("candidates"), "member", "lead")

"""Two-word phrases that set each party's speeches apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpuslens.operators.ranking import top_n
from corpuslens.plans.corpus import Corpus


def partisan_phrases(c: Corpus, n: int = 25) -> DataFrame:
    """Each party's n phrases with the highest chi-squared score against all other parties.

    A phrase is two successive terms of a speech; stop words and short words between them
    don't part it. Only phrases that the party uses more than the others do, by share, count.
    """
    terms = c.terms(keep=("speech_id", "party"), with_position=True, speeches=c.party_speeches())
    following = F.lead("term").over(Window.partitionBy("speech_id").orderBy("position"))
    phrases = (terms.withColumn("_next", following).where(F.col("_next").isNotNull())
               .select("party", F.concat_ws(" ", "term", "_next").alias("phrase")))
    # Phrases are brought together once: their counts by party, their totals and the parties' totals all follow from that.
    together = phrases.repartition("phrase")
    counts = together.groupBy("phrase", "party").agg(F.count(F.lit(1)).alias("a"))
    with_total = counts.withColumn("phrase_total", F.sum("a").over(Window.partitionBy("phrase")))
    of_party = together.groupBy("party").agg(F.count(F.lit(1)).alias("party_total"))
    total = of_party.agg(F.sum("party_total").alias("total"))
    # The one row of totals joins every row, and a party has one row too: phrases stay where they are.
    table = with_total.join(F.broadcast(of_party), "party").join(F.broadcast(total))

    def d(name: str):
        return F.col(name).cast("double")
    a, in_phrase, in_party, every = d("a"), d("phrase_total"), d("party_total"), d("total")
    # a * d - b * c of the two-by-two table equals a * total - phrase_total * party_total.
    lead = a * every - in_phrase * in_party
    score = every * lead * lead / (in_phrase * in_party * (every - in_party) * (every - in_phrase))
    scored = table.where(lead > 0).select(
        "party", "phrase", F.col("a").alias("count_party"), (F.col("phrase_total") - F.col("a")).alias("count_others"),
        score.alias("score"))
    return top_n(scored, ["party"], [F.desc("score"), F.asc("phrase")], n).select(
        "party", "rank", "phrase", "count_party", "count_others", "score")

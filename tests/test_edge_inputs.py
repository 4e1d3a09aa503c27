"""Years without terms, batches without valid speeches, and session time zones."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from corpuslens.plans import activity, keywords, validation
from corpuslens.plans.corpus import Corpus
from corpuslens.sources.tables import RAW_SPEECH_SCHEMA


def speeches(spark, rows):
    """Made-up speeches from (id, name, date, text)."""
    values = [{"speech_id": i, "member_name": name, "sitting_date": date, "speech": text, "roles": "['βουλευτης']", "member_gender": "male",
               "political_party": "ΚΟΜΜΑ", "ingested_at": datetime(2003, 1, 2, tzinfo=timezone.utc)} for i, name, date, text in rows]
    names = RAW_SPEECH_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], RAW_SPEECH_SCHEMA)


def corpus(spark, rows):
    lines = spark.createDataFrame([], "line_no long, line string")
    return Corpus(spark, raw=speeches(spark, rows), stopword_lines=lines)


ROWS = [(1, "ΑΛΦΑ ΒΗΤΑ", "01/02/2001", "123 456."), (2, "ΑΛΦΑ ΒΗΤΑ", "01/02/2002", "θαλασσα θαλασσα βουνο"), (3, "ΓΑΜΑ ΔΕΛΤΑ", "03/02/2002", "βουνο")]


def test_year_without_terms_has_no_share(spark):
    rows = {(r.year, r.member): r.term_share for r in activity.speaker_activity(corpus(spark, ROWS)).collect()}
    assert rows == {(2001, "ΑΛΦΑ ΒΗΤΑ"): None, (2002, "ΑΛΦΑ ΒΗΤΑ"): 0.75, (2002, "ΓΑΜΑ ΔΕΛΤΑ"): 0.25}


def test_terms_rise_against_a_year_without_terms(spark):
    rows = {r.term: r for r in keywords.rising_terms(corpus(spark, ROWS)).collect() if r.direction == "rising"}
    assert set(rows) == {"θαλασσα", "βουνο"} and all(r.year == 2002 and r.count_prev == 0 for r in rows.values())
    assert math.isclose(rows["βουνο"].change, math.log((3 / 6) / (1 / 2)), abs_tol=1e-12)


def test_arrival_delays_do_not_depend_on_the_time_zone(spark):
    c = corpus(spark, [(1, "ΑΛΦΑ ΒΗΤΑ", "02/01/2003", "βουνο")])
    before = sorted(map(str, validation.late_speech_arrivals(c).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(str, validation.late_speech_arrivals(c).collect())) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

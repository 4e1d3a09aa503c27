"""Small inputs built by the tests, with rows chosen to hit edge cases.

All names and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from corpuslens.plans.corpus import Corpus
from corpuslens.sources.tables import RAW_SPEECH_SCHEMA, STOPWORD_LINES_SCHEMA

T0 = dt.datetime(2011, 1, 1, 12, 0, 0)


def speech_row(speech_id, member, date, speech, party="ΚΟΜΜΑ Α", gender="male", roles="['βουλευτης']",
               region="Περιοχη", ingested=None, period="period 01", sitting="sitting 1"):
    return (speech_id, member, date, period, sitting, party, region, roles, gender, speech,
            ingested or T0 + dt.timedelta(seconds=speech_id))


def corpus_of(spark, rows, stop_lines=("και',\r", "για'")) -> Corpus:
    raw = spark.createDataFrame(rows, RAW_SPEECH_SCHEMA)
    stop = spark.createDataFrame([(i + 1, s) for i, s in enumerate(stop_lines)], STOPWORD_LINES_SCHEMA)
    return Corpus(spark, None, raw=raw, stopword_lines=stop)

"""Loading: every raw row is either valid or quarantined once, the date
check is strict, copies keep the earliest delivery, reruns are stable."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from corpuslens.plans import validation
from corpuslens.plans.corpus import Corpus
from corpuslens.sources.speeches import quarantined_speeches, read_speech_table, write_year_partitioned
from tests.fixtures import T0, corpus_of, speech_row


def test_reasons_and_copies(spark):
    rows = [
        speech_row(1, "  αλφα   βητα ", "01/02/2011", "κείμενο ένα"),
        speech_row(2, None, "01/02/2011", "κείμενο"),
        speech_row(3, "   ", "01/02/2011", "κείμενο"),
        speech_row(4, "ΓΑΜΜΑ", "01/02/2011", " \r\n "),
        speech_row(5, "ΓΑΜΜΑ", "31/02/2011", "κείμενο"),
        speech_row(6, "ΓΑΜΜΑ", "1/2/2011", "κείμενο"),
        speech_row(7, "ΓΑΜΜΑ", "2011-02-01", "κείμενο"),
        speech_row(8, "ΓΑΜΜΑ", None, "κείμενο"),
        # 9 and 10 are copies of 1; 10 arrives earlier than 9.
        speech_row(9, "  αλφα   βητα ", "01/02/2011", "κείμενο ένα", ingested=T0 + dt.timedelta(days=30)),
        speech_row(10, "  αλφα   βητα ", "01/02/2011", "κείμενο ένα", ingested=T0 - dt.timedelta(days=1)),
        speech_row(11, "ΔΕΛΤΑ", "29/02/2012", "κείμενο", gender=" Female "),
    ]
    c = corpus_of(spark, rows)
    valid = {r["speech_id"]: r for r in c.speeches.collect()}
    bad = {r["speech_id"]: r["reason"] for r in quarantined_speeches(c.raw).collect()}
    assert sorted(valid) == [10, 11]
    assert valid[10]["member"] == "ΑΛΦΑ ΒΗΤΑ" and valid[10]["year"] == 2011
    assert valid[11]["member_gender"] == "female" and valid[11]["sitting_date"] == dt.date(2012, 2, 29)
    assert bad == {1: "redelivered", 2: "missing_member", 3: "missing_member", 4: "missing_speech",
                   5: "bad_date", 6: "bad_date", 7: "bad_date", 8: "bad_date", 9: "redelivered"}


def test_every_row_once_and_rerun_stable(spark, root):
    c = Corpus(spark, os.path.join(root, "odd"))
    ids = [r["speech_id"] for r in c.raw.select("speech_id").collect()]
    kept = [r["speech_id"] for r in c.speeches.select("speech_id").collect()]
    rejected = [r["speech_id"] for r in validation.speech_quarantine(c).select("speech_id").collect()]
    assert sorted(kept + rejected) == sorted(ids)
    path = os.path.join(tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir")), "speeches")
    write_year_partitioned(c.speeches, path)
    first = sorted(tuple(r) for r in read_speech_table(spark, path).collect())
    write_year_partitioned(c.speeches, path)
    second = sorted(tuple(r) for r in read_speech_table(spark, path).collect())
    assert first == second and len(first) == len(kept)


def test_result_does_not_depend_on_partitioning(spark, root):
    from corpuslens.plans.keywords import member_keywords
    c = Corpus(spark, os.path.join(root, "sf0.01"))
    shuffled = Corpus(spark, None, raw=c.raw.repartition(7, "member_name"), stopword_lines=c.stopword_lines)
    a = sorted(tuple(r) for r in member_keywords(c).collect())
    b = sorted(tuple(r) for r in member_keywords(shuffled).collect())
    assert a == b

"""Tables written by jobs are read back, also after a second run and by other jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from corpuslens import jobs
from corpuslens.plans import validation
from corpuslens.plans.corpus import stored_corpus
from corpuslens.plans.keywords import member_keywords
from corpuslens.plans.store import keyword_lookup, read_keywords, upsert_late_rows, write_keywords
from corpuslens.session import scratch_path
from corpuslens.sources.speeches import read_speech_table
from corpuslens.sources.tables import RAW_SPEECH_COLUMNS
from tests.fixtures import T0, corpus_of, speech_row


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_other_jobs_read_the_loaded_table(spark, root):
    data = os.path.join(root, "odd")
    table, quarantine = scratch_path(spark, "speeches"), scratch_path(spark, "rejected")
    for _ in range(2):
        loaded = jobs.speeches_load(spark, data, path=table, quarantine=quarantine)
    assert loaded.count() + spark.read.parquet(quarantine).count() == spark.read.parquet(f"{data}/speeches.parquet").count()
    stored = stored_corpus(spark, data, table)
    assert "parliamentary_sitting" not in member_keywords(stored)._jdf.queryExecution().toString()
    path = scratch_path(spark, "keywords")
    for _ in range(2):
        written = jobs.member_keywords(spark, stored, path=path)
    assert rows(written) == rows(jobs.member_keywords(spark, data))
    assert any(name.startswith("year=") for name in os.listdir(path))


def test_no_speeches_give_empty_tables(spark):
    none = corpus_of(spark, [])
    assert jobs.speeches_load(spark, none).count() == 0
    assert jobs.party_keywords(spark, none).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_csv_fields_come_through_unchanged(spark, tmp_path, zone):
    # Made-up texts with everything that CSV readers trip over.
    texts = ['one, "two"', "back\\slash \\\" quote", "  blanks  ", "a\nb\r\nc\rd", '"', "last\\"]
    names = ["ingested_at", "speech_id", *RAW_SPEECH_COLUMNS]
    lines = [",".join(names)]
    for i, text in enumerate(texts):
        values = ["2011-01-01T12:00:00.123456Z", str(i)] + ["x"] * len(RAW_SPEECH_COLUMNS)
        values[names.index("sitting_date")] = "01/02/2011"
        values[names.index("speech")] = '"' + text.replace('"', '""') + '"'
        values[names.index("roles")], values[names.index("member_region")] = "", '""'
        lines.append(",".join(values))
    (tmp_path / "part.csv").write_bytes(("\n".join(lines) + "\n").encode())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        loaded = validation.load_speech_csv(spark, str(tmp_path)).selectExpr(
            "speech_id", "speech", "roles", "member_region", "unix_micros(ingested_at) t").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r["speech_id"]: r["speech"] for r in loaded} == dict(enumerate(texts))
    assert {(r["roles"], r["member_region"], r["t"]) for r in loaded} == {(None, "", 1293883200123456)}


def test_an_empty_table_has_the_columns_of_a_full_one(spark):
    full = corpus_of(spark, [speech_row(1, "ΑΛΦΑ", "01/02/2011", "κειμενο")])
    path = scratch_path(spark, "speeches")
    jobs.speeches_load(spark, full, path=path)
    assert read_speech_table(spark, path).columns == full.speeches.columns


def test_csv_columns_are_found_in_each_file(spark, tmp_path):
    names = ["speech_id", *RAW_SPEECH_COLUMNS, "ingested_at"]
    for n, order in enumerate((names, names[::-1], names[::-1], ["more", *names[3:], *names[:3]])):
        values = {"speech_id": str(n), "ingested_at": "2011-01-01T12:00:00Z", "sitting_date": "01/02/2011", "more": "?"}
        line = ",".join(values.get(name, f'"{name}\n{n}"') for name in order)
        (tmp_path / f"part {n}.csv").write_text(",".join(order) + "\n" + line + "\n")
    loaded = {r["speech_id"]: r for r in validation.load_speech_csv(spark, str(tmp_path)).collect()}
    assert sorted(loaded) == [0, 1, 2, 3]
    for n, r in loaded.items():
        assert (r["political_party"], r["member_region"], r["speech"]) == tuple(f"{x}\n{n}" for x in ("political_party", "member_region", "speech"))


def test_late_rows_can_leave_a_year_without_keywords(spark):
    many = [speech_row(i, f"M{i}", "01/02/2012", "common", ingested=T0 + dt.timedelta(days=i)) for i in range(12)]
    early = corpus_of(spark, [speech_row(50, "A", "01/02/2011", "only"), *many[:10]])
    everything = corpus_of(spark, [speech_row(50, "A", "01/02/2011", "only"), *many])
    path = scratch_path(spark, "keywords")
    write_keywords(member_keywords(early), path)
    assert {r["year"] for r in read_keywords(spark, path).collect()} == {2011, 2012}
    store = upsert_late_rows(everything, path, T0 + dt.timedelta(days=9, hours=12))
    # Twelve members now use the only word of 2012, too many for a keyword.
    assert rows(store) == rows(member_keywords(everything)) and {r["year"] for r in store.collect()} == {2011}
    assert keyword_lookup(spark, path, 2012).count() == 0

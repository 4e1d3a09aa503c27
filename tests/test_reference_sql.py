"""Every job with a reference SQL statement returns the same rows as DuckDB
running that statement over the same tables, on the regular tables and on
the odd copy (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import pytest

from corpuslens import jobs
from corpuslens.plans.reference import reference_names, reference_sql
from tests.compare import assert_same_rows, duck

# Jobs whose results are written to a table before they are returned.
WRITING = {"speeches_load", "speech_quarantine"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, root, name, folder):
    data_dir = os.path.join(root, folder)
    job = getattr(jobs, name)
    result = job(spark, data_dir)
    assert_same_rows(result.collect(), duck(data_dir, reference_sql(name)))

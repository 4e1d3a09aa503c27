"""Shared fixtures: one local Spark session per test run and the test data
folder, taken from TEST_DATA_DIR (the folder holding sf0.001, sf0.01, sf0.1
and odd)."""

from __future__ import annotations

import os
import tempfile

import pytest

from corpuslens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01, sf0.1 and odd")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="corpuslens-tests-")
    session = build_session(
        "local[4]", app_name="corpuslens-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()

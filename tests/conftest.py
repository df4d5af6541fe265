"""Shared fixtures: one local Spark session per test run and the folder of
stored test tables (``TEST_DATA_DIR`` holds sf0.001, sf0.01 and sf0.1)."""

from __future__ import annotations

import os
import tempfile

import pytest

from hirelake.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        "local[4]",
        app_name="hirelake-tests",
        **{
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.checkpoint.dir": f"{scratch}/shared",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")

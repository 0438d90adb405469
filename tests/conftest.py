"""Shared fixtures: one local Spark session, the test data root and DuckDB views."""

from __future__ import annotations

import collections
import datetime
import math
import os
import tempfile

import duckdb
import pytest

from tidewater.session import build_session

TABLES = ("station_lines", "observation_lines", "weather_readings", "exchanges",
          "securities", "external_ids", "price_quotes")


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tidewater-tests-")
    session = build_session("local[*]", "tidewater-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir() -> str:
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="tidewater-test-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``folder`` registered as a view of its name."""
    con = duckdb.connect()
    for table in TABLES:
        source = f"{folder}/{table}.parquet"
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, datetime.datetime):
        return value.date()
    return value


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str):
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()

"""Shared fixtures: one local Spark session and the delivered test tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from clickmart.config import configure

RAW_AND_FEED_TABLES = (
    "raw_browser_events",
    "raw_location_events",
    "raw_geo_events",
    "raw_device_events",
    "feed_archives",
    "feed_lines",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("clickmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    configure(session)
    yield session


@pytest.fixture
def shared(spark):
    """Restore the hot-key setting after a test changes it."""
    key = "clickmart.skew.maxRowsPerTask"
    before = spark.conf.get(key, None)
    yield spark
    if before is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, before)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in RAW_AND_FEED_TABLES:
        con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')"
        )
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value.isoformat()
    return value


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(actual, expected, rel=1e-9):
    """Multiset equality, with floats compared to a relative tolerance."""
    if bag(actual) == bag(expected):
        return
    assert len(actual) == len(expected), (len(actual), len(expected))

    def key(row):
        return repr(tuple(_norm(round(v, 3) if isinstance(v, float) else v) for v in row))

    for x, y in zip(sorted(actual, key=key), sorted(expected, key=key)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)

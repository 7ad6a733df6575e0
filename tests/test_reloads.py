"""Strict line checks, archive reading, reloads and missing tables."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickmart.config import new_work_dir
from clickmart.jobs import dashboard, ingestion, purchase
from clickmart.operators.core import core_events_incremental
from clickmart.operators.dashboard import products_bought_together
from clickmart.operators.purchases import purchases
from clickmart.plans.warehouse import Warehouse
from clickmart.schemas import RAW_SCHEMAS, RAW_TABLES
from clickmart.sources.archives import archive_scan, differences
from tests.conftest import assert_same_rows, data_dir

BASE = "https://storage.example.net/clickstream/store-{}"


def path(feed, hour, store="001"):
    return f"{BASE.format(store)}/year=2026/month=03/day=31/hour={hour:02d}/{feed}_events.jsonl.zip"


# Lines made up for the test, some of them damaged on purpose.
LINES = {
    '{"click_id":"a"}': None,
    '\t{"click_id":"a"}\r': None,
    '{"click_id":"a"}{"click_id":"b"}': "malformed",
    '{"click_id":"a"} junk }': "malformed",
    "{'click_id':'a'}": "malformed",
    '{"click_id":"a"}]}': "malformed",
    '{"click_id":"a"}}': "malformed",
    '{"click_id":"a"}]': "malformed",
    '["a"]': "malformed",
    "null": "malformed",
    "7": "malformed",
    '{"click_id":': "malformed",
    "": "blank",
    " \t": "blank",
}


def test_archive_scan_keeps_every_line(spark):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        archive.writestr("a.jsonl", "one\r\n\ntwo\rx\n last")
        archive.writestr("b.jsonl", "")
    table = spark.createDataFrame([("p", data.getvalue()), ("q", b"<Error/>"), ("r", None)], "archive_path STRING, content BINARY")
    lines = [("p", "a.jsonl", 17, i, t) for i, t in enumerate(["one", "", "two\rx", " last"], start=1)]
    expected = [*lines, ("p", "b.jsonl", 0, None, None), ("q", None, None, None, None), ("r", None, None, None, None)]
    assert {tuple(r) for r in archive_scan(table).collect()} == set(expected)


def test_archive_scan_agrees_with_the_delivered_lines(spark):
    folder = data_dir("sf0.001")
    found = ingestion.archive_scan(spark, folder).filter("line IS NOT NULL")
    given = spark.read.parquet(f"{folder}/feed_lines.parquet")
    listed = found.join(given.select("archive_path").distinct(), "archive_path", "left_semi")
    columns = ["archive_path", "member", "line_no", "line"]
    assert_same_rows([tuple(r) for r in listed.select(*columns).collect()], [tuple(r) for r in given.select(*columns).collect()])


def test_a_missing_folder_is_an_error(spark):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        purchase.purchases(spark, "/no/such/folder").collect()


def visit(store, hour, click, pages):
    """Archive listing and lines of one session in one store's hour."""
    at = lambda i: f"2026-03-31 {hour:02d}:{i:02d}:00.000000"
    records = {
        "browser": [{"event_id": f"{click}-{i}", "event_timestamp": at(i), "click_id": click} for i in range(len(pages))],
        "location": [{"event_id": f"{click}-{i}", "page_url_path": p, "page_url": p} for i, p in enumerate(pages)],
        "geo": [{"click_id": click}],
        "device": [{"click_id": click}],
    }
    listing, lines = [], []
    for feed, rows in records.items():
        texts = [json.dumps(r) for r in rows]
        # The last line has no line end.
        listing.append((path(feed, hour, store), f"{feed}_events.jsonl", sum(map(len, texts)) + len(texts) - 1))
        lines += [(path(feed, hour, store), f"{feed}_events.jsonl", i, t) for i, t in enumerate(texts, start=1)]
    return listing, lines


BOUGHT = ["/product_1", "/cart", "/payment", "/confirmation"]
LISTING = "archive_path STRING, member STRING, size_bytes BIGINT"


@pytest.fixture
def warehouse(spark):
    work = new_work_dir(spark, "reload-test")
    for table in RAW_TABLES:
        spark.createDataFrame([], RAW_SCHEMAS[table]).write.parquet(f"{work}/history/{table}.parquet")
    return Warehouse(spark, f"{work}/warehouse", history_dir=f"{work}/history")


def frames(spark, *visits):
    listing = spark.createDataFrame([r for v in visits for r in v[0]], LISTING)
    lines = spark.createDataFrame([r for v in visits for r in v[1]], "archive_path STRING, member STRING, line_no INT, line STRING")
    return listing.withColumn("modified_at", F.lit("2026-03-31").cast("timestamp_ntz")), lines


def zipped(spark, listing, lines):
    """The archives that hold the given lines."""
    found = {}
    for archive_path, member, _ in listing:
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as archive:
            archive.writestr(member, "\n".join(line for p, _, _, line in lines if p == archive_path))
        found[archive_path] = data.getvalue()
    rows = [(p, dt.datetime(2026, 3, 31), content) for p, content in found.items()]
    return spark.createDataFrame(rows, "archive_path STRING, modified_at TIMESTAMP_NTZ, content BINARY")


def is_record(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


def test_products_bought_together(spark):
    rows = [("s", 1, "/A?x=1"), ("s", 1, "/a"), ("s", 1, "/b"), ("t", 1, "/a"), ("t", 2, "/b"), ("", 1, "/a"), ("", 1, "/b")]
    table = spark.createDataFrame(rows, "click_id STRING, confirmation_time INT, page_url STRING")
    # Three orders, of which one has both products and two have each.
    assert [tuple(r) for r in products_bought_together(table).collect()] == [("/a", "/b", 1, 2, 2, 0.75)]


CONVERSION_SQL = """
WITH v AS (
    SELECT date_trunc('hour', event_timestamp) hr, click_id, lower(coalesce(page_url_path, '')) page
    FROM raw_browser_events LEFT JOIN raw_location_events USING (event_id))
SELECT hr, count(DISTINCT click_id) FILTER (click_id <> '' AND page LIKE '/product_%') a,
    count(DISTINCT click_id) FILTER (click_id <> '' AND page = '/confirmation') b, b / nullif(a, 0)
FROM v GROUP BY hr ORDER BY hr
"""


def test_hourly_conversion_rate(spark):
    folder = data_dir("sf0.001")
    con = duckdb.connect()
    for table in ("raw_browser_events", "raw_location_events"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    found = [tuple(r) for r in dashboard.hourly_conversion_rate(spark, folder).collect()]
    assert_same_rows(found, con.execute(CONVERSION_SQL).fetchall())


def test_archives_that_differ_from_their_listing_are_reported(spark):
    at = path("geo", 1)
    scan = spark.createDataFrame(
        [(at, "a", 4, 1, "x"), (at, "a", 4, 2, "y"), (at, "empty", 0, None, None), (path("geo", 2), "a", 1, 1, "z")],
        "archive_path STRING, member STRING, size_bytes BIGINT, line_no INT, line STRING",
    )
    listing = spark.createDataFrame(
        [(at, "a", 4), (at, "empty", 1)], "archive_path STRING, member STRING, size_bytes BIGINT"
    )
    lines = spark.createDataFrame(
        [(at, "a", 1, "x"), (at, "a", 2, "other"), (at, "a", 3, "more")],
        "archive_path STRING, member STRING, line_no INT, line STRING",
    )
    found = {(r.member, r.line_no, r.only_in) for r in differences(scan, listing, lines).collect()}
    assert found == {
        ("empty", None, "archive"), ("empty", None, "listing"),
        ("a", 2, "archive"), ("a", 2, "listing"), ("a", 3, "listing"),
    }

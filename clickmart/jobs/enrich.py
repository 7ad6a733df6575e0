"""Jobs that build and inspect the core event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import max_rows_per_task
from clickmart.jobs.common import core_of, raw_feeds
from clickmart.operators import core as ops
from clickmart.plans.storage import VersionedTable
from clickmart.sources.tables import scan_raw_hours as _scan_raw_hours


def _stored_core(spark: SparkSession, data_dir: str, purpose: str) -> VersionedTable:
    from clickmart.jobs.ingestion import new_warehouse

    return new_warehouse(spark, data_dir, purpose).core


def core_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every browser view with its page, session geo and session device,
    written as a core table partitioned by load hour and read back."""
    table = _stored_core(spark, data_dir, "core_events")
    table.replace_all(core_of(spark, raw_feeds(spark, data_dir)))
    return table.read()


def core_events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core rows as built at load time, each seeing side rows loaded by its
    hour, appended once to a core table partitioned by load hour.

    All load hours are enriched in one pass: a row's enrichment depends only
    on side rows loaded by its own hour, so processing the hours one after
    another in load order appends exactly these rows, and none is revised.
    """
    table = _stored_core(spark, data_dir, "core_events_incremental")
    table.append(core_of(spark, raw_feeds(spark, data_dir), incremental=True))
    return table.read()


def dedupe_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedupe_geo(raw_feeds(spark, data_dir).geo)


def dedupe_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedupe_device(raw_feeds(spark, data_dir).device)


def join_location(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = raw_feeds(spark, data_dir)
    return ops.join_location_view(feeds.browser, feeds.location)


def join_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = raw_feeds(spark, data_dir)
    return ops.join_geo(feeds.browser, feeds.geo, max_rows_per_task(spark))


def join_device(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = raw_feeds(spark, data_dir)
    return ops.join_device(feeds.browser, feeds.device, max_rows_per_task(spark))


SCAN_START = "2026-03-10 00:00:00"
SCAN_END = "2026-03-11 00:00:00"


def scan_raw_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day of the browser table by load hour (10 March 2026)."""
    raw_feeds(spark, data_dir)
    return _scan_raw_hours(spark, data_dir, "raw_browser_events", SCAN_START, SCAN_END)

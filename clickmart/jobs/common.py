"""Shared loading for the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import configure, max_rows_per_task
from clickmart.operators import core as ops
from clickmart.operators.core import core_events, core_events_incremental, estimated_session_rows
from clickmart.operators.purchases import PurchaseSteps, detect_purchases
from clickmart.schemas import BROWSER, DEVICE, GEO, LOCATION
from clickmart.sources.tables import read_raw


@dataclass
class RawFeeds:
    browser: DataFrame
    location: DataFrame
    geo: DataFrame
    device: DataFrame

    def by_table(self) -> dict[str, DataFrame]:
        return {BROWSER: self.browser, LOCATION: self.location, GEO: self.geo, DEVICE: self.device}


def raw_feeds(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> RawFeeds:
    """The four raw tables, optionally limited to load hours in ``[start, end)``."""
    configure(spark)
    return RawFeeds(
        browser=read_raw(spark, data_dir, BROWSER, start, end),
        location=read_raw(spark, data_dir, LOCATION, start, end),
        geo=read_raw(spark, data_dir, GEO, start, end),
        device=read_raw(spark, data_dir, DEVICE, start, end),
    )


def converting_core(
    spark: SparkSession, feeds: RawFeeds, sessions: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Core rows to look for purchases in, and the sizes of large sessions
    (see :func:`clickmart.operators.core.converting_core`)."""
    max_rows = max_rows_per_task(spark)
    return ops.converting_core(feeds.browser, feeds.location, feeds.geo, feeds.device, max_rows, sessions=sessions)


def core_of(spark: SparkSession, feeds: RawFeeds, incremental: bool = False) -> DataFrame:
    build = core_events_incremental if incremental else core_events
    return build(feeds.browser, feeds.location, feeds.geo, feeds.device, max_rows_per_task(spark))


def core_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return core_of(spark, raw_feeds(spark, data_dir))


def session_sizes(feeds: RawFeeds) -> DataFrame:
    """Estimated core rows per session, from per-session aggregates of the
    feeds, so that deciding which sessions to slice needs no core joins."""
    return estimated_session_rows(feeds.browser, feeds.geo, feeds.device)


def steps_from_dir(spark: SparkSession, data_dir: str) -> PurchaseSteps:
    feeds = raw_feeds(spark, data_dir)
    core, sizes = converting_core(spark, feeds)
    return detect_purchases(core, max_rows_per_task(spark), sizes)


def purchases_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps_from_dir(spark, data_dir).purchases

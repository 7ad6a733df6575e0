"""Traffic marts, load monitoring, data-quality reports and path analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import max_rows_per_task
from clickmart.jobs.common import core_from_dir, purchases_from_dir, raw_feeds, session_sizes
from clickmart.operators import approx, marts, paths, quality
from clickmart.operators.core import core_events_in_slices


def hourly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.hourly_events(core_from_dir(spark, data_dir))


def events_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.events_timeline(core_from_dir(spark, data_dir))


def raw_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.raw_monitoring(raw_feeds(spark, data_dir).by_table())


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.session_summary(raw_feeds(spark, data_dir).browser)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_events(raw_feeds(spark, data_dir).browser)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(raw_feeds(spark, data_dir).browser)


def conflicting_session_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = raw_feeds(spark, data_dir)
    return quality.conflicting_session_attributes(feeds.geo, feeds.device)


def orphan_side_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = raw_feeds(spark, data_dir)
    return quality.orphan_side_rows(feeds.browser, feeds.location, feeds.geo, feeds.device)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = raw_feeds(spark, data_dir)
    return paths.page_transitions(core_events_in_slices(
        feeds.browser, feeds.location, feeds.geo, feeds.device, max_rows_per_task(spark), session_sizes(feeds)
    ))


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = raw_feeds(spark, data_dir)
    return paths.funnel_conversion(spark, paths.page_views(feeds.browser, feeds.location))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = raw_feeds(spark, data_dir)
    return paths.abandoned_carts(paths.page_views(feeds.browser, feeds.location))


def approx_buyers_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_buyers_by_source(purchases_from_dir(spark, data_dir))


def approx_sessions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_sessions_by_hour(raw_feeds(spark, data_dir).browser)


def approx_time_to_purchase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_time_to_purchase_quantiles(purchases_from_dir(spark, data_dir))


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_pages(raw_feeds(spark, data_dir).location)


def approx_load_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_load_delay_quantiles(raw_feeds(spark, data_dir).browser)

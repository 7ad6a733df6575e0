"""Dashboard datasets computed from the delivered raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.config import max_rows_per_task, new_work_dir
from clickmart.jobs.common import purchases_from_dir, raw_feeds
from clickmart.operators import dashboard as ops
from clickmart.operators import cube, paths, users
from clickmart.plans.maintain import publish
from clickmart.plans.storage import VersionedTable

# The dashboard's sample filter: two weeks of confirmations on Chrome and
# Safari mobile devices from two sources.
FILTER_START = "2026-03-08 00:00:00"
FILTER_END = "2026-03-22 00:00:00"
FILTER_BROWSERS = ("Chrome", "Safari")
FILTER_DEVICES = ("Mobile",)
FILTER_SOURCES = ("searchly", "friendbook")


def _p(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases_from_dir(spark, data_dir)


def filter_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filter_purchases(
        _p(spark, data_dir), FILTER_START, FILTER_END, FILTER_BROWSERS, FILTER_DEVICES, FILTER_SOURCES
    )


def dashboard_filtered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-source items, orders and buyers under the sample filter."""
    return ops.source_report(filter_purchases(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.kpi_summary(_p(spark, data_dir))


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_by_hour(_p(spark, data_dir))


def items_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.items_by_hour(_p(spark, data_dir))


def top_purchase_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_purchase_pages(_p(spark, data_dir))


def purchases_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.items_and_orders_by(_p(spark, data_dir), "utm_source")


def purchases_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.items_and_orders_by(_p(spark, data_dir), "utm_campaign")


def purchases_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.items_and_orders_by(_p(spark, data_dir), "utm_content")


def purchases_by_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.items_and_orders_by(_p(spark, data_dir), "utm_medium")


def purchases_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.items_and_orders_by(_p(spark, data_dir), "browser_name")


def purchases_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.purchases_by_device(_p(spark, data_dir))


def buyers_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.buyers_by(_p(spark, data_dir), "utm_source")


def buyers_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.buyers_by_browser(_p(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals by period and slice, all read from the stored cube."""
    root = new_work_dir(spark, "dashboard_cube")
    table = VersionedTable(spark, root, cube.CELL_SCHEMA, replace_by=("day",))
    return cube.period_totals(publish(table, cube.cells(_p(spark, data_dir))))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.time_to_purchase(_p(spark, data_dir))


def buyer_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.buyer_purchase_history(_p(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products bought in the same order, and their lift."""
    return ops.products_bought_together(_p(spark, data_dir))


def hourly_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed sessions over sessions with a product view, by event hour."""
    feeds = raw_feeds(spark, data_dir)
    return paths.hourly_conversion_rate(feeds.browser, feeds.location)


def session_funnel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-type paths that lead to a confirmation, by acquisition source."""
    feeds = raw_feeds(spark, data_dir)
    return paths.session_funnel_paths(feeds.browser, feeds.location, max_rows_per_task(spark))


def order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders credited to the sources that brought their users to the shop."""
    feeds = raw_feeds(spark, data_dir)
    return users.order_attribution(_p(spark, data_dir), feeds.browser, feeds.location, feeds.device)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who come back in the weeks after their first visit."""
    feeds = raw_feeds(spark, data_dir)
    return users.weekly_retention(feeds.browser, feeds.device)

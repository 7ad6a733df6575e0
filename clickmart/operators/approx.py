"""Approximate summaries that stay cheap at any scale.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): each task
builds a fixed-size sketch per group, so the shuffle carries sketches instead
of distinct values.  For small groups the sketch keeps exact coupons, so tiny
counts come out exact.  Quantiles use ``percentile_approx``, whose rank error
is at most ``1 / accuracy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.times import hour_of, hours_between, seconds_between
from clickmart.schemas import LOAD_HOUR

# log2 of the HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1 / 10,000 of the group's rows.
QUANTILE_ACCURACY = 10_000
# Paths that a summary of frequent paths keeps: an error of at most 0.035 % of all rows.
TRACKED_PATHS = 10_000


def approx_distinct(col: Column) -> Column:
    """Estimated distinct non-NULL values.  The sketch skips empty strings, so
    every value is prefixed first and '' counts like any other value."""
    return F.hll_sketch_estimate(
        F.hll_sketch_agg(F.concat(F.lit("v:"), col), HLL_LG_K)
    ).cast("double")


def approx_buyers_by_source(p: DataFrame) -> DataFrame:
    """Estimated distinct buyers per source, for sources with a buyer."""
    return (
        p.filter(F.col("user_custom_id") != "")
        .groupBy("utm_source")
        .agg(approx_distinct(F.col("user_custom_id")).alias("buyers_estimate"))
    )


def approx_sessions_by_hour(browser: DataFrame) -> DataFrame:
    """Estimated distinct sessions (including the empty id) per event hour."""
    return browser.groupBy(hour_of("event_timestamp").alias("hr")).agg(
        approx_distinct(F.coalesce(F.col("click_id"), F.lit(""))).alias("sessions_estimate")
    )


def approx_time_to_purchase_quantiles(p: DataFrame) -> DataFrame:
    """Median and 90th percentile of view-to-confirmation seconds per source."""
    seconds = seconds_between("event_timestamp", "confirmation_time")
    q = F.percentile_approx(seconds, [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        p.groupBy("utm_source")
        .agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
        .select(
            "utm_source",
            "items",
            F.col("_q")[0].alias("p50_seconds"),
            F.col("_q")[1].alias("p90_seconds"),
        )
    )


def approx_load_delay_quantiles(browser: DataFrame) -> DataFrame:
    """Median and 99th percentile of load delay in hours, per load day."""
    delay = hours_between("event_timestamp", LOAD_HOUR)
    q = F.percentile_approx(delay, [0.5, 0.99], QUANTILE_ACCURACY)
    return (
        browser.groupBy(F.to_date(LOAD_HOUR).alias("load_day"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "load_day",
            "rows",
            F.col("_q")[0].alias("p50_hours"),
            F.col("_q")[1].alias("p99_hours"),
        )
    )


def approx_top_pages(location: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed page paths with estimated view counts.

    Each task keeps a summary of frequent paths and only these are shuffled and
    merged, so the work after the scan does not grow with the number of distinct
    paths.  An estimate is off by at most ``3.5 / TRACKED_PATHS`` of all rows, so a
    path above 1 % is among the first ``k`` unless ``k`` others are about as frequent.
    """
    top = F.expr(f"approx_top_k(page_url_path, {k}, {TRACKED_PATHS})")
    return (
        location.filter(F.col("page_url_path").isNotNull())
        .agg(top.alias("_top"))
        .select(F.inline("_top"))
        .select(F.col("item").alias("page_url_path"), F.col("count").cast("double").alias("views_estimate"))
    )

"""Data-quality reports on the raw feeds: repeats, lateness, conflicts and
rows that never reach the core table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.times import hours_between, seconds_between
from clickmart.operators.core import dedupe_device, dedupe_geo
from clickmart.schemas import BROWSER_FIELDS, LOAD_HOUR


def session_summary(browser: DataFrame) -> DataFrame:
    """One row per session id (including ''): distinct views, rows, first and
    last view, distinct load hours and duration in seconds."""
    return (
        browser.groupBy("click_id")
        .agg(
            F.count_distinct("event_id").alias("views"),
            F.count(F.lit(1)).alias("rows"),
            F.min("event_timestamp").alias("first_view"),
            F.max("event_timestamp").alias("last_view"),
            F.count_distinct(LOAD_HOUR).alias("load_hours"),
        )
        .withColumn("duration_seconds", seconds_between("first_view", "last_view"))
    )


def duplicate_events(browser: DataFrame) -> DataFrame:
    """Event ids delivered more than once: copies, load hours, and whether all
    copies are identical (NULLs equal).

    Identical rows are collapsed first with a map-side-combined aggregate, so a
    heavily repeated event does not reach one task row by row.
    """
    cols = [f.name for f in BROWSER_FIELDS] + [LOAD_HOUR]
    variants = browser.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        variants.groupBy("event_id")
        .agg(
            F.sum("_copies").alias("copies"),
            F.count_distinct(LOAD_HOUR).alias("load_hours"),
            (F.count(F.lit(1)) == 1).alias("exact"),
        )
        .filter(F.col("copies") > 1)
        .select("event_id", F.col("copies").cast("long"), "load_hours", "exact")
    )


def late_arrivals(browser: DataFrame) -> DataFrame:
    """Per load hour: rows, rows older than one hour before the load hour, and
    the largest delay in hours."""
    late = F.col("event_timestamp") < F.col(LOAD_HOUR) - F.expr("INTERVAL 1 HOUR")
    return browser.groupBy(LOAD_HOUR).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.max(hours_between("event_timestamp", LOAD_HOUR)).alias("max_delay_hours"),
    )


def conflicting_session_attributes(geo: DataFrame, device: DataFrame) -> DataFrame:
    """Sessions whose geo or device feed sent more than one distinct row, and
    the fan-out each of their views gets in core."""
    g = dedupe_geo(geo).groupBy("click_id").agg(F.count(F.lit(1)).alias("geo_variants"))
    d = dedupe_device(device).groupBy("click_id").agg(F.count(F.lit(1)).alias("device_variants"))
    both = g.join(d, "click_id", "full").fillna(0, ["geo_variants", "device_variants"])
    fan_out = F.greatest(F.col("geo_variants"), F.lit(1)) * F.greatest(
        F.col("device_variants"), F.lit(1)
    )
    return (
        both.filter((F.col("geo_variants") > 1) | (F.col("device_variants") > 1))
        .withColumn("fan_out", fan_out.cast("long"))
        .select("click_id", "geo_variants", "device_variants", "fan_out")
    )


def orphan_rows(side: DataFrame, keys: DataFrame, key: str, name: str) -> DataFrame:
    """Rows of ``side`` whose key is not among ``keys``, and all its rows.

    Side rows are counted per key before the join, so the join sees one row
    per key however many rows a single key holds.
    """
    per_key = side.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    known = keys.select(key).distinct().withColumn("_known", F.lit(True))
    return per_key.join(known, key, "left").agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), F.lit(0))
        .cast("long")
        .alias("orphan_rows"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_rows"),
    )


def orphan_side_rows(
    browser: DataFrame, location: DataFrame, geo: DataFrame, device: DataFrame
) -> DataFrame:
    """Side rows that never reach core because no browser row has their key."""
    parts = [
        orphan_rows(location, browser, "event_id", "raw_location_events"),
        orphan_rows(geo, browser, "click_id", "raw_geo_events"),
        orphan_rows(device, browser, "click_id", "raw_device_events"),
    ]
    return reduce(DataFrame.unionByName, parts)

"""Running counts over raw feeds read as streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.times import hour_of
from clickmart.schemas import LOAD_HOUR


def hourly_event_counts(browser: DataFrame) -> DataFrame:
    """Rows per event hour; late rows always count."""
    return browser.groupBy(hour_of("event_timestamp").alias("hr")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def load_hours(streams: dict[str, DataFrame]) -> DataFrame:
    """Load hour and raw table of every row of several feed streams."""
    tagged = [
        df.select(LOAD_HOUR, F.lit(name).alias("table_name")) for name, df in sorted(streams.items())
    ]
    return reduce(DataFrame.unionByName, tagged)


def load_hour_counts(rows: DataFrame) -> DataFrame:
    """Rows per load hour and raw table."""
    return rows.groupBy(LOAD_HOUR, "table_name").agg(F.count(F.lit(1)).alias("cnt"))


def sliding_hour_counts(browser: DataFrame, size: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Rows per window of ``size`` starting every ``slide``; each row lands in
    ``size / slide`` windows."""
    return (
        browser.groupBy(F.window("event_timestamp", size, slide).alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "cnt",
        )
    )

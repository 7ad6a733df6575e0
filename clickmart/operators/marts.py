"""Traffic and load-monitoring marts, and the generic upsert."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.times import hour_of
from clickmart.schemas import LOAD_HOUR


def hourly_events(core: DataFrame) -> DataFrame:
    """Core rows per event hour (fan-out copies count); empty hours are absent."""
    return core.groupBy(hour_of("event_timestamp").alias("hr")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def events_timeline(core: DataFrame) -> DataFrame:
    """The dashboard's event chart: hourly events in hour order, never filtered."""
    return hourly_events(core).orderBy("hr")


def raw_monitoring(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per load hour for each raw table, sorted by hour and table.

    Each table is counted on its own (partial counts before the union), so
    only one row per hour and table is shuffled.
    """
    counts = [
        df.groupBy(LOAD_HOUR).agg(F.count(F.lit(1)).alias("cnt")).select(
            LOAD_HOUR, F.lit(name).alias("table_name"), "cnt"
        )
        for name, df in sorted(tables.items())
    ]
    return reduce(DataFrame.unionByName, counts).orderBy(LOAD_HOUR, "table_name")


def upsert(target: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Replace target rows whose key appears in ``new`` and add all new rows.

    Target rows with other keys stay; repeated keys within ``new`` all stay.
    """
    new_keys = new.select(*keys).distinct()
    return target.join(new_keys, keys, "left_anti").unionByName(new.select(*target.columns))


def replace_groups(target: DataFrame, new: DataFrame, touched: DataFrame, key: str) -> DataFrame:
    """Drop every target row of a touched group and add the new rows."""
    return target.join(touched.select(key).distinct(), key, "left_anti").unionByName(
        new.select(*target.columns)
    )

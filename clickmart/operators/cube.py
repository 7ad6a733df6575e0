"""A summary of purchases from which the dashboard answers any filter.

A *cell* holds the purchases confirmed on one day in one browser, on one device
type and from one source: their exact number, and sketches of their orders and
buyers.  Sketches of several cells unite to the sketch of all their purchases, so
an order or buyer that occurs in many cells counts once.  The number of cells
depends on the days and on what the filters offer, not on the purchases.

Estimates have a relative standard error of 0.8 %, however many cells unite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from clickmart.operators.approx import HLL_LG_K

FILTERS = ["browser_name", "device_type", "utm_source"]
PERIODS = ("day", "week", "month")
CELL_SCHEMA = StructType(
    [StructField("day", DateType())]
    + [StructField(c, StringType()) for c in FILTERS]
    + [StructField("items", LongType()), StructField("orders", BinaryType()), StructField("buyers", BinaryType())]
)


def cells(p: DataFrame) -> DataFrame:
    """The cells of purchase rows ``p``."""
    order = F.concat_ws("|", "click_id", F.unix_micros(F.col("confirmation_time").cast("timestamp")))
    buyer = F.when(F.col("user_custom_id") != "", F.col("user_custom_id"))
    return p.groupBy(F.to_date("confirmation_time").alias("day"), *FILTERS).agg(
        F.count(F.lit(1)).alias("items"),
        F.hll_sketch_agg(order, HLL_LG_K).alias("orders"),
        F.hll_sketch_agg(buyer, HLL_LG_K).alias("buyers"),
    )


def _totals() -> list[Column]:
    estimate = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double"), F.lit(0.0))
    return [
        F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
        estimate("orders").alias("orders_estimate"),
        estimate("buyers").alias("buyers_estimate"),
    ]


def filtered_totals(
    cube: DataFrame,
    first_day: str | None = None,
    last_day: str | None = None,
    browsers: Sequence[str] | None = None,
    devices: Sequence[str] | None = None,
    sources: Sequence[str] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Items, orders and buyers of the purchases confirmed from ``first_day`` to
    ``last_day`` on the chosen browsers, devices and sources, in total or for each
    value of the columns ``by``.  An argument left as None does not filter."""
    if first_day is not None:
        cube = cube.filter(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        cube = cube.filter(F.col("day") <= F.lit(last_day).cast("date"))
    for column, values in zip(FILTERS, (browsers, devices, sources)):
        if values is not None:
            cube = cube.filter(F.col(column).isin(list(values)))
    return cube.groupBy(*by).agg(*_totals())


def period_totals(cube: DataFrame) -> DataFrame:
    """The same for every day, week, month and all time, and every combination of
    one browser, device type and source or all of them (NULL)."""
    periods = [F.struct(F.lit(p).alias("grain"), F.trunc("day", p).alias("period_start")) for p in PERIODS[1:]]
    periods.append(F.struct(F.lit("day").alias("grain"), F.col("day").alias("period_start")))
    periods.append(F.struct(F.lit("all").alias("grain"), F.lit(None).cast("date").alias("period_start")))
    rows = cube.withColumn("_period", F.explode(F.array(*periods))).select("*", "_period.*")
    # Every combination keeps the period, so it is part of each grouping set.
    kept = ["grain", "period_start"]
    sets = [[*kept, *(c for i, c in enumerate(FILTERS) if chosen >> i & 1)] for chosen in range(1 << len(FILTERS))]
    return rows.groupingSets([[F.col(c) for c in s] for s in sets], *kept, *FILTERS).agg(*_totals())

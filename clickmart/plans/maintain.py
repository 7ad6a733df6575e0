"""Incremental maintenance of core and the marts.

Sessions never close, so one late view can turn an old product view into a
purchase.  The purchase mart is therefore refreshed per *touched session*:
every session with a new browser row is recomputed over its whole history.
Two merge rules exist:

* ``upsert`` (the default) replaces mart rows that share a new row's
  ``(click_id, event_timestamp)`` and keeps the rest, so a purchase that a
  later event invalidates stays;
* ``retract`` replaces touched sessions whole, so loading hour by hour gives
  the same mart as one full rebuild.

Hourly event counts are refreshed by recounting only the event hours that new
core rows touch, or by adding and subtracting the rows that core gained and lost.  Every write goes to a new committed batch, so a mart is
never read and overwritten in one step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.narrowing import key_bits, narrowed
from clickmart.functions.times import hour_of
from clickmart.operators.core import core_events_incremental
from clickmart.operators.marts import hourly_events, replace_groups, upsert
from clickmart.operators.purchases import purchases
from clickmart.plans.storage import VersionedTable
from clickmart.schemas import LOAD_HOUR, PURCHASE_KEY


def touched_sessions(new_browser: DataFrame) -> DataFrame:
    return new_browser.select("click_id").distinct()


def refresh_purchases(
    core: DataFrame,
    old_mart: DataFrame,
    touched: DataFrame,
    max_rows: int,
    retract: bool = False,
    session_rows: DataFrame | None = None,
) -> DataFrame:
    """The purchase mart after recomputing ``touched`` sessions over all of
    their ``core`` rows.  ``session_rows`` may give the sizes of sessions where
    counting ``core`` would build it twice."""
    history = core.join(touched, "click_id", "left_semi")
    new = purchases(history, max_rows, session_rows)
    if retract:
        return replace_groups(old_mart, new, touched, "click_id")
    return upsert(old_mart, new, PURCHASE_KEY)


def refresh_hourly_events(core: DataFrame, old: DataFrame, new_core: DataFrame) -> DataFrame:
    """Hourly counts after recounting every event hour that ``new_core`` rows
    touch; an hour that no longer has events loses its row."""
    touched = new_core.select(hour_of("event_timestamp").alias("hr")).distinct()
    recount = hourly_events(
        core.withColumn("hr", hour_of("event_timestamp")).join(touched, "hr", "left_semi").drop("hr")
    )
    return replace_groups(old, recount, touched, "hr")


def shift_hourly_events(old: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """Hourly counts after core gained and lost rows, without reading its other
    rows; an hour that no longer has events loses its row."""
    gone = hourly_events(removed).select("hr", (-F.col("cnt")).alias("cnt"))
    changed = old.unionByName(hourly_events(added)).unionByName(gone)
    return changed.groupBy("hr").agg(F.sum("cnt").alias("cnt")).filter(F.col("cnt") != 0)


def new_core_rows(
    browser_new: DataFrame,
    location: DataFrame,
    geo: DataFrame,
    device: DataFrame,
    max_rows: int,
    build: Callable[..., DataFrame] = core_events_incremental,
) -> DataFrame:
    """Core rows of newly loaded browser rows, by default each seeing the side
    rows loaded by its own load hour.

    Side rows are first narrowed to the new events and sessions, so that few
    others are shuffled, however long the history is.
    """
    sessions = key_bits(browser_new, "click_id")
    return build(
        browser_new,
        narrowed(location, key_bits(browser_new, "event_id"), "event_id"),
        narrowed(geo, sessions, "click_id"),
        narrowed(device, sessions, "click_id"),
        max_rows,
    )


def publish(table: VersionedTable, rows: DataFrame) -> DataFrame:
    """Replace a mart with ``rows`` (which may read it) and return it read back."""
    table.replace_all(rows)
    return table.read()


def refresh_mart(rows: DataFrame, target: VersionedTable | str, mode: str = "table") -> DataFrame:
    """Publish a mart as a fully rebuilt table (``mode="table"``, ``target`` a
    table) or as a view recomputed on every read (``mode="view"``, ``target``
    a view name in the session)."""
    if mode == "view":
        rows.createOrReplaceTempView(target)
        return rows.sparkSession.table(target)
    if mode != "table":
        raise ValueError(f"unknown mode {mode!r}")
    return publish(target, rows)


def write_core_hours(core_table: VersionedTable, rows: DataFrame, hours: DataFrame) -> str:
    """Store core rows for load ``hours``, replacing whatever those hours held."""
    return core_table.replace_hours(rows, hours.select(LOAD_HOUR).distinct())


def rows_per_hour(table: VersionedTable) -> DataFrame:
    return table.read().groupBy(LOAD_HOUR).agg(F.count(F.lit(1)).alias("rows"))

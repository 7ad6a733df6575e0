"""Gap-based session windows.

A session's views are split wherever the gap to the previous view exceeds
the inactivity gap (30 minutes by default).  Each window reports its first
view, its end (last view plus the gap) and its distinct views.  Hot sessions
are cut into time slices like the purchase look-aheads: the previous view of a
slice's first row and the window numbering are carried across slices through
small per-slice summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.skew import HOT, SLICE
from clickmart.functions.times import epoch_micros
from clickmart.operators.sessions import in_sessions, split_sessions

GAP_MINUTES = 30


def session_windows(views: DataFrame, max_rows: int, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per inactivity window: click_id, window_start, window_end, views.

    ``views`` needs ``click_id``, ``event_id`` and ``event_timestamp``.
    """
    rows = views.select("click_id", "event_id", "event_timestamp").withColumn(
        "_us", epoch_micros("event_timestamp")
    )
    parts = split_sessions(rows, "click_id", "event_timestamp", max_rows)
    numbered = in_sessions(parts, lambda part, sliced: _number_windows(part, sliced, gap_minutes * 60 * 1_000_000))
    return numbered.groupBy("click_id", "_window").agg(
        F.min("event_timestamp").alias("window_start"),
        (F.max("event_timestamp") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("window_end"),
        F.count_distinct("event_id").alias("views"),
    ).drop("_window")


def _number_windows(rows: DataFrame, sliced: bool, gap_us: int) -> DataFrame:
    """Add ``_window``, the number of each view's window in its session."""
    parts = ["click_id", SLICE] if sliced else ["click_id"]
    w = Window.partitionBy(*parts).orderBy("_us", "event_id")
    rows = rows.withColumn("_prev", F.lag("_us").over(w))
    if sliced:
        per_slice = (
            rows.filter(F.col(HOT))
            .groupBy("click_id", SLICE)
            .agg(F.max("_us").alias("_slice_last"))
            .withColumn(
                "_before",
                F.lag("_slice_last").over(Window.partitionBy("click_id").orderBy(SLICE)),
            )
            .select("click_id", SLICE, "_before")
        )
        rows = rows.join(F.broadcast(per_slice), ["click_id", SLICE], "left").withColumn(
            "_prev", F.coalesce("_prev", "_before")
        )
    starts = (F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") > F.lit(gap_us))).cast("long")
    rows = rows.withColumn("_start", starts).withColumn(
        "_window", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    if sliced:
        offsets = (
            rows.filter(F.col(HOT))
            .groupBy("click_id", SLICE)
            .agg(F.sum("_start").alias("_n"))
            .withColumn(
                "_offset",
                F.coalesce(
                    F.sum("_n").over(
                        Window.partitionBy("click_id")
                        .orderBy(SLICE)
                        .rowsBetween(Window.unboundedPreceding, -1)
                    ),
                    F.lit(0),
                ),
            )
            .select("click_id", SLICE, "_offset")
        )
        rows = rows.join(F.broadcast(offsets), ["click_id", SLICE], "left").withColumn(
            "_window", F.col("_window") + F.coalesce("_offset", F.lit(0))
        )
    return rows.select("click_id", "event_id", "event_timestamp", "_window")

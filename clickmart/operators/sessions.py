"""Ordered look-ahead within sessions, safe for very large sessions.

A session never closes and may be huge (a crawler can hold a large share of
all views), so ``Window.partitionBy("click_id")`` alone would funnel such a
session through one task.  Rows carry a ``_slice`` number instead (see
:func:`clickmart.functions.skew.add_time_slice`): 0 for ordinary sessions and
a time-ordered slice for hot ones.  Windows run per ``(click_id, _slice)``,
and the few rows whose look-ahead crosses a slice boundary are completed from
a small table holding the first rows of every slice of the hot sessions.

That table has at most ``offset`` rows per slice, and hot sessions have at
most ``rows / max_rows`` slices in total, so it is broadcast with a proven
bound.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.config import ensure_checkpoint_dir, stored
from clickmart.functions.skew import HOT, SLICE, add_time_slice, hot_from_counts, hot_keys
from clickmart.functions.times import epoch_micros


def ordered_window(key: str, order: list[Column], sliced: bool) -> Window:
    parts = [key, SLICE] if sliced else [key]
    return Window.partitionBy(*parts).orderBy(*order)


def lead_in_session(
    df: DataFrame,
    key: str,
    order: list[Column],
    value: str,
    offset: int,
    default: str,
    out: str,
    sliced: bool = False,
    more: bool = True,
) -> DataFrame:
    """Add ``out`` = ``value`` of the row ``offset`` rows later in the
    session's order, or ``default`` when the session has no such row.

    With ``sliced``, ``df`` must carry ``_slice`` and ``_hot`` (true for rows
    of hot sessions), and the look-ahead is stitched across slices.  ``more``
    tells that further look-aheads follow on the result.
    """
    w = ordered_window(key, order, sliced)
    if not sliced:
        return df.withColumn(out, F.lead(F.col(value), offset, default).over(w))
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    df = (
        df.withColumn(out, F.lead(F.col(value), offset).over(w))
        .withColumn("_pos", F.row_number().over(w))
        .withColumn("_n", F.count(F.lit(1)).over(whole))
    )
    # First `offset` rows of every slice of a hot session, numbered in session
    # order across slices.
    heads = (
        df.filter(F.col(HOT) & (F.col("_pos") <= F.lit(offset)))
        .select(key, SLICE, "_pos", F.col(value).alias("_head_value"))
        .withColumn(
            "_gi", F.row_number().over(Window.partitionBy(key).orderBy(SLICE, "_pos"))
        )
    )
    first_of_next_slice = (
        heads.groupBy(key, SLICE)
        .agg(F.min("_gi").alias("_first_gi"))
        .withColumn(
            "_next_gi", F.lead("_first_gi").over(Window.partitionBy(key).orderBy(SLICE))
        )
        .select(key, SLICE, "_next_gi")
    )
    # Rows of a hot session whose look-ahead runs past the end of their slice.
    tails = (
        df.filter(F.col(HOT) & (F.col("_pos") > F.col("_n") - F.lit(offset)))
        .select(key, SLICE, "_pos", "_n")
        .join(first_of_next_slice, [key, SLICE])
        .withColumn("_gi", F.col("_next_gi") + F.col("_pos") + F.lit(offset) - F.col("_n") - 1)
    )
    patches = tails.join(heads.select(key, "_gi", "_head_value"), [key, "_gi"]).select(
        key, SLICE, "_pos", F.col("_head_value").alias("_patch")
    )
    df = df.join(F.broadcast(patches), [key, SLICE, "_pos"], "left")
    inside = F.col("_pos") + F.lit(offset) <= F.col("_n")
    filled = F.when(inside, F.col(out)).otherwise(F.coalesce(F.col("_patch"), F.lit(default)))
    df = df.withColumn(out, filled).drop("_pos", "_n", "_patch")
    # The next step's stitching reads the result more than once; writing it to
    # the shared folder keeps chained look-aheads from recomputing each other.
    return stored(df, "look-ahead") if more else df


def next_time_in_session(
    df: DataFrame, key: str, time_col: str, is_target: Column, out: str, sliced: bool = False
) -> DataFrame:
    """Add ``out`` = the earliest ``time_col`` of a target row of the same
    session that is strictly later than this row's time (NULL if none).

    A running minimum over the slice in descending time, with a range frame
    that ends one microsecond before the current row, replaces a join of every
    row with every target of its session.  Targets in later slices come from a
    per-slice minimum, which is small.
    """
    us = "_us"
    df = df.withColumn(us, epoch_micros(time_col)).withColumn("_is_target", is_target)
    later = (
        Window.partitionBy(*([key, SLICE] if sliced else [key]))
        .orderBy(F.col(us).desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumn(out, F.min(F.when(F.col("_is_target"), F.col(time_col))).over(later))
    if not sliced:
        return df.drop(us, "_is_target")
    per_slice = (
        df.filter(F.col(HOT))
        .groupBy(key, SLICE)
        .agg(F.min(F.when(F.col("_is_target"), F.col(time_col))).alias("_slice_min"))
        .withColumn(
            "_after",
            F.min("_slice_min").over(
                Window.partitionBy(key)
                .orderBy(F.col(SLICE).desc())
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(key, SLICE, "_after")
    )
    df = df.join(F.broadcast(per_slice), [key, SLICE], "left")
    return df.withColumn(out, F.least(F.col(out), F.col("_after"))).drop(us, "_is_target", "_after")


def session_spans(views: DataFrame) -> DataFrame:
    """Views of each session (``_rows``) and the time of its first and last one in
    microseconds (``_min_us``, ``_max_us``)."""
    us = epoch_micros("event_timestamp")
    return views.groupBy("click_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.min(us).alias("_min_us"), F.max(us).alias("_max_us")
    )


def split_sessions(
    rows: DataFrame,
    key: str,
    time_col: str,
    max_rows: int,
    session_rows: DataFrame | None = None,
) -> list[tuple[DataFrame, bool]]:
    """Rows for session look-aheads, each part with whether it is sliced.

    Ordinary sessions form one part and are read as they are.  Sessions too
    large for one task, if there are any, form a second part with ``_slice`` and
    ``_hot``; only these rows are written to the shared folder, since the
    stitching reads them more than once.  ``session_rows`` (key, _rows, _min_us,
    _max_us) may supply per-session sizes computed more cheaply than counting
    ``rows``.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    if session_rows is not None:
        hot = hot_from_counts(session_rows, max_rows)
    else:
        hot = hot_keys(rows.select(key, time_col), key, max_rows, time_col)
    # At most one row per max_rows rows; found once and read three times.
    hot = hot.checkpoint(eager=True)
    if hot.isEmpty():
        return [(rows, False)]
    keys = F.broadcast(hot.select(key))
    large = add_time_slice(rows.join(keys, key, "left_semi"), key, hot, time_col)
    return [(rows.join(keys, key, "left_anti"), False), (stored(large, "large-sessions"), True)]


def in_sessions(
    parts: list[tuple[DataFrame, bool]], compute: Callable[[DataFrame, bool], DataFrame]
) -> DataFrame:
    """``compute(rows, sliced)`` for each part of :func:`split_sessions`, together."""
    return reduce(DataFrame.unionByName, [compute(*part).drop(SLICE, HOT) for part in parts])


def min_after_in_session(
    df: DataFrame, key: str, order: list[Column], value: str, out: str, sliced: bool = False
) -> DataFrame:
    """Add ``out`` = the smallest non-NULL ``value`` among the rows that come
    strictly after this one in the session's order (NULL if none)."""
    reverse = [c.desc() for c in order]
    parts = [key, SLICE] if sliced else [key]
    after = Window.partitionBy(*parts).orderBy(*reverse).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn(out, F.min(value).over(after))
    if not sliced:
        return df
    per_slice = (
        df.filter(F.col(HOT))
        .groupBy(key, SLICE)
        .agg(F.min(value).alias("_slice_min"))
        .withColumn(
            "_later",
            F.min("_slice_min").over(
                Window.partitionBy(key).orderBy(F.col(SLICE).desc()).rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(key, SLICE, "_later")
    )
    df = df.join(F.broadcast(per_slice), [key, SLICE], "left")
    return df.withColumn(out, F.least(F.col(out), F.col("_later"))).drop("_later")

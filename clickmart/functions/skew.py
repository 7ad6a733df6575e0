"""Splitting hot keys.

One session (a crawler, or all views without a session id) can hold a large
share of all rows.  A plain shuffle on ``click_id`` would send every one of
its rows to a single task.  The helpers here find such keys with a
map-side-combined count, and then either salt a join on them or cut their
rows into time slices that later windows can process in parallel.

The table of hot keys holds only keys with more than ``max_rows`` rows, so it
has at most ``total_rows / max_rows`` entries; that bound is what makes it
safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.times import epoch_micros

SALT = "_salt"
SLICES = "_slices"
SLICE = "_slice"
HOT = "_hot"


def hot_keys(df: DataFrame, key: str, max_rows: int, time_col: str | None = None) -> DataFrame:
    """Keys of ``df`` with more than ``max_rows`` rows.

    Columns: ``key``, ``_rows``, ``_slices`` (how many parts the key is cut
    into) and, when ``time_col`` is given, ``_min_us`` and ``_width_us``: the
    key's earliest time and the width of one time slice in microseconds.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if time_col is not None:
        us = epoch_micros(time_col)
        aggs += [F.min(us).alias("_min_us"), F.max(us).alias("_max_us")]
    return hot_from_counts(df.groupBy(key).agg(*aggs), max_rows)


def hot_from_counts(counts: DataFrame, max_rows: int) -> DataFrame:
    """Hot keys from per-key ``_rows`` (and optionally ``_min_us``/``_max_us``)."""
    hot = counts.filter(F.col("_rows") > F.lit(max_rows)).withColumn(
        SLICES, F.ceil(F.col("_rows") / F.lit(max_rows)).cast("long")
    )
    if "_max_us" in counts.columns:
        span = F.col("_max_us") - F.col("_min_us") + F.lit(1)
        hot = hot.withColumn(
            "_width_us", F.greatest(F.lit(1).cast("long"), F.ceil(span / F.col(SLICES)).cast("long"))
        ).drop("_max_us")
    return hot


def add_salt(df: DataFrame, key: str, hot: DataFrame | None, salt_from: list[str]) -> DataFrame:
    """Give each row of a hot key a salt in ``[0, _slices)`` taken from a hash
    of ``salt_from``; rows of other keys get salt 0.  Without hot keys (None)
    the rows stay as they are."""
    if hot is None:
        return df
    marked = df.join(F.broadcast(hot.select(key, SLICES)), key, "left")
    salt = F.when(F.col(SLICES).isNull(), F.lit(0).cast("long")).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.col(SLICES))
    )
    return marked.withColumn(SALT, salt).drop(SLICES)


def replicate_salts(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Copy each row of a hot key once per salt; rows of other keys get salt 0."""
    marked = df.join(F.broadcast(hot.select(key, SLICES)), key, "left")
    salts = F.when(F.col(SLICES).isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col(SLICES) - F.lit(1))
    )
    return marked.withColumn(SALT, F.explode(salts)).drop(SLICES)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot: DataFrame,
    salt_from: list[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join on ``key`` with the rows of hot keys spread over several tasks.

    The left side's rows of a hot key are scattered over ``_slices`` salts and
    the right side's rows of that key are copied to every salt.  Valid for
    inner, left outer and left semi joins, where every left row still meets
    every right row of its key exactly once.  ``condition`` may add a filter
    on columns that are unambiguous after the join (the key itself is not).
    """
    return join_salted(add_salt(left, key, hot, salt_from), right, key, hot, how, condition).drop(SALT)


def join_salted(
    salted_left: DataFrame,
    right: DataFrame,
    key: str,
    hot: DataFrame | None,
    how: str = "left",
    condition: Column | None = None,
    salt: str = SALT,
) -> DataFrame:
    """:func:`salted_join` for rows that :func:`add_salt` or :func:`add_time_slice`
    has numbered in the column ``salt``.  They keep it, so a chain of such joins
    shuffles its left side once.  Without hot keys (None) the join is on ``key``
    alone, and later windows over ``key`` share that shuffle too."""
    salted_right = right if hot is None else replicate_salts(right, key, hot)
    salted_right = salted_right.withColumnRenamed(key, "_right_key").withColumnRenamed(SALT, "_right_salt")
    on = salted_left[key] == salted_right["_right_key"]
    if hot is not None:
        on = on & (salted_left[salt] == salted_right["_right_salt"])
    if condition is not None:
        on = on & condition
    return salted_left.join(salted_right, on, how).drop("_right_key", "_right_salt")


def add_time_slice(df: DataFrame, key: str, hot: DataFrame, time_col: str) -> DataFrame:
    """Number each row's time slice within its key: 0 for ordinary keys, and
    ``floor((t - min) / width)`` for hot keys, so that slices follow time order
    and equal times always share a slice.  ``_hot`` marks rows of hot keys."""
    marked = df.join(F.broadcast(hot.select(key, "_min_us", "_width_us")), key, "left")
    slice_no = F.when(F.col("_width_us").isNull(), F.lit(0).cast("long")).otherwise(
        F.floor((epoch_micros(time_col) - F.col("_min_us")) / F.col("_width_us")).cast("long")
    )
    return (
        marked.withColumn(SLICE, slice_no)
        .withColumn(HOT, F.col("_width_us").isNotNull())
        .drop("_min_us", "_width_us")
    )

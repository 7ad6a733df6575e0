"""Load hours whose files were appended more than once.

A loader that is run again appends the same file again, so every distinct row of
the hour has its number of copies multiplied.  The largest number that divides all
these counts therefore tells how often the hour was loaded, and repeats within one
file stay what they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.schemas import LOAD_HOUR

COPIES = "_copies"


def _common_divisor(copies: DataFrame) -> DataFrame:
    """``times_loaded`` and ``rows_before`` per load hour, from the ``_copies`` of
    its rows, where the hour was loaded more than once.

    Different numbers of copies add up to at most the hour's rows, so their set has
    at most about the square root of twice that many members.
    """
    hours = copies.groupBy(LOAD_HOUR).agg(F.collect_set(COPIES).alias("_counts"), F.sum(COPIES).alias("rows_before"))
    least = F.array_min("_counts")
    small = F.sequence(F.lit(1).cast("long"), F.floor(F.sqrt(least)).cast("long"))
    candidates = F.concat(small, F.transform(small, lambda d: F.floor(least / d)))
    common = F.filter(candidates, lambda d: F.forall("_counts", lambda c: c % d == 0))
    return hours.select(LOAD_HOUR, F.array_max(common).alias("times_loaded"), "rows_before").filter("times_loaded > 1")


def repeated_hours(rows: DataFrame) -> DataFrame:
    """Load hours of a raw table that were loaded more than once, with
    ``times_loaded``, ``rows_before`` and ``rows_after``.

    Hours are first screened by a hash of each row.  Where hashes collide, the sum
    of two counts still has their common divisors, so no repeated hour is missed and
    whole rows are compared only within the few hours that remain.
    """
    hashed = rows.groupBy(LOAD_HOUR, F.xxhash64(*rows.columns).alias("_row")).agg(F.count(F.lit(1)).alias(COPIES))
    suspects = rows.join(_common_divisor(hashed).select(LOAD_HOUR), LOAD_HOUR, "left_semi")
    copies = suspects.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(COPIES))
    after = F.expr("rows_before div times_loaded").alias("rows_after")
    return _common_divisor(copies).select("*", after)


def loaded_once(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """The rows of the ``repeated`` hours as a single load leaves them."""
    copies = (
        rows.join(repeated.select(LOAD_HOUR, "times_loaded"), LOAD_HOUR)
        .groupBy(*rows.columns, "times_loaded")
        .agg(F.count(F.lit(1)).alias(COPIES))
    )
    kept = F.sequence(F.lit(1).cast("long"), F.expr(f"{COPIES} div times_loaded"))
    return copies.withColumn("_copy", F.explode(kept)).select(*rows.columns)

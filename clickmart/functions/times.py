"""Time arithmetic on UTC wall-clock ``TIMESTAMP_NTZ`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(col: str) -> Column:
    """Microseconds since the epoch, at full precision."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, `{col}`)")


def micros_between(start: str, end: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)")


def seconds_between(start: str, end: str) -> Column:
    """``end - start`` in seconds, with microseconds, as a double."""
    return micros_between(start, end).cast("double") / F.lit(1_000_000.0)


def hours_between(start: str, end: str) -> Column:
    return micros_between(start, end).cast("double") / F.lit(3_600_000_000.0)


def hour_of(col: str) -> Column:
    """Truncate to the hour, staying a ``TIMESTAMP_NTZ``."""
    return F.date_trunc("hour", F.col(col)).cast("timestamp_ntz")


def day_of(col: str) -> Column:
    """Truncate to the day, staying a ``TIMESTAMP_NTZ``."""
    return F.date_trunc("day", F.col(col)).cast("timestamp_ntz")


def ntz(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")

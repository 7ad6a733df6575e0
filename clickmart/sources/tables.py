"""Reading raw and derived tables with fixed schemas.

A raw table may live in several places: the historical table as delivered
(one Parquet file or folder) and the folders the loader appends to, which are
partitioned by load hour.  :func:`scan_table` reads them as one DataFrame with
the table's fixed schema, so no schema is ever inferred, and a load-hour range
becomes a partition filter (or a pushed-down Parquet filter on an unpartitioned
file).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.functions.times import ntz
from clickmart.schemas import LOAD_HOUR, RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of a delivered table: ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a delivered table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(
    spark: SparkSession,
    name: str,
    locations: Iterable[str],
    start: str | None = None,
    end: str | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a raw table from one or more locations, limited to load hours in
    ``[start, end)``.

    A location that does not exist is an error, so that a mistyped folder
    never reads as an empty table.
    """
    schema = schema or RAW_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(*locations)
    if start is not None:
        df = df.filter(F.col(LOAD_HOUR) >= ntz(start))
    if end is not None:
        df = df.filter(F.col(LOAD_HOUR) < ntz(end))
    return df


def read_raw(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """A delivered raw table, optionally restricted to load hours in ``[start, end)``."""
    return scan_table(spark, name, [table_path(data_dir, name)], start, end)


def scan_raw_hours(
    spark: SparkSession, data_dir: str, name: str, start: str, end: str
) -> DataFrame:
    """Every row of one raw table loaded in ``[start, end)``, unchanged:
    repeats and NULLs are kept, event time plays no part."""
    return read_raw(spark, data_dir, name, start, end)

"""Type defaults in place of NULL.

The feeds mark a missing value with the type's default, and downstream rules
test for ``''`` rather than NULL.  Reading a NULL as its default before any
other step keeps comparisons such as ``NOT (x IN (...))`` two-valued.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, TimestampNTZType

from clickmart.schemas import EPOCH, IP_DEFAULT, TEXT_DEFAULT


def default_value(name: str, data_type: DataType) -> Column:
    if name == "ip_address":
        return F.lit(IP_DEFAULT)
    if isinstance(data_type, StringType):
        return F.lit(TEXT_DEFAULT)
    if isinstance(data_type, (IntegerType, LongType)):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, DoubleType):
        return F.lit(0.0)
    if isinstance(data_type, TimestampNTZType):
        return F.lit(EPOCH).cast(TimestampNTZType())
    raise TypeError(f"no default for {name}: {data_type}")


def fill_defaults(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NULL with the type default in ``columns`` (all by default)."""
    names = set(columns if columns is not None else df.columns)
    return df.select(
        *[
            F.coalesce(F.col(f.name), default_value(f.name, f.dataType)).alias(f.name)
            if f.name in names
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )

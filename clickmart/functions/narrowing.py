"""Dropping most rows that a join will not match before they are shuffled.

Each key sets one of :data:`BITS` bits, chosen by its hash.  The bits of any number
of keys take 8 MB, so they can be broadcast.  With very many keys more rows pass,
but never fewer than match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 2**26
# One of Spark's bitmaps holds 2**15 bits.
BITMAP_SHIFT = 15
BITMAP, PART = "_bitmap", "_bitmap_no"


def _bit(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(BITS))


def key_bits(keys: DataFrame, key: str) -> DataFrame:
    """The bits that the values of ``key`` set, which may repeat."""
    bits = keys.select(_bit(key).alias("_bit"))
    return bits.groupBy(F.shiftright("_bit", BITMAP_SHIFT).alias(PART)).agg(
        F.bitmap_construct_agg(F.col("_bit") % 2**BITMAP_SHIFT).alias(BITMAP)
    )


def narrowed(rows: DataFrame, bits: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is one of those in ``bits``, and a few others.  Follow
    it with a join where these must go."""
    place = _bit(key) % 2**BITMAP_SHIFT
    byte = F.substr(F.col(BITMAP), F.shiftright(place, 3).cast("int") + F.lit(1), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1
    marked = rows.withColumn(PART, F.shiftright(_bit(key), BITMAP_SHIFT))
    return marked.join(F.broadcast(bits), PART).filter(is_set).select(*rows.columns)

"""Leaving out rows whose key cannot be wanted, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key's hash names one of 2 ** RANGE_BITS bitmaps and one of the 2 ** SLOT_BITS
# bits that each of them has: 16 MB in all.
RANGE_BITS = 12
SLOT_BITS = 15


def keep_likely(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` may be in ``keys``; no row whose key is, is lost.

    However many keys there are, only bitmaps of a fixed size are broadcast.
    Other keys whose hash falls on the same bit stay, so an exact join follows:
    an inner one, since Spark would do a semi join first.
    """
    spot = F.xxhash64(key)
    part = F.shiftrightunsigned(spot, 64 - RANGE_BITS).alias("part_")
    slot = F.shiftrightunsigned(spot, 64 - RANGE_BITS - SLOT_BITS).bitwiseAND(
        (1 << SLOT_BITS) - 1)
    maps = keys.groupBy(part).agg(F.bitmap_construct_agg(slot).alias("bits_"))
    byte = F.conv(F.hex(F.expr("substring(bits_, slot_ div 8 + 1, 1)")), 16, 10)
    return rows.withColumn("part_", part).withColumn("slot_", slot).join(
        F.broadcast(maps), "part_").filter(F.getbit(
            byte.cast("int"), (F.col("slot_") % 8).cast("int")) == 1).select(
        rows.columns)

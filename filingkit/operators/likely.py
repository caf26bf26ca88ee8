"""Pre-filter wide rows by a large set of keys without moving them.

A join would shuffle the rows, archive bytes and all, unless the keys are few
enough to broadcast.  Here the keys become a bitmap whose size is fixed, so it
can always be broadcast; rows are tested where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MB of bits in segments of 4 KB, at most 8,192 broadcast rows whatever the number of keys.
BITS = 1 << 28


def with_likely_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is among ``keys``, and a few others: with n
    distinct keys, one in ``BITS`` / n of those that are not.  Join what is made
    of them with the keys to drop the rest.  Null is a key like any other."""
    slot = F.pmod(F.xxhash64(column), F.lit(BITS))
    bitmap = (keys.select(slot.alias("_slot"))
              .groupBy(F.bitmap_bucket_number("_slot").alias("_segment")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits")))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.expr("shiftright(_byte, _bit) & 1 = 1")
    return (rows.withColumn("_segment", F.bitmap_bucket_number(slot)).join(F.broadcast(bitmap), "_segment")
            .withColumns({"_byte": byte, "_bit": (at % 8).cast("int")}).where(held).select(*rows.columns))

"""A small stand-in for a large set of ids, so that wide rows can be left out before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one bitmap of Spark's bitmap functions.
BITMAP_BITS = 1 << 15
#: Never more than 64 MB of bitmaps; a set too large for them lets more rows pass.
MOST_BITMAPS = 1 << 14


def possible_members(rows: DataFrame, column: str, members: DataFrame, bits_each: int = 32) -> DataFrame:
    """Rows whose long ``column`` may be among the ids of ``members``: all that are, and a few others.

    Every member sets one bit at the hash of its id. There are about
    ``bits_each`` bits a member, so one in so many other rows passes. The
    bitmaps go to every task; their size is bounded. ``members`` has one
    column of longs and is read twice.
    """
    name = members.columns[0]
    bitmaps = min(MOST_BITMAPS, max(1, -(-members.count() * bits_each // BITMAP_BITS)))

    def place(c: str) -> Column:  # counts from 1, as bitmap_bucket_number expects
        return F.pmod(F.xxhash64(c), F.lit(bitmaps * BITMAP_BITS)) + 1

    bits = members.select(place(name).alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bitmap")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits")
    )
    own = F.bitmap_bit_position(place(column))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(own / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), own % 8)) % 2 == 1
    found = rows.join(F.broadcast(bits), F.bitmap_bucket_number(place(column)) == F.col("_bitmap"))
    return found.filter(marked).select(*rows.columns)

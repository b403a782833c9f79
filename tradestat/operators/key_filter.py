"""Finding early which rows can have a match in another table.

A join shuffles both tables whole, even if few rows have a match. Here a bitmap
of the other table's key hashes, of the same size at most for any input, reaches
every task instead. It never misses a match, and marks few other rows as long as
that table has fewer keys than the bitmap has bits. An exact join then has only
the marked rows to shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap: 16 MB.
FILTER_BITS = 1 << 27
#: Bytes that Spark's bitmap functions put in one value, and in one piece of it. Reading a bit copies its whole piece.
BITMAP_BYTES, PIECE_BYTES = 4096, 256


def _may_match(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> tuple[DataFrame, Column]:
    """``rows`` beside their pieces of the bitmap, and whether their bit is set."""
    slot = F.pmod(F.xxhash64(*on), F.lit(FILTER_BITS))
    bitmaps = keys.groupBy(F.bitmap_bucket_number(slot + 1).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1)).alias("bitmap")
    )
    first = F.explode(F.sequence(F.lit(0), F.lit(BITMAP_BYTES - 1), F.lit(PIECE_BYTES))).alias("first")
    pieces = bitmaps.select("bucket", "bitmap", first).select(
        (((F.col("bucket") - 1) * BITMAP_BYTES + F.col("first")) / PIECE_BYTES).cast("long").alias("_piece"),
        F.substring("bitmap", F.col("first") + 1, F.lit(PIECE_BYTES)).alias("_bits"),
    )
    pieces = pieces.where(F.bitmap_count("_bits") > 0)
    placed = rows.withColumn("_slot", slot).withColumn("_piece", F.shiftright("_slot", (8 * PIECE_BYTES).bit_length() - 1))
    byte = F.substring("_bits", (F.shiftright("_slot", 3) % PIECE_BYTES + 1).cast("int"), F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("_slot") % 8).cast("int")) == 1
    return placed.join(F.broadcast(pieces), "_piece", "left"), F.coalesce(marked, F.lit(False))


def possible_matches(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """``rows`` without most of those whose values of ``on`` no row of ``keys`` has.

    The columns ``on`` have the same types in both tables; NULL equals NULL.
    """
    placed, marked = _may_match(rows, keys, on)
    return placed.where(marked).select(*rows.columns)


def split_by_match(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The ``possible_matches`` of ``rows``, and all its other rows."""
    placed, marked = _may_match(rows, keys, on)
    return placed.where(marked).select(*rows.columns), placed.where(~marked).select(*rows.columns)

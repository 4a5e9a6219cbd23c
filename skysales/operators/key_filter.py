"""A bounded filter ahead of joins that need few rows of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 28  # 32 MB, the most that is broadcast
BITS_PER_KEY = 16
PIECE_BITS = 15  # a bitmap of Spark holds 2^15 bits


def with_possible_keys(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in the column ``key`` of ``wanted``.

    Every wanted key sets one bit of a map that is broadcast, and rows whose
    bit isn't set go before anything is shuffled. No row with a wanted key is
    lost; about one in BITS_PER_KEY others stays, and more once the map has
    reached its largest size, so an exact join has to follow. Rows without a
    key go.
    """
    bits = 1 << PIECE_BITS
    most = wanted.count() * BITS_PER_KEY
    while bits < min(most, MOST_BITS):
        bits *= 2
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    piece, bit = F.shiftright(place, PIECE_BITS), place.bitwiseAND(F.lit((1 << PIECE_BITS) - 1))
    marks = wanted.where(F.col(key).isNotNull()).groupBy(piece.alias("_piece")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return rows.where(F.col(key).isNotNull()).join(F.broadcast(marks), piece == F.col("_piece")).where(is_set).drop("_piece", "_bits")

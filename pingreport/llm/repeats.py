"""Tell texts that may repeat from texts that surely don't, by a bitmap of bounded size.

A hash picks one of 4096 blocks of 32,768 bits and three bits in it. Together the
blocks take 16 MB, however many texts there are, so they can be broadcast. Where there are far more
texts than bits, more of them pass as possible repeats: results stay the same, and more text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 4096
BLOCK_BITS = 32_768
HOT_GROUPS = 4096


def block(hash_: Column) -> Column:
    return hash_.bitwiseAND(BLOCKS - 1)


def places(hash_: Column) -> list[Column]:
    """The three bits of a 64-bit hash within its block."""
    return [F.shiftrightunsigned(hash_, 12 + 15 * i).bitwiseAND(BLOCK_BITS - 1) for i in range(3)]


def marks(hashes: DataFrame, hash_col: str) -> DataFrame:
    """One row for each different bit of each hash, as ``block`` and ``place``."""
    return hashes.select(block(F.col(hash_col)).alias("block"), F.explode(F.array_distinct(F.array(*places(F.col(hash_col))))).alias("place"))


def bitmap(marked: DataFrame) -> DataFrame:
    """Blocks that have the given bits set. At most ``BLOCKS`` rows of 4 KB."""
    return marked.groupBy("block").agg(F.bitmap_construct_agg("place").alias("bits"))


def possible(rows: DataFrame, hash_: Column, bits: DataFrame) -> DataFrame:
    """The rows whose hash has all its bits set, without a shuffle."""

    def is_set(place: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10)
        return F.getbit(byte.cast("int"), place.bitwiseAND(7).cast("int")) == 1

    held = rows.withColumn("_hash", hash_).withColumn("block", block(F.col("_hash"))).join(F.broadcast(bits), "block")
    first, second, third = map(is_set, places(F.col("_hash")))
    return held.where(first & second & third).drop("_hash", "block", "bits")


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group, null where there is none; ``groups`` has one row a key.

    ``size`` is the column that says how many rows a group has. At most ``HOT_GROUPS`` groups can hold that
    share of all rows. These are broadcast, so that their rows stay where they are; the rest are merged.
    """
    hot = F.col(size) * HOT_GROUPS > rows.count()
    large = F.broadcast(groups.where(hot))
    rest = rows.join(large, key, "left_anti").join(groups.where(~hot).hint("merge"), key, "left")
    return rows.join(large, key).unionByName(rest)

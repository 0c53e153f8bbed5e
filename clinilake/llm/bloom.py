"""A small table of bits that tells which rows may have a key from a long list.

The keys fill a Bloom filter of 64-bit blocks, one block per key.  It has a greatest
size, so every task gets a copy however long the list is; a longer list only lets more
rows through.  Callers look up the rows that pass in the list itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys per block (one in 25 others passes), and the most blocks: 4 MB of bits and block numbers.
BLOCK_KEYS, MAX_BLOCKS = 8, 1 << 18


def _bits(key: Column) -> Column:
    """Three bits of a block."""
    places = F.xxhash64(key, F.lit(1))
    one = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(places, 6 * k).bitwiseAND(63).cast("int"))
    return one(0).bitwiseOR(one(1)).bitwiseOR(one(2))


def with_passing(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` with a column ``passes``: true for every row whose key is in ``keys``, and for a few others.

    ``keys`` has one column, without repeats.  A NULL key never passes.
    """
    known = keys.select(F.col(keys.columns[0]).cast(rows.schema[key].dataType).alias("_key"))  # a hash depends on the type
    blocks = min(max(keys.count() // BLOCK_KEYS, 1), MAX_BLOCKS)
    block = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks))
    filled = known.where("_key is not null").groupBy(block(F.col("_key")).alias("_block")).agg(F.bit_or(_bits(F.col("_key"))).alias("_filled"))
    rows = rows.withColumn("_bits", F.when(F.col(key).isNotNull(), _bits(F.col(key))))
    rows = rows.join(F.broadcast(filled), block(F.col(key)) == F.col("_block"), "left")
    passes = F.coalesce(F.col("_bits").bitwiseAND(F.col("_filled")) == F.col("_bits"), F.lit(False))
    return rows.withColumn("passes", passes).drop("_bits", "_block", "_filled")

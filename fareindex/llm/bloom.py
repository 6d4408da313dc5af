"""Blocked Bloom filter as a small table: drops most rows whose key is not listed, without a shuffle.

The filter has a fixed number of 64-bit blocks, and a key sets its bits in one of them. Its broadcast is therefore
bounded whatever the number of keys; a filter with too many keys lets more rows pass but never drops a listed one, so
an exact join has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 18  # rows broadcast at most, 16 bytes each
BITS = 4  # set for each key


def _place(key: Column, blocks: int) -> tuple[Column, Column]:
    """Block of a hashed key, and the bits it sets there."""
    bits = F.lit(0).cast("long")
    for i in range(BITS):
        bit = F.shiftrightunsigned(key, 40 + 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.pmod(key, F.lit(blocks)), bits


def possible(rows: DataFrame, keys: list[str], listed: DataFrame, listed_keys: list[str], blocks: int = BLOCKS) -> DataFrame:
    """The rows whose ``keys`` may equal the ``listed_keys`` of a listed row; nulls never do."""
    block, bits = _place(F.xxhash64(*listed_keys), blocks)
    bloom = listed.groupBy(block.alias("bloom_block")).agg(F.bit_or(bits).alias("bloom_filled"))
    block, bits = _place(F.xxhash64(*keys), blocks)
    return (
        rows.withColumns({"bloom_at": block, "bloom_bits": bits})
        .join(F.broadcast(bloom), F.col("bloom_at") == F.col("bloom_block"))
        .filter(F.col("bloom_filled").bitwiseAND(F.col("bloom_bits")) == F.col("bloom_bits"))
        .select(*[rows[c] for c in rows.columns])
    )

"""A size-bounded blocked Bloom filter over a table's join keys, implemented with built-in Spark functions.

It lets a join avoid shuffling most unmatched rows. All bits for a key fall in one block, and each block is a row of a
small table, so a membership test is a single broadcast join. Too many keys only raise the false positive rate.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substr,
    xxhash64,
)

from costlake.sources.folders import materialize

# Size of the bitmaps produced by Spark's ``bitmap_construct_agg``.
BLOCK_BYTES = 4_096
BLOCK_BITS = 8 * BLOCK_BYTES
BITS_PER_KEY = 16
NUM_HASHES = 3


class KeyBloomFilter:
    """A Bloom filter of at most ``max_bytes`` over a materialized ``df``. Probe rows must have the same key types."""

    def __init__(self, df: DataFrame, key: Sequence[str], max_bytes: int):
        self._key = list(key)
        self._types = df.select(*key).dtypes
        self._blocks = min(
            math.ceil((df.count() + 1) * BITS_PER_KEY / BLOCK_BITS),
            max_bytes // BLOCK_BYTES,
        )
        self._bitmaps = self._build(df) if self._blocks > 0 else None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        if df.select(*self._key).dtypes != self._types:
            raise TypeError(f"The key columns must have the types {self._types}.")
        if self._bitmaps is None:
            return df, df.limit(0)
        probe_df = df.withColumn("_block", self._block()).join(
            broadcast(self._bitmaps), "_block", "left"
        )
        may_match = coalesce(reduce(and_, map(_is_bit_set, self._bits())), lit(False))
        return probe_df.filter(may_match).drop("_block", "_bitmap"), probe_df.filter(
            ~may_match
        ).drop("_block", "_bitmap")

    def _build(self, df: DataFrame) -> DataFrame:
        bits_df = df.select(
            self._block().alias("_block"), explode(array(*self._bits())).alias("bit")
        )
        # Repartition first: a partial bitmap per task and block would be far larger than the bit positions themselves.
        blocks = bits_df.repartition("_block").groupBy("_block")
        return materialize(blocks.agg(bitmap_construct_agg("bit").alias("_bitmap")))

    def _block(self) -> Column:
        return pmod(xxhash64(*self._key), lit(self._blocks))

    def _bits(self) -> list[Column]:
        return [
            pmod(xxhash64(*self._key, lit(seed)), lit(BLOCK_BITS))
            for seed in range(NUM_HASHES)
        ]


def _is_bit_set(bit: Column) -> Column:
    byte = substr("_bitmap", shiftright(bit, 3).cast("int") + 1, lit(1))
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")) == 1

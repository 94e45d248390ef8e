"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) that is built and probed in the JVM.

Its size is bounded regardless of the number of keys, so it can always be broadcast, and the rows it filters out
do not need to be shuffled for an exact join.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrail.llm.documents import with_result_column, unique_column_name
from coldtrail.workspace import materialize

# A block is one cache line of eight 64-bit words. Each key sets one bit in every word of its block.
BLOCK_WORDS = 8


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored in ``blocks``, with one row (``block`` index, ``words``) per non-empty block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, bits_per_key: int = 16, max_bytes: int = 64 << 20
    ) -> "BlockedBloomFilter":
        """Build a filter from a single-column DataFrame. Hitting ``max_bytes`` only raises the false positive rate."""
        target_blocks = math.ceil(keys_df.count() * bits_per_key / (64 * BLOCK_WORDS))
        n_blocks = max(min(target_blocks, max_bytes // (8 * BLOCK_WORDS)), 1)
        block, masks = cls._address(F.col("key"), n_blocks)
        words = F.array(*map(F.bit_or, masks)).alias("words")
        return cls(
            materialize(keys_df.toDF("key").groupBy(block.alias("block")).agg(words)),
            n_blocks,
        )

    def probe(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add a column flagging whether ``key`` might be in the filter. No false negatives; false for null keys."""
        block_col = unique_column_name(df, "bloom_block")
        block, masks = self._address(key, self.n_blocks)
        blocks_df = F.broadcast(
            self.blocks.select(F.struct("block", "words").alias(block_col))
        )
        all_set = reduce(
            and_,
            (
                F.col(block_col)["words"][i].bitwiseAND(mask) != 0
                for i, mask in enumerate(masks)
            ),
        )
        might_contain = F.coalesce(key.isNotNull() & all_set, F.lit(False))
        return with_result_column(
            df.join(blocks_df, block == F.col(block_col)["block"], "left"),
            output_col,
            might_contain,
            block_col,
        )

    @staticmethod
    def _address(key: Column, n_blocks: int) -> tuple[Column, list[Column]]:
        key_hash = F.xxhash64(key)
        bit_positions = (
            F.shiftrightunsigned(F.xxhash64(key_hash), 6 * i).bitwiseAND(63).cast("int")
            for i in range(BLOCK_WORDS)
        )
        one = F.lit(1).cast("bigint")
        return F.pmod(key_hash, F.lit(n_blocks)), [
            F.call_function("shiftleft", one, position) for position in bit_positions
        ]


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows that match ``keys_df`` on its columns, plus some false positives. The column types must match."""
    key = F.xxhash64(*keys_df.columns)
    match_col = unique_column_name(df, "possible")
    return (
        BlockedBloomFilter.of(keys_df.select(key))
        .probe(df, key, match_col)
        .where(F.col(match_col))
        .drop(match_col)
    )

"""A blocked Bloom filter that is built and probed using only DataFrame operations.

A key's hash selects one 512-bit block (a cache line) and one bit in each of the block's eight words (Putze,
Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). The filter is a table with one
row per block, so building it is an aggregation and probing it is a single broadcast join. A filter too large
to broadcast can be partitioned by block instead.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import all_of
from tallymill.operators.joins import lookup
from tallymill.operators.sizing import can_broadcast
from tallymill.sources.scratch import materialize

_WORD_COLUMNS = [f"_word{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
_MIN_BITS_PER_KEY = 2
_KEYS_PER_TASK = 1_000_000

# 32 MiB, enough for 16 million keys at a 0.1% false positive rate.
MAX_BLOCKS = 2**19


@dataclass(frozen=True)
class BlockedBloomFilter:
    blocks: DataFrame | None
    n_blocks: int
    is_split: bool = False

    @classmethod
    def of(
        cls,
        keys: DataFrame,
        column: str,
        bits_per_key: int = 16,
        max_blocks: int = MAX_BLOCKS,
        may_split: bool = False,
    ) -> "BlockedBloomFilter":
        """Build a filter from the values in ``column``.

        By default the filter is capped at ``max_blocks`` rows so it is safe to broadcast, and extra keys only raise
        the false positive rate. If it would be too saturated to reject many rows, no blocks are built and all rows
        pass. With ``may_split``, it grows past the cap instead and then uses a shuffle join, which suits narrow rows.
        """
        n_keys = keys.count()
        n_blocks = n_keys * bits_per_key // _BLOCK_BITS + 1
        if not may_split:
            if n_keys * _MIN_BITS_PER_KEY > max_blocks * _BLOCK_BITS:
                return cls(None, 0)
            n_blocks = min(n_blocks, max_blocks)
        one = F.lit(1).cast("bigint")
        word_aggs = (
            F.bit_or(F.call_function("shiftleft", one, bit)).alias(word)
            for word, bit in _bit_positions(column).items()
        )
        blocks = keys.groupBy(_block(column, n_blocks).alias("_block")).agg(*word_aggs)
        return cls(
            materialize(blocks.coalesce(n_keys // _KEYS_PER_TASK + 1), "bloom"),
            n_blocks,
            n_blocks > max_blocks,
        )

    def with_flag(self, df: DataFrame, column: str, flag_column: str) -> DataFrame:
        """Add a flag that is true where ``column`` may be in the filter. False positives are possible.

        Does not shuffle ``df`` unless the filter is partitioned (``is_split``).
        """
        if self.blocks is None:
            return df.withColumn(flag_column, F.lit(True))
        blocks = self.blocks.hint("shuffle_hash" if self.is_split else "broadcast")
        joined_df = df.join(
            blocks, _block(column, self.n_blocks) == F.col("_block"), "left"
        )
        bits_set = all_of(
            F.bit_get(word, bit) == 1 for word, bit in _bit_positions(column).items()
        )
        return joined_df.withColumn(flag_column, F.isnotnull("_block") & bits_set).drop(
            "_block", *_WORD_COLUMNS
        )

    def possible_hits(self, df: DataFrame, column: str) -> DataFrame:
        return self.with_flag(df, column, "_hit").where("_hit").drop("_hit")

    def sure_misses(self, df: DataFrame, column: str) -> DataFrame:
        return self.with_flag(df, column, "_hit").where("NOT _hit").drop("_hit")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left anti join ``df`` to ``keys`` on all columns of ``keys``, using null-safe equality.

    If ``keys`` is too large to broadcast, a Bloom filter on its first column limits the shuffle to possible
    matches. All other rows bypass the anti join.
    """
    if can_broadcast(keys):
        return lookup(df, keys, keys.columns, "left_anti", nulls_match=True)
    first_column = keys.columns[0]
    bloom = BlockedBloomFilter.of(keys, first_column)
    unmatched_df = lookup(
        bloom.possible_hits(df, first_column),
        keys,
        keys.columns,
        "left_anti",
        nulls_match=True,
    )
    return bloom.sure_misses(df, first_column).unionByName(unmatched_df)


def _block(column: str, n_blocks: int) -> Column:
    return F.shiftrightunsigned(
        F.shiftrightunsigned(F.xxhash64(column), 32) * n_blocks, 32
    )


def _bit_positions(column: str) -> dict[str, Column]:
    """Return the key's bit position in each word, using six bits of a second hash per word."""
    bit_hash = F.xxhash64(column, F.lit(1))
    return {
        word: F.shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int")
        for index, word in enumerate(_WORD_COLUMNS)
    }

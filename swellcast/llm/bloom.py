"""A blocked Bloom filter (Putze et al., 2007) built and probed entirely in Spark SQL.

A key hashes to one block of 256 bits and sets two bits in each of the block's four words. A probe
therefore reads a single block, which is stored as one row of a small table.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from swellcast.llm.columns import temp_column_name
from swellcast.runtime import materialize

_WORDS_PER_BLOCK = 4
_WORD_BITS = 64
BLOCK_BITS = _WORDS_PER_BLOCK * _WORD_BITS
# Size of one block when stored as a Spark row.
BLOCK_BYTES = 64


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of ``block_count`` blocks, materialized as one row per non-empty block."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(
        cls,
        keys_df: DataFrame,
        key: Column,
        bits_per_key: float = 16,
        max_blocks: int = 1 << 20,
    ) -> Self:
        """Build a filter sized for ``keys_df`` and insert each row's ``key``.

        ``max_blocks`` caps the broadcast size. Beyond that capacity, additional keys raise the
        false positive rate but never cause false negatives.
        """
        required_blocks = math.ceil(keys_df.count() * bits_per_key / BLOCK_BITS)
        block_count = min(max(required_blocks, 1), max_blocks)
        words = array(*(bit_or(mask) for mask in _bit_masks(key)))
        blocks_df = keys_df.groupBy(_block(key, block_count).alias("block")).agg(
            words.alias("words")
        )
        return cls(materialize(blocks_df, "bloom-filter"), block_count)

    def possible_hits(self, df: DataFrame, key: Column) -> DataFrame:
        """Return rows whose ``key`` is in the filter, plus false positives, without a shuffle."""
        return self._probe(df, key, "left_semi")

    def misses(self, df: DataFrame, key: Column) -> DataFrame:
        """Return rows whose ``key`` is definitely absent (complement of :meth:`possible_hits`)."""
        return self._probe(df, key, "left_anti")

    def _probe(self, df: DataFrame, key: Column, join_type: str) -> DataFrame:
        block_column = temp_column_name()
        words_column = temp_column_name()
        blocks_df = broadcast(self.blocks.toDF(block_column, words_column))
        bit_checks = [
            col(words_column)[i].bitwiseAND(mask) == mask
            for i, mask in enumerate(_bit_masks(key))
        ]
        block_matches = col(block_column) == _block(key, self.block_count)
        return df.join(blocks_df, reduce(and_, bit_checks, block_matches), join_type)


def _block(key: Column, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count))


def _bit_masks(key: Column) -> list[Column]:
    """Return one mask per word, with bit positions from successive 6-bit slices of a second hash."""
    key_hash = xxhash64(lit("bits"), key)

    def single_bit_mask(index: int) -> Column:
        position = (
            shiftright(key_hash, 6 * index).bitwiseAND(_WORD_BITS - 1).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("long"), position)

    return [
        single_bit_mask(2 * i).bitwiseOR(single_bit_mask(2 * i + 1))
        for i in range(_WORDS_PER_BLOCK)
    ]

"""A blocked Bloom filter that is built and probed with built-in expressions.

Each key maps to one 512-bit block and sets one bit in each of its eight words (Putze, Sanders and
Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). The filter is a table with a row
per block: building it is an aggregation, and probing it is a single lookup in a broadcast join.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstream.llm.expressions import unique_column_name
from shelfstream.workspace import materialize

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A filter of ``n_blocks`` blocks; ``blocks`` stores ``words`` per non-empty ``block``."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls,
        keys: DataFrame,
        key_col: str,
        bits_per_key: int = 16,
        max_bytes: int = 32 << 20,
    ) -> BlockedBloomFilter:
        """Build a filter on ``key_col``; 16 bits per key gives about 0.1% false positives.

        The bit array is capped at ``max_bytes`` to bound the broadcast size. All keys are still
        added once the cap is reached, at the cost of a higher false positive rate.
        """
        target_blocks = keys.count() * bits_per_key // _BLOCK_BITS + 1
        n_blocks = max(min(target_blocks, 8 * max_bytes // _BLOCK_BITS), 1)
        words = F.array(*[F.bit_or(mask) for mask in _bits(key_col)]).alias("words")
        blocks_df = keys.groupBy(_block(key_col, n_blocks).alias("block")).agg(words)
        return cls(materialize(blocks_df), n_blocks)

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only if the key is definitely absent."""
        block_col = unique_column_name(df, "block")
        words_col = unique_column_name(df, "words")
        bit_checks = [
            F.col(words_col)[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bits(key_col))
        ]
        return (
            df.withColumn(block_col, _block(key_col, self.n_blocks))
            .join(
                F.broadcast(self.blocks.toDF(block_col, words_col)), block_col, "left"
            )
            .withColumn(
                output_col,
                reduce(operator.and_, bit_checks, F.col(words_col).isNotNull()),
            )
            .drop(block_col, words_col)
        )


def _block(key_col: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), key_col), n_blocks)


def _bits(key_col: str) -> list[Column]:
    """Return a single-bit mask per word, each selected by six bits of the key's hash."""
    positions = [
        F.shiftright(F.xxhash64(key_col), 6 * i).bitwiseAND(63)
        for i in range(_WORDS_PER_BLOCK)
    ]
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    ]

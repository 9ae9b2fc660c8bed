"""A blocked Bloom filter stored as a table, so that both building and probing are distributed.

A value hashes to one 256-bit block and sets two bits in each of its four words. At twelve values
per block, the filter uses three bytes per value and has a false positive rate below 0.1%.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.columns import all_of
from fraudloom.operators.joins import lookup

_VALUES_PER_BLOCK = 12
_WORD_INDICES = range(4)


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter from a column of distinct values, with one row of `words` per `block`."""
    df = df.select(column).dropna()
    n_blocks = max(1, math.ceil(df.count() / _VALUES_PER_BLOCK))
    words = F.array(
        *[F.bit_or(_bit_mask(column, word_index)) for word_index in _WORD_INDICES]
    )
    populated_blocks = df.groupBy(_block_index(column, n_blocks).alias("block")).agg(
        words.alias("words")
    )
    # Include empty blocks so that the table's row count equals the number of blocks.
    blocks = df.sparkSession.range(n_blocks).selectExpr("int(id) AS block")
    return blocks.join(populated_blocks, "block", "left").hint("rebalance")


def apply_bloom_filter(df: DataFrame, column: str, blocks: DataFrame) -> DataFrame:
    """Keep the rows whose value may be in the Bloom filter. There are no false negatives."""
    missing_bits = [
        _bit_mask(column, i).bitwiseAND(F.bitwise_not(F.col("words")[i]))
        for i in _WORD_INDICES
    ]
    probe_rows = df.dropna(subset=column).withColumn(
        "block", _block_index(column, blocks.count())
    )
    all_bits_set = all_of(bits == 0 for bits in missing_bits)
    return lookup(probe_rows, blocks, ["block"], "semi", where=all_bits_set).drop(
        "block"
    )


def _block_index(column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), n_blocks).cast("int")


def _bit_mask(column: str, word_index: int) -> Column:
    def hash_to_bit(salt: int) -> Column:
        position = F.pmod(F.xxhash64(column, F.lit(salt)), 64).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return hash_to_bit(2 * word_index).bitwiseOR(hash_to_bit(2 * word_index + 1))

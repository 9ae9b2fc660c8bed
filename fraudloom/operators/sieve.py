"""Bloom filters that prune rows with no possible match in a table, before any shuffle.

The table's keys are hashed into a bitmap of at most 8 MB, which is safe to broadcast regardless of
table size. There are no false negatives, even for null keys. False positives increase as the
bitmap fills, which costs time but does not affect the result of an exact downstream step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_INDEX_BITS = 20


def bloom_filter_rows(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys are in `table`, plus a few false positives."""
    return rows.join(*_build_bitmap(rows, table, keys), "semi")


def with_bloom_filter_flag(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null flag that is true for the rows that `bloom_filter_rows` keeps."""
    joined = rows.join(*_build_bitmap(rows, table, keys), "left")
    return joined.withColumn(flag_col, F.isnotnull("_word")).drop("_word", "_bits")


def _build_bitmap(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the broadcast bitmap words for `table` and the join condition that tests membership."""
    # Equal values of different types hash differently, so skip keys with mismatched types.
    hash_cols = [
        f"`{key}`"
        for key in keys
        if rows.schema[key].dataType == table.schema[key].dataType
    ]
    hash_sql = f"xxhash64({', '.join(hash_cols) or 0})"
    word_index = F.expr(f"shiftrightunsigned({hash_sql}, {64 - _WORD_INDEX_BITS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6)
        )
    )
    bitmap = table.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return F.broadcast(bitmap), (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) == mask
    )

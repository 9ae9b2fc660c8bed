"""Join and union helpers that tolerate key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with few rows per key.

    No broadcast is forced. Spark broadcasts a side if it is small enough, and otherwise splits
    skewed partitions across tasks. Skew join optimization requires both sides to come directly
    from a shuffle, which is not the case for a table just grouped by the join keys. Null-safe
    equality hashes differently from a grouping, so it always introduces that shuffle.

    `where` is an additional join condition. Null keys match only if `match_nulls` is set.
    """
    if not match_nulls:
        table = table.dropna(subset=list(keys))
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    if where is not None:
        condition &= where
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def hint_hash_join(table: DataFrame) -> DataFrame:
    """Hint that `lookup` should use a shuffled hash join with this table as the build side.

    This avoids sorting both sides, where a hot key below Spark's skew threshold (measured in
    compressed bytes) can still take gigabytes. The hinted table is never broadcast.
    """
    return table.hint("shuffle_hash")


def mark_matches(rows: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Flag rows that match `keys` on all of its columns. `keys` must be distinct."""
    joined = lookup(rows, keys.withColumn(flag_col, F.lit(True)), keys.columns)
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

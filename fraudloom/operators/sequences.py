"""Skew-tolerant window operations that distribute a hot key across tasks.

A standard window sorts all rows of a key in one task. These operators split each key's sequence
into blocks, process the blocks in parallel and exchange only a few rows per block.
A `block` is any expression whose values each identify one contiguous range of rows,
such as the date of the ordering timestamp, or `balanced_block_id`.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.operators.joins import hint_hash_join, lookup, union_by_name
from fraudloom.operators.sieve import bloom_filter_rows
from fraudloom.session import shuffle_partitions
from fraudloom.storage.scratch import checkpoint, materialize

_COPIES_PER_CHUNK = 100_000
# The low bits of `monotonically_increasing_id` hold the row index within a partition.
_POSITION_BITS = 33
# Blocks vary in size, so each task gets several. Cap the count, as plans embed the boundaries.
_BLOCKS_PER_PARTITION = 8
_MAX_BLOCKS = 50_000
_MIN_BLOCK_ROWS = 256
_PRECISE_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}


def nulls_last_sort_keys(*columns: Column | str) -> list[Column | str]:
    """Return sort keys that order `columns` with nulls last under a default ascending sort."""
    return [sort_key for column in columns for sort_key in (F.isnull(column), column)]


def balanced_block_id(rows: DataFrame, order: Sequence[Column | str]) -> Column:
    """Return an ascending block ID that range-partitions rows by `order` into similar-sized blocks.

    Regardless of skew, only rows with identical sort keys must share a block. Boundaries are
    sampled once by hash, so task retries assign the same blocks. This evaluates `rows`, which
    should therefore be materialized.
    """
    sort_cols = [
        F.col(column) if isinstance(column, str) else column for column in order
    ]
    sort_key = F.struct(
        *[column.alias(f"value_{i}") for i, column in enumerate(sort_cols)]
    )
    sort_keys_df = rows.select(sort_key.alias("place"))
    num_blocks = min(
        _BLOCKS_PER_PARTITION * shuffle_partitions(rows.sparkSession), _MAX_BLOCKS
    )
    rows_per_block = max(rows.count() // num_blocks, _MIN_BLOCK_ROWS)
    sample = sort_keys_df.filter(F.xxhash64("place") % rows_per_block == 0).distinct()
    json_keys = [
        text
        for (text,) in sample.select(
            F.to_json("place", _PRECISE_TIMESTAMP_OPTIONS)
        ).take(2 * num_blocks)
    ]
    key_type = sort_keys_df.dtypes[0][1]
    boundaries = F.from_json(
        F.lit(f"[{','.join(json_keys)}]"),
        f"array<{key_type}>",
        _PRECISE_TIMESTAMP_OPTIONS,
    )
    search_steps = [
        1 << bit for bit in reversed(range(max(len(json_keys).bit_length(), 1)))
    ]

    # Keep the row's sort key in the binary search state to avoid rebuilding it at every step.
    def build_search_state(index: Column, row_key: Column) -> Column:
        return F.struct(index.alias("passed"), row_key.alias("place"))

    def advance_search(state: Column, step: Column) -> Column:
        next_index = state["passed"] + step
        row_key = state["place"]
        should_advance = F.get(F.sort_array(boundaries), next_index - 1) <= row_key
        return F.when(
            should_advance, build_search_state(next_index, row_key)
        ).otherwise(state)

    initial_state = build_search_state(F.lit(0), sort_key.cast(key_type))
    return F.aggregate(F.lit(search_steps), initial_state, advance_search)["passed"]


def filter_slots_with_variation(
    rows: DataFrame, keys: Sequence[str], slot: Column, value: Column
) -> DataFrame:
    """Keep each key's rows in pairs of adjacent time slots with multiple distinct non-null values.

    This avoids sorting rows that cannot match a pattern that needs two distinct values and lasts
    at most one slot width. Matches are unaffected: slots are kept or dropped whole, and rows that
    become adjacent across a dropped slot are too far apart to match.
    """
    pair_id = F.col("_pair")
    varying_slots = materialize(
        rows.filter(value.isNotNull() & slot.isNotNull())
        .withColumn("_pair", F.explode(F.array(slot, slot + 1)))
        .groupBy(*keys, pair_id)
        .agg((F.min(value) < F.max(value)).alias("_varies"))
        .filter("_varies")
        .select(*keys, F.explode(F.array(pair_id - 1, pair_id)).alias("_slot"))
    )
    candidates = bloom_filter_rows(
        rows.withColumn("_slot", slot), varying_slots, varying_slots.columns
    )
    matched = lookup(
        candidates,
        hint_hash_join(varying_slots),
        varying_slots.columns,
        "semi",
        match_nulls=True,
    )
    return matched.drop("_slot")


def with_offset_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    values: Sequence[str],
    offsets: Mapping[str, int],
    where: Column | None = None,
) -> DataFrame:
    """Add a lead or lag struct of `values` for each named offset.

    Negative offsets select preceding rows. The struct is null outside the key's sequence.
    Offsets are resolved within each block first, and only rows near block boundaries go through
    a second window over the whole key. `where` filters the result.
    """
    max_offset = max(abs(offset) for offset in offsets.values())
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    value, row_marker = F.struct(*values), F.lit(True)
    is_interior = F.lag(row_marker, max_offset).over(block_window) & F.lead(
        row_marker, max_offset
    ).over(block_window)
    in_block_cols = {
        name: F.lead(value, offset).over(block_window)
        for name, offset in offsets.items()
    }
    cross_block_cols = {
        name: F.coalesce(name, F.lead(value, n).over(key_window))
        for name, n in offsets.items()
    }
    # Repartition explicitly so interior and boundary rows reuse the same shuffle.
    partitioned = rows.withColumn("_block", block).repartition(*keys, "_block")
    partitioned = partitioned.withColumns(in_block_cols | {"_is_inner": is_interior})
    boundary_rows = partitioned.filter(F.isnull("_is_inner")).withColumns(
        cross_block_cols
    )
    result = (
        partitioned.filter("_is_inner")
        .unionByName(boundary_rows)
        .drop("_block", "_is_inner")
    )
    return result if where is None else result.filter(where)


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column | None,
    inclusive: bool = True,
) -> DataFrame:
    """Add the running `F.sum`, `F.min` or `F.max` of `value` for each key.

    `block` must ascend with `order`. Each block is seeded with an extra row holding the aggregate
    of all preceding blocks. Pass `block=None` only if every key is known to have few rows.
    """
    frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    rows = rows.withColumn(name, value)
    if block is None:
        key_window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*frame)
        return rows.withColumn(name, agg_func(name).over(key_window))

    rows = rows.withColumn("_block", block)
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        rows.groupBy(*keys, "_block")
        .agg(agg_func(name).alias(name))
        .withColumn(name, agg_func(name).over(prefix_window))
        .filter(F.col(name).isNotNull())
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_is_row", *order)
        .rowsBetween(*frame)
    )
    return (
        union_by_name([rows.withColumn("_is_row", F.lit(True)), seed_rows])
        .withColumn(name, agg_func(name).over(block_window))
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort globally and add a 1-based row number, keeping the result sorted and distributed.

    Only per-partition row counts are collected to the driver.
    """
    sorted_rows = checkpoint(rows.orderBy(*order)).withColumn(
        "_partition", F.spark_partition_id()
    )
    row_counts = dict(sorted_rows.groupBy("_partition").count().collect())
    offsets = accumulate(
        (row_counts.get(p, 0) for p in range(max(row_counts, default=0))), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_partition]"
    )
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    return sorted_rows.select((partition_offset + row_index).alias(name), *rows.columns)


def replicate_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate each row `num_copies` times, distributing large counts across tasks."""
    remaining_counts = F.sequence(num_copies, F.lit(1), F.lit(-_COPIES_PER_CHUNK))
    copy_indices = F.sequence(F.lit(1), F.least("_left", F.lit(_COPIES_PER_CHUNK)))
    return (
        rows.filter(num_copies > 0)
        .withColumn("_left", F.explode(remaining_counts))
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *rows.columns, "_left"
        )
        .withColumn("_copy", F.explode(copy_indices))
        .drop("_left", "_copy")
    )

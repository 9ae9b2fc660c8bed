"""Query, audit and repair a stored SCD Type 2 history without assuming that it is valid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.clock import (
    DAY,
    previous_second,
    timestamp_literal,
    open_end,
    time_bucket,
    time_text,
)
from fraudloom.operators.history import get_current_versions, holds_at, is_current
from fraudloom.operators.sequences import (
    nulls_last_sort_keys,
    with_offset_rows,
    with_running_aggregate,
)
from fraudloom.operators.snapshots import validate_keys, get_valid_rows
from fraudloom.operators.spans import merge_spans
from fraudloom.schemas import INT, TIME, Dimension, schema
from fraudloom.storage.scratch import materialize


def get_snapshots_as_of(
    history: DataFrame, dimension: Dimension, timestamps: Sequence[str]
) -> DataFrame:
    """Return the distinct dimension rows in effect at each of the given timestamps."""
    effective_timestamps = F.filter(
        F.array(*[timestamp_literal(ts) for ts in timestamps]), holds_at
    )
    keyed_versions = history.dropna(subset=dimension.key)
    return keyed_versions.select(
        F.explode(effective_timestamps).alias("as_of"), *dimension.columns
    ).distinct()


def find_integrity_violations(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Count the affected versions per key and violated invariant. Gaps are allowed."""
    key = F.col(dimension.key)
    n_current = F.count_if(is_current())
    violation_counts = {
        "null_key": F.count_if(key.isNull()),
        "many_current": F.when(n_current > 1, n_current),
        "flag_mismatch": F.count_if(
            is_current() != (F.col("effective_to") == open_end())
        ),
        "inverted": F.count_if(_has_inverted_range()),
    }
    overlaps = (
        _find_overlapping_starts(history.filter(_has_valid_range(dimension)), dimension)
        .groupBy(key, F.lit("overlap").alias("problem"))
        .agg(F.sum("n").alias("n_versions"))
    )
    return (
        history.groupBy(key)
        .agg(*[count.alias(problem) for problem, count in violation_counts.items()])
        .unpivot(dimension.key, list(violation_counts), "problem", "n_versions")
        .filter(
            (F.col("n_versions") > 0)
            & (key.isNotNull() | (F.col("problem") == "null_key"))
        )
        .unionByName(overlaps)
    )


def _find_overlapping_starts(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Find the start times whose `n` versions overlap another version of the same key."""
    start = F.col("effective_from")
    end = F.col("effective_to")
    window_kwargs = {
        "keys": [dimension.key],
        "order": [start],
        "block": time_bucket(start, DAY),
    }
    starts = history.groupBy(dimension.key, start).agg(
        F.count("*").alias("n"), F.max(end).alias("effective_to")
    )
    starts = with_running_aggregate(
        starts, "reach", F.max, end, inclusive=False, **window_kwargs
    )
    starts = with_offset_rows(
        starts, values=["effective_from"], offsets={"next": 1}, **window_kwargs
    )
    return starts.filter(
        (F.col("n") > 1)
        | (F.col("reach") >= start)
        | (F.col("next.effective_from") <= end)
    )


def build_change_log(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per column that changed between consecutive versions.

    Conflicting versions with the same start time cannot be ordered and are excluded.
    """
    versions = get_valid_rows(
        validate_keys(history, _with_validity_attributes(dimension), "effective_from")
    )
    versions = with_offset_rows(
        versions,
        keys=[dimension.key],
        order=["effective_from"],
        block=time_bucket("effective_from", DAY),
        values=dimension.attributes,
        offsets={"previous": -1},
    )
    return (
        versions.filter(F.isnotnull("previous"))
        .select(
            dimension.key,
            F.col("effective_from").alias("changed_at"),
            _unpivot_attribute_pairs(F.col("previous"), dimension),
        )
        .filter("differs")
        .drop("differs")
    )


def find_null_mismatches(
    history: DataFrame, snapshot: DataFrame, dimension: Dimension
) -> DataFrame:
    """Find columns that are null in either the current version or a clean snapshot, but not both."""
    current_versions = get_current_versions(history).select(
        dimension.key, "effective_from", F.struct(*dimension.attributes).alias("stored")
    )
    return (
        current_versions.join(snapshot, dimension.key)
        .select(
            dimension.key,
            _unpivot_attribute_pairs(F.col("stored"), dimension),
            "effective_from",
        )
        .filter(F.isnull("old_value") != F.isnull("new_value"))
        .withColumnsRenamed({"old_value": "history_value", "new_value": "source_value"})
        .drop("differs")
    )


def compact_history(
    history: DataFrame, dimension: Dimension
) -> tuple[DataFrame, DataFrame]:
    """Merge overlapping or adjacent versions with equal values. Return invalid rows separately."""
    is_valid = _has_valid_range(dimension)
    merged = merge_spans(
        history.filter(is_valid).withColumn("n_merged", F.lit(1)),
        keys=dimension.columns,
        start="effective_from",
        end="effective_to",
        gap_seconds=1,
        totals={"deleted_flg": F.min, "n_merged": F.sum},
        block=time_bucket("effective_from", DAY),
    )
    return merged.select(*dimension.history_schema.names, "n_merged"), history.filter(
        ~is_valid
    )


def repair_history(
    history: DataFrame, dimension: Dimension
) -> tuple[DataFrame, DataFrame]:
    """Return a history with no overlapping versions per key, and the rejected rows with a `reason`.

    Timestamps are truncated to seconds. Versions with the same start are deduplicated, preferring
    the longest, then a current one, then the lowest attribute values. Each version ends before the
    next starts, and is current if and only if it is open-ended. `repaired` marks the versions whose
    end or flag was changed.
    """
    start = F.col("effective_from")
    end = F.col("effective_to")
    flag = F.col("deleted_flg")
    truncated_bounds = {
        name: F.date_trunc("second", name)
        for name in ("effective_from", "effective_to")
    }
    history = history.select(dimension.history_schema.names).withColumns(
        truncated_bounds
    )
    sort_key = F.struct(
        -F.unix_seconds(end), flag, *nulls_last_sort_keys(*dimension.attributes)
    )
    deduplicated = materialize(
        history.filter(_has_valid_range(dimension))
        .groupBy(dimension.key, start)
        .agg(F.min_by(F.struct(*history.columns), sort_key).alias("version"))
        .select("version.*")
    )
    block = time_bucket(start, DAY)
    with_next = with_offset_rows(
        deduplicated, [dimension.key], [start], block, ["effective_from"], {"next": 1}
    )
    new_end = F.least(end, previous_second(F.col("next.effective_from")))
    new_flag = (new_end != open_end()).cast("int")
    is_repaired = (new_end != end) | (new_flag != flag)
    repairs = {
        "effective_to": new_end,
        "deleted_flg": new_flag,
        "repaired": is_repaired,
    }
    reason = F.when(F.isnull(dimension.key), "null_key").when(
        _has_inverted_range(), "inverted"
    )
    rejected = history.exceptAll(deduplicated).withColumn(
        "reason", reason.otherwise("same_start")
    )
    return with_next.withColumns(repairs).drop("next"), rejected


def _has_inverted_range() -> Column:
    return F.col("effective_to") < F.col("effective_from")


def _has_valid_range(dimension: Dimension) -> Column:
    return F.isnotnull(dimension.key) & ~_has_inverted_range()


def _with_validity_attributes(dimension: Dimension) -> Dimension:
    """Return the dimension with `effective_to` and `deleted_flg` added as attributes."""
    return Dimension(
        dimension.name, schema(dimension.schema, effective_to=TIME, deleted_flg=INT)
    )


def _unpivot_attribute_pairs(old: Column, dimension: Dimension) -> Column:
    """Emit one row per attribute, with its values in the `old` struct and the current row as strings."""

    def build_pair(name: str) -> Column:
        format_value = (
            time_text
            if dimension.schema[name].dataType == TIME
            else lambda value: value
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            format_value(old[name]).alias("old_value"),
            format_value(F.col(name)).alias("new_value"),
            (~old[name].eqNullSafe(F.col(name))).alias("differs"),
        )

    return F.inline(F.array(*[build_pair(name) for name in dimension.attributes]))

"""Build SCD Type 2 dimension history from full snapshots.

A version is valid from `effective_from` to `effective_to`, inclusive. The current version is
open-ended with `deleted_flg` 0. A superseded or deleted version has `deleted_flg` 1 and ends one
second before the timestamp of the batch that closed it. No tombstone rows are written.

By default, transitions to or from null do not count as changes, and the version keeps its
original values. Set `null_safe=True` to track those transitions too.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.functions.clock import (
    batch_timestamp,
    date_array,
    previous_second,
    open_end,
)
from fraudloom.functions.columns import any_of, null_as_false
from fraudloom.operators.joins import lookup, union_by_name
from fraudloom.schemas import Dimension

NEW = "new"
CHANGED = "changed"
DELETED = "deleted"


def is_current() -> Column:
    return F.col("deleted_flg") == 0


def holds_at(time: Column) -> Column:
    """Check whether a version was valid at `time`, even if it has since been closed."""
    return time.between(F.col("effective_from"), F.col("effective_to"))


def get_current_versions(history: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Return versions flagged as current, optionally limited to those valid at `as_of`."""
    current = history.filter(is_current())
    return current if as_of is None else current.filter(holds_at(as_of))


def get_versions_by_batch(
    history: DataFrame, dimension: Dimension, dates: Collection[date]
) -> DataFrame:
    """Return the dimension rows as of each date's batch timestamp."""
    valid_dates = F.filter(
        date_array(dates), lambda day: holds_at(batch_timestamp(day))
    )
    return history.select(
        *dimension.columns, F.explode(valid_dates).alias("batch_date")
    )


def open_versions(rows: DataFrame, dimension: Dimension, batch_ts: Column) -> DataFrame:
    """Convert rows to current versions effective from `batch_ts`."""
    return rows.select(
        batch_ts.alias("effective_from"),
        open_end().alias("effective_to"),
        F.lit(0).alias("deleted_flg"),
        *dimension.columns,
    )


def close_versions(
    history: DataFrame, keys: DataFrame, dimension: Dimension, batch_ts: Column
) -> DataFrame:
    """Close current or open-ended versions of the distinct `keys` one second before `batch_ts`."""
    joined = lookup(
        history, keys.withColumn("_end", previous_second(batch_ts)), [dimension.key]
    )
    should_close = F.col("_end").isNotNull() & (
        is_current() | (F.col("effective_to") == open_end())
    )
    return joined.withColumns(
        {
            "effective_to": F.when(should_close, F.col("_end")).otherwise(
                F.col("effective_to")
            ),
            "deleted_flg": F.when(should_close, 1).otherwise(F.col("deleted_flg")),
        }
    ).drop("_end")


def diff_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    null_safe: bool = False,
) -> DataFrame:
    """Return one row per key that a cleaned snapshot adds, changes or deletes, with its new values.

    A corrupt history may contain multiple current versions of a key. The key has changed if any
    of them differs from the snapshot, so comparing each column's min and max is sufficient.
    """

    def to_comparable(name: str) -> Column:
        # Wrapping the value in a struct makes the comparison null-safe.
        return F.struct(name) if null_safe else F.col(name)

    current_bounds = (
        get_current_versions(history)
        .dropna(subset=dimension.key)
        .groupBy(dimension.key)
        .agg(
            F.struct(
                *[F.min(to_comparable(c)).alias(c) for c in dimension.attributes]
            ).alias("_low"),
            F.struct(
                *[F.max(to_comparable(c)).alias(c) for c in dimension.attributes]
            ).alias("_high"),
        )
    )
    has_changed = any_of(
        to_comparable(name) != F.col(bound)[name]
        for name in dimension.attributes
        for bound in ("_low", "_high")
    )
    change_type = (
        F.when(F.col("_low").isNull(), NEW)
        .when(F.col("_present").isNull(), DELETED)
        .when(has_changed, CHANGED)
    )
    return (
        snapshot.withColumn("_present", F.lit(True))
        .join(current_bounds, dimension.key, "full")
        .select(change_type.alias("change_type"), *dimension.columns)
        .dropna(subset="change_type")
    )


def get_keys_to_close(changes: DataFrame, dimension: Dimension) -> DataFrame:
    return changes.filter(F.col("change_type").isin(CHANGED, DELETED)).select(
        dimension.key
    )


def get_rows_to_open(changes: DataFrame, dimension: Dimension) -> DataFrame:
    return changes.filter(F.col("change_type").isin(NEW, CHANGED)).select(
        dimension.columns
    )


def apply_changes(
    history: DataFrame, changes: DataFrame, dimension: Dimension, batch_ts: Column
) -> DataFrame:
    """Apply the changes from `diff_snapshot` to the history, leaving other rows unchanged."""
    updated = close_versions(
        history, get_keys_to_close(changes, dimension), dimension, batch_ts
    )
    return updated.unionByName(
        open_versions(get_rows_to_open(changes, dimension), dimension, batch_ts)
    )


def build_history(
    snapshots: DataFrame,
    dimension: Dimension,
    dates: Collection[date],
    initial_versions: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Build history from any number of cleaned snapshots in date order, using a single shuffle.

    `dates` lists the snapshot dates; an empty snapshot closes every key. `initial_versions` holds
    the versions open before the first date, one per key. They are included in the result.

    Each key has at most one row per date, so group size is bounded by the number of dates.
    """
    events = _build_change_events(snapshots, dimension, dates, initial_versions)
    timeline = F.array_sort(F.collect_list("event"))
    if not null_safe:
        timeline = _drop_null_only_changes(timeline, dimension)
    next_event_ts = F.get("timeline", F.col("place") + 1)["at"]
    return (
        events.groupBy(dimension.key)
        .agg(timeline.alias("timeline"))
        .select(
            dimension.key, "timeline", F.posexplode("timeline").alias("place", "event")
        )
        .filter(F.col("event.state").isNotNull())
        .select(
            F.col("event.at").alias("effective_from"),
            F.coalesce(previous_second(next_event_ts), open_end()).alias(
                "effective_to"
            ),
            next_event_ts.isNotNull().cast("int").alias("deleted_flg"),
            dimension.key,
            "event.state.*",
        )
    )


def _build_change_events(
    snapshots: DataFrame,
    dimension: Dimension,
    dates: Collection[date],
    initial_versions: DataFrame | None,
) -> DataFrame:
    """Return insert, update and delete events, compared null-safely. Deletes have a null state."""
    snapshot_dates = date_array(dates)
    records = snapshots.withColumns(
        {
            "step": F.array_position(snapshot_dates, F.col("batch_date")),
            "effective_from": batch_timestamp(),
        }
    )
    if initial_versions is not None:
        records = union_by_name(
            [records, initial_versions.withColumn("step", F.lit(0))]
        )
    records = records.select(
        dimension.key,
        "step",
        "effective_from",
        F.struct(*dimension.attributes).alias("state"),
    )

    key_window = Window.partitionBy(dimension.key).orderBy("step")
    step, state = F.col("step"), F.col("state")
    is_unchanged = (F.lag(step).over(key_window) == step - 1) & (
        F.lag(state).over(key_window) == state
    )
    is_deleted_next = F.lead(step, default=len(dates) + 1).over(key_window) > step + 1
    next_batch_ts = batch_timestamp(F.get(snapshot_dates, step.cast("int")))
    events = F.array(
        F.when(F.col("alters"), F.struct(F.col("effective_from").alias("at"), state)),
        F.when(
            F.col("vanishes"),
            F.struct(next_batch_ts.alias("at"), F.lit(None).alias("state")),
        ),
    )
    return (
        records.withColumns(
            {"alters": ~null_as_false(is_unchanged), "vanishes": is_deleted_next}
        )
        .filter(F.col("alters") | F.col("vanishes"))
        .select(dimension.key, F.explode(events).alias("event"))
        .dropna(subset="event")
    )


def _drop_null_only_changes(timeline: Column, dimension: Dimension) -> Column:
    """Drop null-only changes, using a fold to compare each event with the last one retained."""

    def append_if_changed(acc: Column, event: Column) -> Column:
        old_state = F.try_element_at(acc, F.lit(-1))["state"]
        new_state = event["state"]
        has_changed = any_of(
            old_state[name] != new_state[name] for name in dimension.attributes
        )
        should_keep = old_state.isNull() | new_state.isNull() | has_changed
        return F.when(should_keep, F.concat(acc, F.array(event))).otherwise(acc)

    return F.aggregate(timeline, F.slice(timeline, 1, 0), append_if_changed)

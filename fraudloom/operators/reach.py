"""Prefilter stored rows to those that can match an incoming batch, before any shuffle.

Most of a batch falls in a few high-volume hours, but some rows arrive weeks late. The batch's time
ranges are pushed down to the Parquet scan, which skips the rest of a time-sorted table. Low-volume
hours have few enough keys to broadcast, so stored rows in those hours are also filtered by key.
Load cost therefore scales with the batch, with no cutoff for late-arriving data.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.clock import HOUR, time_bucket
from fraudloom.operators.joins import lookup
from fraudloom.operators.sieve import bloom_filter_rows

# Limits on broadcast keys, hours collected to the driver, and time ranges in the scan predicate.
MOST_KEYS = 1_000_000
_MAX_HOURS = 100_000
_MAX_PERIODS = 48
_NULL_HOUR_SENTINEL = -(1 << 40)


def prefilter_by_keys(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], time: str
) -> DataFrame:
    """Return stored rows matching an incoming key, plus a few false positives. `key` includes `time`."""
    target_keys = incoming.select(*key, time_bucket(time, 1).alias("slot"))
    return _prefilter_by_slots(stored, target_keys, time, 1).drop("slot")


def expand_to_adjacent_slots(
    rows: DataFrame, key: str, time: str, width: int, before: int = 1
) -> DataFrame:
    """Emit each row's key with time slots `slot - before` through `slot + 1`, keeping duplicates."""
    slot = time_bucket(time, width)
    return rows.select(
        key, F.explode(F.sequence(slot - before, slot + 1)).alias("slot")
    )


def in_slots(
    stored: DataFrame, slots: DataFrame, time: str, width: int, until: str | None = None
) -> DataFrame:
    """Return exactly the stored rows that fall in `slots` from `expand_to_adjacent_slots`.

    If `until` names an end time column, a row is returned once per matching slot it overlaps.
    Most of a batch's slots are new and have no stored rows, so they are pruned before the shuffle.
    Both inputs are read more than once.
    """
    candidates = _prefilter_by_slots(stored, slots, time, width, until)
    candidate_slots = bloom_filter_rows(slots, candidates, slots.columns).distinct()
    return lookup(candidates, candidate_slots, slots.columns, "semi").drop("slot")


def _prefilter_by_slots(
    stored: DataFrame,
    target_keys: DataFrame,
    time: str,
    width: int,
    until: str | None = None,
) -> DataFrame:
    """Add `slot` and return a superset of the stored rows matching `target_keys` on its columns."""
    slot = time_bucket(time, width)
    if until:
        slot = F.explode(F.sequence(slot, time_bucket(until, width)))
    stored = stored.withColumn("slot", slot)
    hour_sql = f"coalesce(floor(slot * {width} / {HOUR}), {_NULL_HOUR_SENTINEL})"
    agg_exprs = (
        F.count("*").alias("n"),
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
    )
    hourly_stats = (
        target_keys.groupBy(F.expr(hour_sql).alias("hour"))
        .agg(*agg_exprs)
        .take(_MAX_HOURS)
    )
    if len(hourly_stats) == _MAX_HOURS:
        return stored

    periods = [
        (h.first * width, (h.last + 1) * width)
        for h in hourly_stats
        if h.hour != _NULL_HOUR_SENTINEL
    ]
    predicates = [
        f"{until or time} >= timestamp_seconds({start}) AND {time} < timestamp_seconds({end})"
        for start, end in _coalesce_periods(sorted(periods))
    ]
    if len(periods) < len(hourly_stats):
        predicates.append(f"{time} IS NULL")
    else:
        # Filter nulls once: a check per comparison makes the generated code too large to JIT-compile.
        stored = stored.filter(F.isnotnull(time) & F.isnotnull(until or time))
    stored = stored.filter(" OR ".join(predicates) or "false")

    hourly_stats.sort(key=lambda h: h.n)
    hot_hours = [
        h.hour
        for h, key_count in zip(hourly_stats, accumulate(h.n for h in hourly_stats))
        if key_count > MOST_KEYS
    ]
    is_hot_hour = F.expr(f"{hour_sql} IN ({', '.join(map(str, hot_hours)) or 'NULL'})")
    key_hash = F.when(is_hot_hour, 0).otherwise(F.xxhash64(*target_keys.columns))
    target_hashes = F.broadcast(target_keys.select(key_hash.alias("_probe")).distinct())
    return stored.join(target_hashes, key_hash == F.col("_probe"), "semi")


def _coalesce_periods(periods: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted periods into at most `_MAX_PERIODS` ranges, preserving the largest gaps."""
    if len(periods) <= _MAX_PERIODS:
        return periods
    gap_indices = sorted(
        range(1, len(periods)), key=lambda i: periods[i - 1][1] - periods[i][0]
    )
    splits = [0, *sorted(gap_indices[: _MAX_PERIODS - 1]), len(periods)]
    return [
        (periods[start][0], periods[stop - 1][1])
        for start, stop in zip(splits, splits[1:])
    ]

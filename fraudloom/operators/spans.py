"""Merge overlapping or nearby intervals for sessionization, case grouping and version compaction."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.clock import seconds_interval, time_bucket
from fraudloom.functions.columns import null_as_false
from fraudloom.operators.sequences import with_running_aggregate


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_seconds: int,
    totals: Mapping[str, Callable[[str], Column]] | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Transitively merge each key's spans that are at most `gap_seconds` apart (gaps and islands).

    `totals` maps additional columns to aggregates that can be applied in stages, such as `F.sum`.
    Spans starting in the same `gap_seconds`-wide slot always merge, so pre-aggregation reduces
    even a hot key to one row per slot. If a short gap still leaves too many rows, pass a `block`
    derived from the start time to distribute them further.
    """
    agg_exprs = [F.min(start).alias(start), F.max(end).alias(end)]
    agg_exprs += [
        agg_func(name).alias(name) for name, agg_func in (totals or {}).items()
    ]
    window_args = {"keys": keys, "order": [start], "block": block}

    slot_spans = spans.groupBy(
        *keys, time_bucket(start, gap_seconds).alias("_slot")
    ).agg(*agg_exprs)
    with_max_end = with_running_aggregate(
        slot_spans, "_reach", F.max, F.col(end), inclusive=False, **window_args
    )
    is_within_gap = null_as_false(
        F.col(start) <= F.col("_reach") + seconds_interval(gap_seconds)
    )
    with_group_id = with_running_aggregate(
        with_max_end,
        "_chain",
        F.max,
        F.when(~is_within_gap, F.col(start)),
        **window_args
    )
    return with_group_id.groupBy(*keys, "_chain").agg(*agg_exprs).drop("_chain")

"""Rule contexts for point-in-time evaluation of daily batches."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.clock import (
    HOUR,
    batch_timestamp,
    date_array,
    seconds_interval,
)
from fraudloom.operators.batches import filter_batches
from fraudloom.operators.enrich import PER_BATCH, enrich_by_batch
from fraudloom.operators.history import holds_at
from fraudloom.operators.joins import union_by_name
from fraudloom.rules.base import RuleContext
from fraudloom.schemas import Dimension

LOOKBACK_SECONDS = HOUR


def isolated_batches(
    transactions_df: DataFrame,
    blacklist_df: DataFrame,
    histories: Mapping[Dimension, DataFrame],
    dates: Collection[date],
) -> RuleContext:
    """Build a context that limits each batch to its own staged rows and blacklist.

    Resent rows are included. Patterns that span midnight are missed.
    """
    enriched_df = enrich_by_batch(
        filter_batches(transactions_df, dates),
        _filter_histories_as_of(dates, histories),
    )
    return RuleContext(enriched_df, filter_batches(blacklist_df, dates), PER_BATCH)


def batches_with_lookback(
    transactions_df: DataFrame,
    blacklist_df: DataFrame,
    histories: Mapping[Dimension, DataFrame],
    dates: Collection[date],
    lookback_seconds: int = LOOKBACK_SECONDS,
) -> RuleContext:
    """Build a context from the fact tables with a cumulative blacklist and per-batch lookback rows.

    Lookback rows come from earlier batches and are dated no earlier than `lookback_seconds` before
    the batch's day starts. They can complete patterns, but only the batch's own rows raise alerts.
    """
    event_time = F.col("trans_date")
    lookback = seconds_interval(lookback_seconds)
    first_batch_start = F.lit(min(dates, default=date.max)).cast("timestamp")
    recent_df = transactions_df.filter(event_time >= first_batch_start - lookback)
    lookback_df = _replicate_to_later_batches(
        recent_df, dates, until=F.to_date(event_time + lookback)
    )
    combined_df = union_by_name(
        [
            filter_batches(transactions_df, dates).withColumn("is_new", F.lit(True)),
            lookback_df,
        ]
    )
    cumulative_blacklist_df = blacklist_df.filter(
        F.col("batch_date") <= max(dates, default=date.min)
    )
    enriched_df = enrich_by_batch(
        combined_df, _filter_histories_as_of(dates, histories)
    )
    return RuleContext(
        enriched_df, cumulative_blacklist_df, PER_BATCH, "is_new", cumulative=True
    )


def _filter_histories_as_of(
    dates: Collection[date], histories: Mapping[Dimension, DataFrame]
) -> dict[Dimension, DataFrame]:
    """Keep only versions effective at one of the batch timestamps, to avoid shuffling the rest."""
    is_effective = F.exists(
        date_array(dates), lambda day: holds_at(batch_timestamp(day))
    )
    return {
        dimension: history_df.filter(is_effective)
        for dimension, history_df in histories.items()
    }


def _replicate_to_later_batches(
    df: DataFrame, dates: Collection[date], until: Column
) -> DataFrame:
    """Replicate each row to every batch in `dates` after its own, up to and including `until`."""
    batch_date = F.col("batch_date")
    later_dates = F.filter(
        date_array(dates), lambda day: (day > batch_date) & (day <= until)
    )
    return df.filter(until > batch_date).withColumn(
        "batch_date", F.explode(later_dates)
    )

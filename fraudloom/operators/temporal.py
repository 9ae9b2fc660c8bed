"""Temporal joins across the full validity ranges of SCD Type 2 histories.

Histories must be valid: a key's versions never overlap, and at most one starts per day.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.functions.clock import previous_second, timestamp_literal
from fraudloom.operators.history import holds_at
from fraudloom.operators.joins import lookup
from fraudloom.operators.spans import merge_spans
from fraudloom.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS, VALIDITY, Dimension

_FIRST_MOMENT = "0001-01-01 00:00:00"
_LAST_MOMENT = "9999-12-31 23:59:59"


def ownership_timeline(histories: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Return each card's maximal contiguous periods with the same account, client and passport."""
    owner_cols = ["account", "client", "passport_num"]
    periods = _owner_periods_from_histories(
        histories, timedelta(seconds=1)
    ).withColumns(
        {
            "effective_from": F.col("start"),
            "effective_to": previous_second(F.col("stop")),
        }
    )
    merged = merge_spans(
        periods, ["card_num", *owner_cols], "effective_from", "effective_to", 1
    )
    return merged.select("card_num", "effective_from", "effective_to", *owner_cols)


def enrich_at_event_time(
    transactions: DataFrame, histories: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Enrich each transaction with the account, client and terminal valid at its event time.

    The three ownership histories are joined first, so transactions need two joins instead of four.
    """
    event_time = F.col("trans_date")
    owners = _owner_periods_from_histories(histories, timedelta(microseconds=1))
    terminals = histories[TERMINALS].withColumnRenamed("terminal_id", "terminal")
    with_terminals = lookup(
        transactions, terminals, ["terminal"], where=holds_at(event_time)
    )
    is_in_period = (event_time >= F.col("start")) & (event_time < F.col("stop"))
    return lookup(with_terminals, owners, ["card_num"], where=is_in_period).drop(
        "start", "stop", *VALIDITY.names
    )


def owner_periods(
    cards: DataFrame,
    accounts: DataFrame,
    clients: DataFrame,
    resolution: timedelta = timedelta(microseconds=1),
) -> DataFrame:
    """Split card versions at every change to the linked account or client.

    Periods are half-open intervals [`start`, `stop`). `resolution` is the time granularity.
    """

    def to_periods(versions: DataFrame) -> DataFrame:
        stop = (F.col("effective_to") + F.lit(resolution)).alias("stop")
        start = F.col("effective_from").alias("start")
        return versions.select(start, stop, *versions.drop(*VALIDITY.names).columns)

    with_accounts = _temporal_left_join(
        to_periods(cards), to_periods(accounts), "account"
    )
    client_periods = to_periods(clients).withColumnRenamed("client_id", "client")
    return _temporal_left_join(with_accounts, client_periods, "client")


def _owner_periods_from_histories(
    histories: Mapping[Dimension, DataFrame], resolution: timedelta
) -> DataFrame:
    cards, accounts, clients = (
        histories[dimension].select(
            "effective_from", "effective_to", *dimension.columns
        )
        for dimension in (CARDS, ACCOUNTS, CLIENTS)
    )
    return owner_periods(cards, accounts, clients, resolution)


def _temporal_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on `key`, splitting `left` periods at `right` boundaries, with nulls in gaps."""
    overlaps = (F.col("since") < F.col("stop")) & (F.col("start") < F.col("until"))
    return (
        lookup(left, _fill_period_gaps(right, key), [key], where=overlaps)
        .withColumns(
            {"start": F.greatest("start", "since"), "stop": F.least("stop", "until")}
        )
        .select(*left.columns, "values.*")
    )


def _fill_period_gaps(periods: DataFrame, key: str) -> DataFrame:
    """Return each key's periods with a `values` struct, plus surrounding gaps with null `values`."""

    def build_interval(start_col: str, end_col: str, values: Column) -> Column:
        bounds = F.col(start_col).alias("since"), F.col(end_col).alias("until")
        return F.struct(*bounds, values.alias("values"))

    key_window = Window.partitionBy(key).orderBy("start")
    is_first = F.lag("start").over(key_window).isNull()
    intervals = F.array(
        build_interval("gap_from", "start", F.lit(None)),
        build_interval(
            "start", "stop", F.struct(periods.drop(key, "start", "stop").columns)
        ),
        build_interval("stop", "gap_until", F.lit(None)),
    )
    return (
        periods.withColumn(
            "gap_from", F.when(is_first, timestamp_literal(_FIRST_MOMENT))
        )
        .withColumn(
            "gap_until",
            F.coalesce(
                F.lead("start").over(key_window), timestamp_literal(_LAST_MOMENT)
            ),
        )
        .select(key, F.inline(intervals))
        .filter(F.col("since") < F.col("until"))
    )

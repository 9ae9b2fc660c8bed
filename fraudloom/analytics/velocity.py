"""Rolling-window velocity metrics for each card at each transaction timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.functions.clock import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    seconds_interval,
    time_bucket,
)
from fraudloom.functions.columns import is_failed, null_as_false, is_successful
from fraudloom.operators.joins import union_by_name
from fraudloom.schemas import TOTAL, TRANSACTIONS


def compute_card_velocity(transactions: DataFrame) -> DataFrame:
    """Compute rolling 1-hour attempts and 24-hour spend and terminal count per card and timestamp.

    Window bounds are inclusive, and duplicate rows count once. Rows are pre-aggregated by
    timestamp and partitioned by card and day, with the previous day included for lookback. Each
    total is a difference of running sums, so the cost doesn't depend on a window's row count.
    """
    valid_df = transactions.dropna(subset=["card_num", "trans_date"])
    valid_df = valid_df.select(TRANSACTIONS.columns).distinct()
    timestamp_totals = valid_df.groupBy("card_num", "trans_date").agg(
        F.count("*").alias("n"),
        F.count_if(is_failed()).alias("n_failed"),
        F.sum(F.when(is_successful(), F.col("amt"))).alias("spent"),
    )
    time_window = Window.partitionBy("card_num", "day").orderBy("micros")

    def running_sum(column: str, offset_micros: int) -> Column:
        frame = time_window.rangeBetween(Window.unboundedPreceding, -offset_micros)
        return F.zeroifnull(F.sum(column).over(frame))

    def rolling_sum(window_seconds: int, entry_col: str, exit_col: str) -> Column:
        return running_sum(entry_col, 0) - running_sum(
            exit_col, window_seconds * MICROS_PER_SECOND + 1
        )

    return (
        union_by_name(
            [
                _replicate_to_next_day(timestamp_totals),
                _mark_terminal_window_events(valid_df),
            ]
        )
        .withColumn("micros", F.unix_micros("trans_date"))
        .select(
            "card_num",
            "trans_date",
            rolling_sum(HOUR, "n", "n").alias("n_hour"),
            rolling_sum(HOUR, "n_failed", "n_failed").alias("n_failed_hour"),
            rolling_sum(DAY, "spent", "spent").cast(TOTAL).alias("amt_day"),
            rolling_sum(DAY, "terminal_enters", "terminal_leaves").alias(
                "n_terminals_day"
            ),
            (F.isnotnull("n") & _is_own_day()).alias("wanted"),
        )
        .filter("wanted")
        .drop("wanted")
    )


def _is_own_day() -> Column:
    return F.col("day") == time_bucket("trans_date", DAY)


def _replicate_to_next_day(df: DataFrame) -> DataFrame:
    """Explode each row into its own day bucket and the next one."""
    day = time_bucket("trans_date", DAY)
    return df.withColumn("day", F.explode(F.array(day, day + 1)))


def _mark_terminal_window_events(df: DataFrame) -> DataFrame:
    """Mark the visits that add a terminal to a card's rolling window or remove it on expiry.

    Only two visits per terminal matter for a given day: the previous day's last and the current
    day's first. If they are at most 24 hours apart, the terminal stays in the window between them.
    """
    visit_time = F.when(F.isnotnull("terminal"), F.col("trans_date"))
    visits = (
        _replicate_to_next_day(df)
        .groupBy("card_num", "day", "terminal")
        .agg(
            F.max(F.when(~_is_own_day(), visit_time)).alias("last"),
            F.min(F.when(_is_own_day(), visit_time)).alias("first"),
        )
    )
    exits_window = ~null_as_false(
        F.col("first") <= F.col("last") + seconds_interval(DAY)
    )
    events = F.array(
        F.struct(F.col("last").alias("trans_date"), exits_window.alias("leaves")),
        F.struct(
            F.when(exits_window, F.col("first")).alias("trans_date"),
            F.lit(False).alias("leaves"),
        ),
    )
    return (
        visits.select("card_num", "day", F.inline(events))
        .dropna(subset="trans_date")
        .groupBy("card_num", "day", "trans_date")
        .agg(
            F.count("*").alias("terminal_enters"),
            F.count_if("leaves").alias("terminal_leaves"),
        )
    )

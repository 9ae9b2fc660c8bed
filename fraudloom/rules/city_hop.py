"""Detect impossible travel: one person's successful transactions in two cities within a time limit."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.functions.clock import (
    HOUR,
    follows_within,
    seconds_interval,
    time_bucket,
)
from fraudloom.functions.columns import null_as_false, is_successful
from fraudloom.operators.joins import lookup
from fraudloom.operators.sieve import bloom_filter_rows
from fraudloom.rules.base import RuleContext, PatternRule
from fraudloom.rules.labels import CITY_HOP

_LIMITS_PER_SLOT = 12
_PREVIOUS_VISIT_COLUMNS = ("previous_time", "previous_city", "before_stay")


def is_visit() -> Column:
    """Return whether a transaction is successful and has a non-null passport, city and timestamp."""
    has_required_fields = (
        F.isnotnull("passport_num")
        & F.isnotnull("terminal_city")
        & F.isnotnull("trans_date")
    )
    return is_successful() & has_required_fields


@dataclass(frozen=True)
class CityHop(PatternRule):
    """Detect successful transactions for one passport in different cities within the time limit.

    Only the later transaction is flagged. Transactions with the same timestamp are never paired.
    """

    name = "city_hop"
    label = CITY_HOP
    reads = ("oper_result", "trans_date", "passport_num", "terminal_city")
    found_by = ("passport_num", "trans_date")
    limit_seconds: int = HOUR

    def search(self, context: RuleContext) -> DataFrame:
        """Return the passport and timestamp of each city hop, with previous visit details.

        To avoid a self-join, visits are aggregated to one row per person and timestamp, with a
        null city if there are several. The last visit to another city is then the previous row or,
        if that has the same city, the row before the consecutive visits to that city began.

        Windows are partitioned into time buckets that overlap by the limit, which bounds their
        time span even for very active people. Single-city buckets cannot contain a hop and are
        pruned with a Bloom filter, so most visits are never shuffled.
        """
        partition_keys = ["passport_num", *context.scope]
        event_time = F.col("trans_date")
        city = F.col("city")
        min_city = F.min("terminal_city")
        max_city = F.max("terminal_city")
        bucket_seconds = _LIMITS_PER_SLOT * self.limit_seconds
        event_bucket = time_bucket(event_time, bucket_seconds)
        buckets = F.sequence(
            event_bucket,
            time_bucket(
                event_time + seconds_interval(self.limit_seconds), bucket_seconds
            ),
        )
        visit_window = Window.partitionBy(*partition_keys, "slot").orderBy(event_time)
        preceding_window = visit_window.rowsBetween(Window.unboundedPreceding, -1)
        time_before_city_change = F.when(
            ~null_as_false(city == F.col("previous_city")), F.col("previous_time")
        )
        visits_df = context.transactions.filter(is_visit()).withColumn(
            "slot", F.explode(buckets)
        )
        bucket_summary_df = visits_df.groupBy(*partition_keys, "slot").agg(
            (min_city < max_city).alias("moved")
        )
        return (
            bloom_filter_rows(
                visits_df, bucket_summary_df.filter("moved"), [*partition_keys, "slot"]
            )
            .groupBy(*partition_keys, "slot", event_time)
            .agg(F.when(min_city == max_city, min_city).alias("city"))
            .withColumn("previous_time", F.lag(event_time).over(visit_window))
            .withColumn("previous_city", F.lag(city).over(visit_window))
            .withColumn(
                "before_stay", F.max(time_before_city_change).over(preceding_window)
            )
            .filter(F.col("slot") == event_bucket)
            .filter(
                follows_within(
                    _last_time_in_other_city(city), event_time, self.limit_seconds
                )
            )
            .select(*partition_keys, event_time, *_PREVIOUS_VISIT_COLUMNS)
        )

    def flag(self, df: DataFrame, matches_df: DataFrame) -> DataFrame:
        """Add the flag and, for flagged rows, the last time in another city as `seen_elsewhere`."""
        join_keys = [
            name for name in matches_df.columns if name not in _PREVIOUS_VISIT_COLUMNS
        ]
        other_city_time = _last_time_in_other_city(F.col("terminal_city"))
        is_city_hop = null_as_false(
            is_visit()
            & follows_within(other_city_time, F.col("trans_date"), self.limit_seconds)
        )
        output_columns = {
            self.name: is_city_hop,
            "seen_elsewhere": F.when(is_city_hop, other_city_time),
        }
        return (
            lookup(df, matches_df, join_keys)
            .withColumns(output_columns)
            .drop(*_PREVIOUS_VISIT_COLUMNS)
        )


def _last_time_in_other_city(city: Column) -> Column:
    is_same_city = city == F.col("previous_city")
    return F.when(is_same_city, F.col("before_stay")).otherwise(F.col("previous_time"))

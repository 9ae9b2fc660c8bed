"""Summarize, prioritize and group fraud report alerts into cases for investigators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.functions.clock import DAY
from fraudloom.operators.joins import union_by_name
from fraudloom.operators.spans import merge_spans
from fraudloom.schemas import ALERT


def build_daily_summary(alerts: DataFrame) -> DataFrame:
    """Count alerts, passports, passports new to the label and rolling 7-day alerts per day and label."""
    day = F.col("event_day")
    first_day = F.min(day).over(Window.partitionBy("event_type", "passport"))
    rolling_window = (
        Window.partitionBy("event_type").orderBy(F.unix_date(day)).rangeBetween(-6, 0)
    )
    return (
        alerts.dropna(subset="event_dt")
        .groupBy(F.to_date("event_dt").alias("event_day"), "event_type", "passport")
        .count()
        .withColumn("is_new", F.isnotnull("passport") & (day == first_day))
        .groupBy(day, "event_type")
        .agg(
            F.sum("count").alias("n_alerts"),
            F.count("passport").alias("n_passports"),
            F.count_if("is_new").alias("n_new_passports"),
        )
        .withColumn("n_alerts_7d", F.sum("n_alerts").over(rolling_window))
    )


def rank_top_offenders(alerts: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank the top passports by distinct label count, then by alert count.

    Each task computes a local top-N, so only the final `top_n` rows are ranked in a single partition.
    """
    sort_keys = [F.desc("n_labels"), F.desc("n_alerts"), F.asc("passport")]
    return (
        alerts.dropna(subset="passport")
        .groupBy("passport")
        .agg(
            F.count_distinct("event_type").alias("n_labels"),
            F.count("*").alias("n_alerts"),
            F.min("event_dt").alias("first_event"),
            F.max("event_dt").alias("last_event"),
        )
        .orderBy(*sort_keys)
        .limit(top_n)
        .select(F.row_number().over(Window.orderBy(*sort_keys)).alias("place"), "*")
    )


def sessionize_alerts(alerts: DataFrame, gap_seconds: int = DAY) -> DataFrame:
    """Sessionize each passport's alerts into cases that close after an inactivity gap."""

    def collect_labels(column: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_set(column))))

    spans = alerts.dropna(subset=["passport", "event_dt"]).select(
        "passport",
        F.col("event_dt").alias("opened_at"),
        F.col("event_dt").alias("closed_at"),
        F.lit(1).alias("n_alerts"),
        F.array("event_type").alias("event_types"),
    )
    aggregations = {"n_alerts": F.sum, "event_types": collect_labels}
    cases = merge_spans(
        spans, ["passport"], "opened_at", "closed_at", gap_seconds, aggregations
    )
    return cases.withColumn("event_types", F.array_join("event_types", "|"))


def sample_by_label(
    alerts: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample alerts uniformly within each label. Deterministic for the same alerts and seed.

    The sample is the alerts with the smallest hashes. Spark applies the limit in each task before
    the shuffle, so no single task has to collect all of a label's alerts.
    """
    row_hash = F.xxhash64(F.lit(seed), *ALERT.names)
    sample_window = Window.partitionBy("event_type").orderBy(row_hash, *ALERT.names)
    label_counts = alerts.groupBy("event_type").agg(F.count("*").alias("n_alerts"))
    return (
        alerts.withColumn("draw_no", F.row_number().over(sample_window))
        .filter(F.col("draw_no") <= sample_size)
        .join(label_counts, "event_type")
        .select(
            "event_type", "draw_no", "event_dt", "passport", "fio", "phone", "n_alerts"
        )
    )


def diff_backfill(backfill: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the alerts found in either the full backfill or the daily report, but not both."""
    reports = {"backfill": backfill.drop("report_dt"), "daily": daily}
    in_daily = F.col("side") == "daily"
    found_in = F.when(F.every(in_daily), "daily").when(F.every(~in_daily), "backfill")
    return (
        union_by_name(
            df.withColumn("side", F.lit(side)) for side, df in reports.items()
        )
        .groupBy("event_dt", "passport", "event_type")
        .agg(found_in.alias("found_in"), F.min("report_dt").alias("first_report_dt"))
        .dropna(subset="found_in")
    )

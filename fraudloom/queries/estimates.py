"""Approximate queries using sketches and Bloom filters, for when exact results cost too much."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.analytics import bloom, sketches
from fraudloom.operators.joins import mark_matches
from fraudloom.queries.bank import Bank
from fraudloom.schemas import CLIENTS
from fraudloom.storage.scratch import new_application_scratch_path, only_result
from fraudloom.storage.table import Table


def approx_distinct_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and overall distinct cards per terminal from persisted daily sketches."""
    daily_sketches = sketches.build_card_sketches(Bank(spark, folder).transactions())
    return sketches.estimate_distinct_cards(
        _store_summary(daily_sketches, "card-sketches")
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate amount quantiles per day and operation type, for setting rule thresholds."""
    return sketches.estimate_amount_quantiles(Bank(spark, folder).transactions())


@only_result
def approx_heavy_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: cards with a disproportionate share of all transactions."""
    return sketches.find_heavy_hitter_cards(Bank(spark, folder).transactions())


def approx_blacklist_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Screen all client passports with a persisted Bloom filter, then verify the candidates."""
    bank = Bank(spark, folder)
    blacklist = bank.blacklist().select("passport_num").distinct()
    bloom_filter = _store_summary(
        bloom.build_bloom_filter(blacklist, "passport_num"), "blacklist-filter"
    )
    passports = bank.deliveries(CLIENTS).select("passport_num")
    candidates = bloom.apply_bloom_filter(
        passports, "passport_num", bloom_filter
    ).distinct()
    return mark_matches(candidates, blacklist, "listed")


def _store_summary(summary: DataFrame, name: str) -> DataFrame:
    table = Table(
        summary.sparkSession,
        new_application_scratch_path(summary.sparkSession, name),
        summary.schema,
    )
    table.replace(summary)
    return table.read()

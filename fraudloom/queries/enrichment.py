"""Queries that join transactions to cards, accounts, clients and terminals."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.analytics.quality import find_orphan_keys
from fraudloom.operators import temporal
from fraudloom.operators.enrich import build_client_profiles
from fraudloom.plans.exports import export_journal, store_enriched
from fraudloom.queries.bank import HANDOVER_TIMESTAMP, Bank, cast_to_string
from fraudloom.schemas import DIMENSIONS, SOURCE_DIMENSIONS
from fraudloom.storage.scratch import new_application_scratch_path


def client_profile(
    spark: SparkSession, folder: str, as_of: str = HANDOVER_TIMESTAMP
) -> DataFrame:
    """Return the legacy history's current clients with the columns needed for enrichment."""
    profiles = build_client_profiles(Bank(spark, folder).inherited_clients(as_of))
    return cast_to_string(profiles, "passport_valid_to")


def full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full name shown in the report for each client in `client_profile`."""
    return client_profile(spark, folder).select("client_id", "fio")


def default_open_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the passport expiry of each client in `client_profile`, defaulting to `OPEN_END`."""
    return client_profile(spark, folder).select(
        "client_id", "passport_num", "passport_valid_to"
    )


def card_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Return every current card with its account and client."""
    return cast_to_string(Bank(spark, folder).owners(), "passport_valid_to")


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the transactions with their current card, account, client and terminal."""
    table = store_enriched(
        Bank(spark, folder).enriched(), new_application_scratch_path(spark, "exports")
    )
    return cast_to_string(table.read(), "passport_valid_to")


def enrich_at_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each transaction with the card owner and terminal city as of its event time."""
    bank = Bank(spark, folder)
    transaction_columns = ["trans_id", "trans_date", "card_num", "terminal"]
    dimension_columns = [
        "account",
        "valid_to",
        "client",
        "passport_num",
        "phone",
        "terminal_city",
    ]
    enriched = temporal.enrich_at_event_time(bank.transactions(), bank.histories())
    return enriched.select(*transaction_columns, *dimension_columns)


def card_ownership_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals during which each card's account, client and passport were unchanged."""
    timeline = temporal.ownership_timeline(
        Bank(spark, folder).histories(SOURCE_DIMENSIONS)
    )
    return cast_to_string(timeline, "effective_to")


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphaned foreign keys.

    They leave transactions without an owner or a city, so the rules miss those transactions.
    """
    bank = Bank(spark, folder)
    return find_orphan_keys(
        bank.transactions(), {d: bank.current(d) for d in DIMENSIONS}
    )


def order_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Export all enriched transactions as a single journal, numbered in event-time order."""
    return export_journal(
        Bank(spark, folder).enriched(), new_application_scratch_path(spark, "journal")
    )

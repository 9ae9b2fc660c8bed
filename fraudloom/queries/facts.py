"""Queries that load the two fact tables and run data quality checks on their input batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.analytics import quality
from fraudloom.analytics.blacklist import diff_deliveries
from fraudloom.operators.batches import latest_date
from fraudloom.operators.facts import filter_new_rows
from fraudloom.plans.facts import UpsertFactTable, FactTable
from fraudloom.queries.bank import Bank
from fraudloom.schemas import BLACKLIST, TRANSACTIONS, Fact
from fraudloom.storage.scratch import new_application_scratch_path, only_result


def fact_transactions_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append each transaction batch to the fact table, skipping existing keys."""
    return _load_fact_table(spark, folder, TRANSACTIONS)


def fact_blacklist_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append each blacklist batch to the fact table, skipping existing entries."""
    return _load_fact_table(spark, folder, BLACKLIST)


@only_result
def fact_unseen_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of the latest transaction batch that a load would append."""
    transactions = Bank(spark, folder).transactions()
    is_latest = F.col("batch_date") == latest_date(transactions)
    return filter_new_rows(
        transactions.filter(is_latest), TRANSACTIONS, transactions.filter(~is_latest)
    )


def fact_corrections_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert transactions so that a resent, corrected row replaces the stored one."""
    table = UpsertFactTable(
        spark, new_application_scratch_path(spark, "facts"), TRANSACTIONS
    )
    table.merge(Bank(spark, folder).transactions())
    return table.read()


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staged and appended rows for each transaction batch, and count late arrivals."""
    return quality.reconcile_deliveries(Bank(spark, folder).transactions())


def transaction_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs shared by conflicting rows, which a load may skip and the rules flag together."""
    return quality.find_id_conflicts(Bank(spark, folder).transactions())


def staging_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column per batch: null count, distinct count and top value frequency."""
    return quality.profile_columns(
        Bank(spark, folder).transactions(), TRANSACTIONS.columns
    )


def blacklist_delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries added or withdrawn in each blacklist batch."""
    return diff_deliveries(Bank(spark, folder).blacklist())


def _load_fact_table(spark: SparkSession, folder: str, fact: Fact) -> DataFrame:
    table = FactTable(spark, new_application_scratch_path(spark, "facts"), fact)
    table.load(Bank(spark, folder).deliveries(fact))
    return table.read()

"""Tests for incremental fact table loads across multiple runs."""

from pyspark.sql import functions as F

from fraudloom.operators.batches import filter_batches
from fraudloom.plans.facts import UpsertFactTable, FactTable
from fraudloom.queries import facts_sql
from fraudloom.schemas import TRANSACTIONS
from fraudloom.sources.tables import BankTables
from tests.support.rows import assert_matches_sql, to_multiset, day


def deliveries(spark, bank_dir: str, *day_indices: int):
    return filter_batches(
        BankTables(spark, bank_dir).transactions(), [day(n) for n in day_indices]
    )


def test_incremental_load_skips_existing_keys_and_is_idempotent(
    spark, awkward_bank, tmp_path
):
    for day_indices in [(0,), (1, 2), (0, 2), (2, 3, 4, 5)]:
        table = FactTable(spark, str(tmp_path), TRANSACTIONS)
        table.load(deliveries(spark, awkward_bank, *day_indices))
    assert table.table.version == 3
    table.apply(deliveries(spark, awkward_bank, 1), [day(1)])
    assert_matches_sql(table.read(), facts_sql.TRANSACTION_FACTS, awkward_bank)


def test_upsert_keeps_latest_batch_regardless_of_merge_order(
    spark, awkward_bank, tmp_path
):
    for day_indices in [(1, 2), (3, 4, 5), (0, 2)]:
        table = UpsertFactTable(spark, str(tmp_path), TRANSACTIONS)
        table.merge(deliveries(spark, awkward_bank, *day_indices))
    assert_matches_sql(table.read(), facts_sql.CORRECTED_FACTS, awkward_bank)
    transactions_df = BankTables(spark, awkward_bank).transactions()
    null_key_df = transactions_df.filter(F.isnull("trans_id") | F.isnull("trans_date"))
    assert to_multiset(table.quarantine.read()) == to_multiset(null_key_df)

"""Tests for incremental updates to the report table across multiple runs."""

from pyspark.sql import functions as F

from fraudloom.operators.batches import filter_batches
from fraudloom.plans.reports import ReportTable
from fraudloom.queries.bank import Bank
from fraudloom.queries.reports_sql import DAILY_FRAUD_REPORT
from fraudloom.rules.daily import isolated_batches
from fraudloom.storage.scratch import materialize
from tests.support.rows import assert_matches_sql, day


def test_report_batches_are_deferred_appended_once_and_cleared(
    spark, awkward_bank, tmp_path
):
    bank = Bank(spark, awkward_bank)
    transactions_df = bank.transactions()
    blacklist_df = bank.blacklist()
    histories = {
        dimension: materialize(df) for dimension, df in bank.histories().items()
    }
    report = ReportTable(spark, str(tmp_path))

    partial_blacklist_df = filter_batches(blacklist_df, [day(0), day(1), day(2)])
    assert report.append_ready(transactions_df, partial_blacklist_df, histories) == [
        day(3),
        day(4),
        day(5),
    ]
    for _ in range(2):
        assert report.append_ready(transactions_df, blacklist_df, histories) == [day(4)]
    assert report.table.version == 2
    assert_matches_sql(report.read(), DAILY_FRAUD_REPORT, awkward_bank)

    assert day(2) in report.table.partitions
    empty_df = transactions_df.filter(F.lit(False))
    report.replace(
        isolated_batches(empty_df, blacklist_df, histories, [day(2)]), [day(2)]
    )
    remaining_days_sql = f"FROM ({DAILY_FRAUD_REPORT}) WHERE report_dt <> '{day(3)}'"
    assert_matches_sql(report.read(), remaining_days_sql, awkward_bank)

"""Tests for per-task memory usage on synthetic data with a skewed card key Spark does not split."""

from decimal import Decimal

import pytest

from fraudloom.queries import facts, rules, rules_sql
from fraudloom.queries.bank import Bank
from tests.support.meter import metered
from tests.support.rows import assert_matches_sql, at, day, settings_of, write_bank

ROW_COUNT = 200_000
# Lower bound on the size of a transaction row in any sort or hash table.
ROW_BYTES = 64

TASK_SIZE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def write_single_card_bank(bank_dir, transactions) -> str:
    return write_bank(
        bank_dir,
        card_transactions=[
            (
                trans_id,
                timestamp,
                Decimal(amt),
                "card",
                "PAYMENT",
                result,
                "shop",
                day(0),
            )
            for trans_id, timestamp, amt, result in transactions
        ],
        card_snapshots=[("card", "account", day(0))],
        account_snapshots=[("account", None, "client", day(0))],
        client_snapshots=[
            {"client_id": "client", "passport_num": "1", "batch_date": day(0)}
        ],
    )


@pytest.fixture(scope="module")
def burst(tmp_path_factory) -> str:
    """Write a few minutes of transactions with decreasing amounts; every 1,000th succeeds."""
    transactions = [
        (f"{n:011}", at(n / 1000), ROW_COUNT - n, "REJECT" if n % 1000 else "SUCCESS")
        for n in range(1, ROW_COUNT + 1)
    ]
    return write_single_card_bank(tmp_path_factory.mktemp("burst"), transactions)


def measure_max_task_bytes(
    spark, query, bank_dir, expected_count, extra_conf=None
) -> int:
    with settings_of(spark, TASK_SIZE_CONF | (extra_conf or {})), metered(
        spark
    ) as metrics:
        assert query(spark, bank_dir).count() == expected_count
    return metrics.most_bytes_in_a_task


def test_condition_flags_splits_skewed_key_across_tasks(spark, burst):
    assert (
        0
        < measure_max_task_bytes(spark, rules.condition_flags, burst, ROW_COUNT - 2)
        < ROW_BYTES * ROW_COUNT
    )


def test_duplicates_are_counted_separately_across_blocks(spark, tmp_path):
    transactions = [
        ("a", at(0), 3, "REJECT"),
        ("b", at(1), 2, "REJECT"),
        (None, None, 1, None),
    ]
    bank_dir = write_single_card_bank(
        tmp_path, [*transactions * 1500, ("c", at(2), 1, "SUCCESS")]
    )
    result_df = rules.next_two_transactions(spark, bank_dir)
    assert_matches_sql(result_df, rules_sql.NEXT_TWO_TRANSACTIONS, bank_dir)


def test_elapsed_time_sorts_narrower_rows_than_next_two_transactions(spark, burst):
    single_partition_conf = {"spark.sql.shuffle.partitions": "1"}
    baseline_bytes = measure_max_task_bytes(
        spark, rules.next_two_transactions, burst, ROW_COUNT, single_partition_conf
    )
    assert (
        0
        < measure_max_task_bytes(
            spark, rules.elapsed_time, burst, ROW_COUNT, single_partition_conf
        )
        < 0.9 * baseline_bytes
    )


def test_cardholder_join_avoids_sorting_skewed_key(spark, burst):
    peak_bytes = measure_max_task_bytes(
        spark, rules.next_two_transactions, burst, ROW_COUNT, NO_BROADCAST_CONF
    )
    assert 0 < peak_bytes < ROW_BYTES * ROW_COUNT


def test_column_profile_uses_no_more_memory_than_grouping_by_widest_column(
    spark, burst
):
    def count_by_id(spark, bank_dir):
        return (
            Bank(spark, bank_dir)
            .transactions()
            .groupBy("batch_date", "trans_id")
            .count()
        )

    peak_bytes = {}
    for query in (count_by_id, facts.staging_column_profile):
        with settings_of(spark, TASK_SIZE_CONF), metered(spark) as metrics:
            query(spark, burst).write.save(format="noop", mode="append")
        peak_bytes[query] = metrics.most_bytes_in_a_task
    assert 0 < peak_bytes[facts.staging_column_profile] <= peak_bytes[count_by_id]


def test_probing_candidates_are_split_across_tasks(spark, burst):
    peak_bytes = measure_max_task_bytes(
        spark, rules.fraud_amount_probing, burst, ROW_COUNT // 1000
    )
    assert 0 < peak_bytes < ROW_BYTES * ROW_COUNT


def test_skewed_time_bucket_is_not_sorted_in_one_task(spark, burst):
    peak_bytes = measure_max_task_bytes(
        spark, rules.probe_semi_join, burst, ROW_COUNT // 1000, NO_BROADCAST_CONF
    )
    assert 0 < peak_bytes < ROW_BYTES * ROW_COUNT

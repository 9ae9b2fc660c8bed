"""Tests for end-to-end query shuffle cost on synthetic data when no table can be broadcast."""

import re
from decimal import Decimal

import pytest

from fraudloom import session
from fraudloom.models.client_matching import MATCH_KEYS, match_clients
from fraudloom.operators.reach import prefilter_by_keys
from fraudloom.plans.warehouse import Warehouse
from fraudloom.queries import facts, investigations, models, reports, rules, streams
from fraudloom.queries.bank import Bank
from fraudloom.rules.daily import isolated_batches
from fraudloom.schemas import CLIENTS
from fraudloom.sources.systems import ExportedSnapshots
from tests.support.meter import metered
from tests.support.rows import at, to_multiset, day, settings_of, write_bank

ROWS, CARDS, DAYS = 18_000, 150, 3
JIT_METHOD_SIZE_LIMIT = 8000

# Maximum number of rows each query may shuffle per input transaction.
SHUFFLE_BUDGETS = {
    reports.sql_rulebook_report: 5,
    reports.report_backfill_diff: 5,
    reports.daily_report_with_lookback: 4,
    investigations.rule_threshold_sweep: 3,
    rules.flagged_transactions: 3,
    reports.alert_projection: 3,
    streams.stream_amount_probing: 5,
    reports.daily_fraud_report: 3,
    streams.stream_card_sessions: 5,
    rules.fraud_amount_probing: 2,
    rules.probe_semi_join: 2,
    streams.stream_city_hop: 3,
}
# These queries must scale task count with table size, even with few shuffle partitions configured.
DISTRIBUTED_QUERIES = [
    models.unusual_sequence_detection,
    rules.condition_flags,
    rules.elapsed_time,
    rules.next_two_transactions,
    facts.staging_column_profile,
    rules.city_hop_routes,
]


@pytest.fixture(scope="module")
def quiet_bank(tmp_path_factory) -> str:
    """Write local payments with one city hop, one probing attack and two late-blacklisted passports."""

    def make_payment(n: int) -> tuple:
        timestamp = at(n * DAYS * 86400 // ROWS)
        terminal = "abroad" if n == ROWS // 2 else "home"
        return (
            str(n),
            timestamp,
            Decimal(n),
            str(n % CARDS),
            "PAYMENT",
            "SUCCESS",
            terminal,
            timestamp.date(),
        )

    probing_rows = [
        (f"probe {n}", at(n), Decimal(9 - n), "0", "PAYMENT", result, "home", day(0))
        for n, result in enumerate(["REJECT", "REJECT", "SUCCESS"], 1)
    ]
    batch_dates = [day(offset) for offset in range(DAYS)]
    keys = [(str(index), date) for index in range(CARDS) for date in batch_dates]
    backdated_entry = (at(-3600, days=DAYS - 1), "2", batch_dates[-1])
    return write_bank(
        tmp_path_factory.mktemp("quiet"),
        card_transactions=[*probing_rows, *map(make_payment, range(ROWS))],
        passport_blacklist=[
            backdated_entry,
            *[(at(-3600, days=DAYS), "1", date) for date in batch_dates],
        ],
        terminal_snapshots=[
            (t, "POS", t, None, date)
            for t in ("home", "abroad")
            for date in batch_dates
        ],
        card_snapshots=[(key, key, date) for key, date in keys],
        account_snapshots=[(key, None, key, date) for key, date in keys],
        client_snapshots=[
            {"client_id": k, "passport_num": k, "batch_date": d} for k, d in keys
        ],
    )


@pytest.mark.parametrize("query", DISTRIBUTED_QUERIES)
def test_task_count_scales_with_table_size(spark, quiet_bank, monkeypatch, query):
    monkeypatch.setattr(session, "_TABLE_BYTES_PER_PARTITION", 32 << 10, raising=False)
    conf_overrides = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    }
    with settings_of(spark, conf_overrides), metered(spark) as metrics:
        assert query(spark, quiet_bank).collect()
    assert 0 < metrics.most_rows_in_a_task < ROWS / 2


def test_cluster_defaults_to_small_partitions_unless_overridden(
    spark, quiet_bank, monkeypatch
):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    cluster_spark = spark.newSession()
    cluster_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "5m")
    Bank(cluster_spark, quiet_bank).transactions()
    assert (
        cluster_spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        == "5m"
    )
    assert (
        cluster_spark.conf.get(
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
        )
        == "16m"
    )
    assert cluster_spark.conf.get("spark.sql.files.maxPartitionBytes") == "16m"


def test_history_shuffles_snapshots_once(spark, quiet_bank):
    history_df = Bank(spark, quiet_bank).history(CLIENTS)
    with metered(spark) as metrics:
        assert len(history_df.collect()) == CARDS
    assert metrics.rows_shuffled == CARDS * DAYS


def test_source_snapshots_are_staged_without_shuffle(spark, quiet_bank, tmp_path):
    bank = Bank(spark, quiet_bank)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.progress.note({CLIENTS.name: [day(offset) for offset in range(DAYS)]})
    with metered(spark) as metrics:
        warehouse.stage(bank.landing(), ExportedSnapshots(bank))
    assert metrics.rows_shuffled < CARDS
    assert warehouse.copies[CLIENTS].read().count() == CARDS * DAYS


def test_unique_match_keys_are_not_shuffled(spark):
    n_clients = 2000
    clients_df = spark.range(n_clients).selectExpr(
        *[f"string(id) AS {name}" for name in ("client_id", "passport_num", "phone")],
        *[f"'a' AS {name}" for name in ("last_name", "first_name", "patronymic")],
        "timestamp_seconds(id * 86400) AS date_of_birth",
    )
    with metered(spark) as metrics:
        assert {row.n_clients for row in match_clients(clients_df).collect()} == {1}
    assert metrics.rows_shuffled < len(MATCH_KEYS) * n_clients


def test_unchanged_card_owners_are_not_reshuffled_per_batch(spark, tmp_path):
    batch_dates = [day(offset) for offset in range(30)]
    keys = [(str(index), date) for index in range(CARDS) for date in batch_dates]
    bank_path = write_bank(
        tmp_path,
        card_transactions=[{"card_num": key, "batch_date": date} for key, date in keys],
        card_snapshots=[(key, key, date) for key, date in keys],
        account_snapshots=[(key, None, key, date) for key, date in keys],
        client_snapshots=[
            {"client_id": k, "passport_num": k, "batch_date": d} for k, d in keys
        ],
    )
    bank = Bank(spark, bank_path)
    histories = bank.stored_histories()
    context = isolated_batches(
        bank.transactions(), bank.blacklist(), histories, batch_dates
    )
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), metered(
        spark
    ) as metrics:
        assert to_multiset(
            context.transactions.select("passport_num", "batch_date")
        ) == to_multiset(keys)
    assert metrics.rows_shuffled < 3 * len(keys)


def test_city_hop_stream_writes_events_only_to_input_dir_and_log(spark, quiet_bank):
    with metered(spark) as metrics:
        assert streams.stream_city_hop(spark, quiet_bank).collect()
    assert 2 * ROWS < metrics.rows_written < 2.5 * ROWS


def test_prefilter_with_many_time_ranges_stays_under_jit_limit(
    spark, quiet_bank, capsys
):
    stored_df = Bank(spark, quiet_bank).transactions().select("card_num", "trans_date")
    filtered_df = prefilter_by_keys(
        stored_df, stored_df, stored_df.columns, "trans_date"
    )
    with settings_of(spark, {"spark.sql.adaptive.enabled": "false"}):
        filtered_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT / 2

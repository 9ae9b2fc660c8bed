"""Tests for data skew handling when one key holds a third of all rows and broadcasts are disabled."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.analytics import attempts, clients, terminals, travel, velocity
from fraudloom.operators.joins import lookup
from fraudloom.operators.reach import prefilter_by_keys
from fraudloom.plans.exports import export_journal
from fraudloom.queries import enrichment, feeds, rules
from fraudloom.queries.bank import Bank
from fraudloom.rules.probing import with_adjacent_attempts
from fraudloom.schemas import CLIENTS
from fraudloom.sources.landing import open_landing
from fraudloom.sources.tables import BankTables
from fraudloom.storage.scratch import materialize
from tests.support.files import write_landing_files, make_transaction_file
from tests.support.meter import metered
from tests.support.rows import at, make_df, settings_of

ROW_COUNT = 240_000


@pytest.fixture
def scaled_down(spark):
    """Lower the size thresholds so Spark plans the test data as it would terabytes of input."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with settings_of(spark, conf_overrides):
        yield spark


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_lookup_splits_hot_key_that_skews_plain_join(scaled_down, hot_key):
    skewed_df = scaled_down.range(ROW_COUNT, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot_key}, string(id % 5000)) AS key", "id"
    )
    lookup_df = skewed_df.groupBy("key").agg(F.max("id").alias("last"))
    both_sides_filter = "last IS NULL OR id <= last"
    assert (
        get_max_partition_fraction(
            skewed_df.join(lookup_df, "key", "left").filter(both_sides_filter)
        )
        > 1 / 3
    )
    assert (
        get_max_partition_fraction(
            lookup(skewed_df, lookup_df, ["key"]).filter(both_sides_filter)
        )
        < 0.1
    )


def test_risk_propagation_does_not_reshuffle_edges(scaled_down, monkeypatch):
    monkeypatch.setattr(terminals, "_EDGES_PER_SALT", 150)
    n_edges = 400 * 200
    transactions_df = scaled_down.range(n_edges).selectExpr(
        "string(id) AS trans_id",
        "timestamp_seconds(id) AS trans_date",
        "string(id % 400) AS card_num",
        "string(id div 400) AS terminal",
    )
    reviews_df = transactions_df.filter("trans_id = '0'").selectExpr(
        "1 AS review_id",
        "trans_id",
        "trans_date",
        "trans_date AS reviewed_at",
        "1 AS is_fraud",
    )
    rows_shuffled = {}
    for iterations in (1, 2):
        with metered(scaled_down) as metrics:
            scores = terminals.propagate_risk(
                transactions_df, reviews_df, iterations
            ).collect()
        rows_shuffled[iterations] = metrics.rows_shuffled
    assert rows_shuffled[2] - rows_shuffled[1] < n_edges / 2
    # Every card is used at every terminal, and exactly one card has confirmed fraud.
    expected = [0.85 / 400] * 399 + [1 / 400] * 200 + [0.15 + 0.85 / 400]
    assert sorted(row.score for row in scores) == pytest.approx(expected)


def test_journal_export_splits_duplicate_rows_across_files_in_name_order(
    scaled_down, tmp_path
):
    string_columns = (
        "trans_id",
        "card_num",
        "terminal",
        "passport_num",
        "terminal_city",
    )
    skewed_df = scaled_down.range(ROW_COUNT).selectExpr(
        "timestamp_seconds(if(id % 3 = 0, 1000, id)) AS trans_date",
        "1 AS amt",
        *[f"'x' AS {name}" for name in string_columns],
    )
    file_stats = (
        export_journal(skewed_df, f"{tmp_path}/journal")
        .groupBy("_metadata.file_path")
        .agg(
            F.min("seq_no").alias("first"),
            F.max("seq_no").alias("last"),
            F.count("*").alias("n"),
        )
        .orderBy("file_path")
        .collect()
    )
    assert [file.first for file in file_stats] == [
        1,
        *[file.last + 1 for file in file_stats[:-1]],
    ]
    assert file_stats[-1].last == ROW_COUNT
    assert all(
        file.n == file.last - file.first + 1 < 0.1 * ROW_COUNT for file in file_stats
    )


@pytest.mark.parametrize("hot_seconds", [1, 60])
def test_skewed_timestamps_are_split_and_only_boundary_rows_are_reshuffled(
    scaled_down, hot_seconds
):
    skewed_df = scaled_down.range(ROW_COUNT).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 500)) AS passport_num",
        "lpad(id, 11, '0') AS trans_id",
        f"timestamp_seconds(if(id % 3 = 0, 43200 + id div 3 % {hot_seconds}, id)) AS trans_date",
        "1 AS amt",
        "'SUCCESS' AS oper_result",
    )
    result_df = with_adjacent_attempts(
        materialize(skewed_df), {"next": 1}, where=F.isnull("next.amt")
    )
    with metered(scaled_down) as metrics:
        result_df = materialize(result_df)
    assert (
        metrics.most_rows_in_a_task < 0.1 * ROW_COUNT
        and ROW_COUNT <= metrics.rows_shuffled < 1.1 * ROW_COUNT
    )
    assert result_df.count() == 501


def test_prefilter_pushes_time_ranges_down_to_scan(spark, awkward_bank, capsys):
    stored_df = BankTables(spark, awkward_bank).transactions()
    incoming_df = make_df(spark, [(at(days=3),), (None,)], "trans_date timestamp")
    plan = get_query_plan(
        prefilter_by_keys(stored_df, incoming_df, ["trans_date"], "trans_date"), capsys
    )
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(trans_date,2024-03-01 00:00:00"
        in plan
    )


def test_headers_are_dropped_without_shuffling_lines(spark, tmp_path):
    content = make_transaction_file(
        *[f"{trans_id};;;;;;" for trans_id in range(15_000)]
    )
    files = {f"{office}/transactions_01012024.txt": content for office in "abc"}
    with metered(spark) as metrics:
        assert (
            open_landing(spark, write_landing_files(tmp_path, files))
            .transaction_lines()
            .count()
            == 45_000
        )
    assert metrics.rows_shuffled < 100


def test_lines_are_repartitioned_then_split_once(spark, awkward_bank, capsys):
    plan = get_query_plan(feeds.scan_transactions_csv(spark, awkward_bank), capsys)
    assert plan.count("split(line") == 1
    assert plan.index("hashpartitioning(") < plan.index("split(line")


def test_rule_scan_prunes_columns_and_pushes_down_filters(spark, awkward_bank, capsys):
    plan = get_query_plan(rules.fraud_expired_contract(spark, awkward_bank), capsys)
    assert (
        "ReadSchema: struct<trans_date:timestamp,card_num:string,oper_result:string>"
        in plan
    )
    assert "EqualTo(oper_result,SUCCESS)" in plan


@pytest.mark.parametrize(
    "job",
    [
        lambda bank: enrichment.enrich_at_event_time(bank.spark, bank.folder),
        lambda bank: travel.find_city_hop_pairs(bank.enriched()),
        lambda bank: attempts.with_next_two_attempts(bank.owned_transactions()),
        lambda bank: velocity.compute_card_velocity(bank.transactions()),
        lambda bank: clients.compute_spend_after_changes(
            bank.history(CLIENTS), bank.owned_facts()
        ),
    ],
)
def test_time_range_queries_avoid_cartesian_broadcast_and_single_partition(
    scaled_down, awkward_bank, capsys, job
):
    plan = get_query_plan(job(Bank(scaled_down, awkward_bank)), capsys)
    assert not [
        operator
        for operator in ("Cartesian", "Broadcast", "SinglePartition")
        if operator in plan
    ]

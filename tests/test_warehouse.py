"""End-to-end tests of the warehouse job using synthetic feed files on disk.

The files are generated from known rows. However they are ingested, the warehouse tables must
match the results of the DuckDB reference queries over those rows.
"""

from pathlib import Path

import pytest

from fraudloom.cli import main
from fraudloom.operators.batches import batch_dates
from fraudloom.plans.warehouse import Warehouse, run_warehouse
from fraudloom.queries import bank_sql, facts_sql, reports, reports_sql, streams
from fraudloom.schemas import BLACKLIST, CARDS, CLIENTS, TERMINALS, TRANSACTIONS
from fraudloom.sources.landing import open_landing
from fraudloom.sources.systems import ExportedSnapshots
from fraudloom.sources.tables import BankTables
from fraudloom.storage.files import Location
from fraudloom.streaming.loading import WarehouseStream
from tests.support.awkward_bank import EdgeCaseBank
from tests.support.files import (
    write_landing_files,
    make_transaction_file,
    make_workbook,
)
from tests.support.rows import (
    assert_matches_sql,
    to_multiset,
    day,
    connect_duckdb,
    write_bank,
)

FEED_FILES = EdgeCaseBank().feed_files()


@pytest.fixture(scope="module")
def bank(tmp_path_factory) -> str:
    """Write a bank dataset whose staging tables contain exactly the valid rows of its files."""
    dataset = EdgeCaseBank()
    return write_bank(
        tmp_path_factory.mktemp("bank"), **dataset.tables() | dataset.feed_rows()
    )


@pytest.fixture
def sources(spark, bank) -> ExportedSnapshots:
    return ExportedSnapshots(BankTables(spark, bank))


def assert_complete(
    warehouse: Warehouse,
    bank: str,
    expected_report_sql: str = reports_sql.DAILY_FRAUD_REPORT,
):
    assert_matches_sql(warehouse.report.read(), expected_report_sql, bank)
    assert_matches_sql(
        warehouse.facts[TRANSACTIONS].read(), facts_sql.TRANSACTION_FACTS, bank
    )
    assert_matches_sql(
        warehouse.facts[BLACKLIST].read(), facts_sql.BLACKLIST_FACTS, bank
    )
    for dimension, history in warehouse.histories.items():
        assert_matches_sql(history.read(), bank_sql.HISTORY[dimension], bank)
    assert warehouse.held_dates() == [day(4)]


def get_feed_files_excluding(*substrings: str) -> dict[str, bytes]:
    return {
        path: data
        for path, data in FEED_FILES.items()
        if not any(s in path for s in substrings)
    }


def test_cli_loads_idempotently_then_exports_and_reassesses(
    spark, bank, tmp_path, capsys
):
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]
    run_args = [
        "run",
        "--landing",
        write_landing_files(tmp_path / "landing", FEED_FILES),
        "--sources",
        bank,
        *warehouse_args,
    ]
    main(run_args)
    files_after_first_run = set(tmp_path.rglob("*"))
    main(run_args)
    assert set(tmp_path.rglob("*")) == files_after_first_run
    warehouse = Warehouse(spark, warehouse_args[1])
    assert_complete(warehouse, bank)

    main(["status", *warehouse_args])
    assert f"held: {day(4)}" in capsys.readouterr().out
    main(["export", "--to", f"{tmp_path}/export", *warehouse_args])
    report_df = warehouse.report.read()
    exported_df = spark.read.csv(
        f"{tmp_path}/export", report_df.schema, sep=";", header=True
    )
    assert to_multiset(exported_df) == to_multiset(report_df)

    rules_dir = write_landing_files(
        tmp_path / "rules", {"all.sql": b"-- label: Any\nSELECT * FROM enriched"}
    )
    main([*run_args, "--rules", rules_dir, "--reassess", str(day(3))])
    revised_df = Warehouse(spark, warehouse_args[1]).report.table.read()
    assert batch_dates(revised_df.filter("event_type = 'Any'")) == [day(3), day(5)]
    assert to_multiset(
        revised_df.filter("event_type <> 'Any'").drop("batch_date")
    ) == to_multiset(report_df)


def test_job_recovers_from_commit_failures(spark, bank, tmp_path, monkeypatch):
    # Fail each metadata write once, after the data it would commit has been written.
    failure_points = [
        "staging/ledger",
        "history/cards",
        "progress/0000000002",
        "report/_manifest",
    ]
    original_create_text = Location.create_text

    def create_text_or_fail(location: Location, text: str) -> None:
        if failure_points and failure_points[0] in location.qualified():
            raise OSError(failure_points.pop(0))
        original_create_text(location, text)

    monkeypatch.setattr(Location, "create_text", create_text_or_fail)
    run_args = (
        spark,
        write_landing_files(tmp_path / "landing", FEED_FILES),
        bank,
        f"{tmp_path}/warehouse",
    )
    for failure_point in list(failure_points):
        with pytest.raises(OSError, match=failure_point):
            run_warehouse(*run_args)
    warehouse = run_warehouse(*run_args)
    assert_complete(warehouse, bank)
    tables_with_orphan_files = {
        Path(directory).parent.name for directory in warehouse.unused_folders()
    }
    assert {"ledger", "cards", "report"} <= tables_with_orphan_files


@pytest.mark.parametrize(
    ("lookback", "late", "report"),
    [
        (False, f"north/terminals_{day(1):%d%m}", reports_sql.DAILY_FRAUD_REPORT),
        (
            True,
            f"north/transactions_{day(0):%d%m}",
            reports_sql.DAILY_REPORT_WITH_LOOKBACK,
        ),
    ],
    ids=["isolated", "lookback"],
)
def test_late_files_unblock_held_dates_and_recompute_later_dates(
    spark, bank, sources, tmp_path: Path, lookback, late, report
):
    def ingest_files(files: dict[str, bytes]) -> Warehouse:
        warehouse = Warehouse(spark, f"{tmp_path}/warehouse", lookback=lookback)
        landing = open_landing(spark, write_landing_files(tmp_path / "landing", files))
        WarehouseStream(landing, sources, warehouse).catch_up()
        return warehouse

    on_time_files = get_feed_files_excluding(late, f"passport_blacklist_{day(3):%d%m}")
    assert ingest_files(on_time_files).held_dates() == [day(3), day(4)]
    warehouse = ingest_files(
        {path: FEED_FILES[path] for path in FEED_FILES.keys() - on_time_files.keys()}
    )
    assert_complete(warehouse, bank, f"FROM ({report}) WHERE report_dt <> '{day(5)}'")


@pytest.mark.parametrize(
    "query", [reports.daily_warehouse_run, streams.stream_warehouse_run]
)
def test_packed_files_produce_same_report_in_any_order(spark, bank, query):
    assert_matches_sql(query(spark, bank), reports_sql.DAILY_FRAUD_REPORT, bank)


def test_row_counts_after_restart_match_uninterrupted_run(spark, bank):
    tables = {
        dimension.name: (sql, "effective_from::DATE - 1", "deleted_flg")
        for dimension, sql in bank_sql.HISTORY.items()
    }
    tables["transactions"] = facts_sql.TRANSACTION_FACTS, "batch_date", "0"
    tables["passport_blacklist"] = facts_sql.BLACKLIST_FACTS, "batch_date", "0"
    tables["report"] = reports_sql.DAILY_FRAUD_REPORT, "report_dt::DATE - 1", "0"
    counts_sql = " UNION ALL ".join(
        f"SELECT '{name}', {batch_date_expr}, count(*), sum({deleted_expr}) FROM ({sql}) GROUP BY ALL"
        for name, (sql, batch_date_expr, deleted_expr) in tables.items()
    )
    assert to_multiset(reports.warehouse_run_restart(spark, bank)) == to_multiset(
        connect_duckdb(bank).execute(counts_sql).fetchall()
    )


def test_corrected_files_repair_tables_without_rewriting_unaffected_partitions(
    spark, bank, sources, tmp_path
):
    def ingest_files(files: dict[str, bytes]) -> Warehouse:
        warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
        landing = open_landing(spark, write_landing_files(tmp_path / "landing", files))
        WarehouseStream(landing, sources, warehouse).catch_up()
        return warehouse

    def get_feed_path(feed: str, day_offset: int) -> str:
        return next(
            p
            for p in FEED_FILES
            if p.startswith(f"north/{feed}_{day(day_offset):%d%m}")
        )

    def get_partition_files(warehouse: Warehouse, *day_offsets: int) -> list[set[str]]:
        tables = warehouse.report.table, warehouse.facts[TRANSACTIONS].table
        return [
            set(table.read([day(n) for n in day_offsets]).inputFiles())
            for table in tables
        ]

    bad_files = {
        get_feed_path("transactions", 1): FEED_FILES[get_feed_path("transactions", 3)],
        get_feed_path("passport_blacklist", 1): FEED_FILES[
            get_feed_path("passport_blacklist", 1)
        ][:100],
        get_feed_path("terminals", 1): FEED_FILES[get_feed_path("terminals", 1)][:100],
        # The replacement file is unreadable, so reloading must remove this date's snapshot.
        get_feed_path("terminals", 2): make_workbook(("T0", "ATM", "Elsewhere")),
    }
    files_before = get_partition_files(ingest_files(FEED_FILES | bad_files), 0)
    warehouse = ingest_files(FEED_FILES)
    assert_complete(warehouse, bank)
    assert day(2) not in warehouse.histories[TERMINALS].table.batches
    assert get_partition_files(warehouse, 0) == files_before

    # No later batch has this transaction, and the next snapshot (day 3) closes this terminal's record.
    files_before = get_partition_files(warehouse, 0, 3, 4, 5)
    late_files = {
        f"west/transactions_{day(1):%d%m%Y}.txt": make_transaction_file("new;;;;;;"),
        f"west/terminals_{day(1):%d%m%Y}.xlsx": make_workbook(("T8", "ATM")),
    }
    warehouse = ingest_files(late_files)
    assert warehouse.facts[TRANSACTIONS].read().filter("trans_id = 'new'").count() == 1
    assert (
        warehouse.histories[TERMINALS].read().filter("terminal_id = 'T8'").count() == 1
    )
    assert get_partition_files(warehouse, 0, 3, 4, 5) == files_before


def test_live_source_is_not_backfilled_for_earlier_dates(
    spark, bank, sources, tmp_path
):
    class FakeLiveSource:
        keeps_past = False
        snapshots = sources.snapshots

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for day_offset in (3, 1):
        files = {f"transactions_{day(day_offset):%d%m%Y}.txt": make_transaction_file()}
        warehouse.stage(
            open_landing(spark, write_landing_files(tmp_path / "landing", files)),
            FakeLiveSource(),
        )
        warehouse.load([CARDS])
    assert warehouse.copies[CARDS].partitions == [day(3)]
    assert warehouse.histories[CARDS].table.batches == [day(3)]
    assert warehouse.held_dates() == [day(1), day(3)]


def test_live_source_is_snapshotted_once_for_all_pending_dates(
    spark, bank, sources, tmp_path
):
    class FakeLiveSource:
        keeps_past = False
        snapshots = sources.snapshots

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    files = {
        f"transactions_{day(day_offset):%d%m%Y}.txt": make_transaction_file()
        for day_offset in (1, 2, 3)
    }
    warehouse.stage(
        open_landing(spark, write_landing_files(tmp_path / "landing", files)),
        FakeLiveSource(),
    )
    warehouse.load([CARDS])
    assert warehouse.copies[CARDS].partitions == [day(1)]
    assert warehouse.held_dates() == [day(1), day(2), day(3)]
    assert to_multiset(
        warehouse.histories[CARDS].read().select("deleted_flg").distinct()
    ) == to_multiset([(0,)])


def test_published_tables_reflect_commits_from_other_jobs(spark, bank, tmp_path):
    table_names = Warehouse(spark, str(tmp_path)).publish("early_")
    assert len(table_names) == 7 and all(
        spark.table(name).isEmpty() for name in table_names
    )
    writer = Warehouse(spark, str(tmp_path))
    tables = BankTables(spark, bank)
    writer.facts[TRANSACTIONS].load(tables.transactions())
    writer.facts[TRANSACTIONS].apply(tables.transactions(), [day(1)])
    writer.histories[CARDS].merge(tables.deliveries(CARDS))
    tables.transactions().write.parquet(
        f"{tmp_path}/facts/transactions/write=unfinished", partitionBy="batch_date"
    )
    assert_matches_sql(
        spark.table("early_transactions"), facts_sql.TRANSACTION_FACTS, bank
    )
    assert_matches_sql(
        spark.table("early_cards_history"), bank_sql.HISTORY[CARDS], bank
    )
    assert [Path(directory).name for directory in writer.unused_folders()] == [
        "write=unfinished"
    ]


def test_query_on_published_tables_counts_each_alert_once(spark, bank):
    summary_sql = f"""
        SELECT report_dt, event_type, count(*) AS n_alerts, count(DISTINCT passport) AS n_passports,
               count(DISTINCT passport)
                   FILTER (passport IN (SELECT passport_num FROM passport_blacklist)) AS n_listed,
               list_unique(flatten(list(clients))) AS n_clients,
               any_value(n) AS n_batch_transactions
        FROM (SELECT *,
                     (SELECT list(client_id) FROM ({bank_sql.HISTORY[CLIENTS]})
                      WHERE passport_num = passport
                        AND report_dt BETWEEN effective_from AND effective_to) AS clients,
                     (SELECT count(*) FROM ({facts_sql.TRANSACTION_FACTS})
                      WHERE batch_date + 1 = report_dt) AS n
              FROM ({reports_sql.DAILY_FRAUD_REPORT}))
        GROUP BY report_dt, event_type
    """
    assert_matches_sql(reports.warehouse_sql_publish(spark, bank), summary_sql, bank)

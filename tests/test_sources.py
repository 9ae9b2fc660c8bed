"""Tests for landing directories, feed files and source systems. Malformed inputs are intentional."""

import html
import json
import re
from collections import defaultdict
from contextlib import suppress
from datetime import date, datetime, timedelta
from decimal import Decimal
from io import BytesIO
from zipfile import ZipFile, is_zipfile

import pytest

from fraudloom.plans.staging import Staging
from fraudloom.queries import feeds
from fraudloom.queries.feeds_sql import FEED_CATALOG
from fraudloom.schemas import ACCOUNTS, BLACKLIST, CARDS, TERMINALS, TRANSACTIONS
from fraudloom.sources.catalog import FEED_EXTENSIONS, earliest_files
from fraudloom.sources.feeds import get_accepted_rows, read_feed, get_rejected_rows
from fraudloom.sources.landing import open_landing
from fraudloom.sources.systems import (
    SchemaMismatchError,
    conform_to_schema,
    open_sources,
)
from fraudloom.sources.tables import BankTables
from tests.support.awkward_bank import EdgeCaseBank
from tests.support.files import (
    write_landing_files,
    make_workbook_from_xml,
    make_transaction_file,
    make_workbook,
)
from tests.support.rows import (
    at,
    to_multiset,
    day,
    connect_duckdb,
    make_df,
    settings_of,
    write_bank,
)


@pytest.fixture(params=["folders", "packed"])
def landing_of(request, spark, tmp_path):
    def make_landing(files: dict[str, bytes]):
        if request.param == "folders":
            return open_landing(
                spark, write_landing_files(tmp_path / "landing zone", files)
            )
        write_bank(
            tmp_path, landing_files=[(path, at(), data) for path, data in files.items()]
        )
        return open_landing(spark, f"{tmp_path}/landing_files.parquet")

    return make_landing


def test_catalog_requires_exact_feed_names_and_valid_dates(landing_of):
    ignored_paths = [
        "a/transactions_01012024.txt.backup",
        "a/old_transactions_01012024.txt",
        "b/Transactions_01012024.txt",
        "a/transactions_31022024.txt",
        "a/transactions_01012024_txt",
        "a/terminals_01012024.txt",
    ]
    files = dict.fromkeys(
        [*ignored_paths, "a/transactions_01012024.txt", "a/transactions_31122023.txt"],
        b"x",
    )
    landing = landing_of(
        files | {"terminals_02012024.xlsx": b"x", "a/terminals_02012024.xlsx": b""}
    )
    assert to_multiset(earliest_files(landing.catalog())) == to_multiset(
        [
            ("a", "transactions", "a/transactions_31122023.txt", date(2023, 12, 31), 2),
            ("", "terminals", "terminals_02012024.xlsx", date(2024, 1, 2), 1),
        ]
    )


def test_every_data_line_is_either_accepted_or_rejected(landing_of):
    header = "007;2024-01-01;1;c;t;r;p"
    lines = [
        "\N{BYTE ORDER MARK}" + header,
        header,
        "",
        ";;;   ;;;",
        "a\rb;;;c  ;;;",
        " ",
        "1;x;y;;;;",
    ]
    content = "\r\n".join(lines).encode() + "\n1;;;;;;я".encode()[:-1]
    parsed_df = read_feed(
        landing_of({"transactions_01012024.txt": content}), TRANSACTIONS
    )
    assert to_multiset(
        get_accepted_rows(parsed_df).select("trans_id", "card_num", "terminal")
    ) == to_multiset(
        [
            ("007", "c", "p"),
            (None, None, None),
            ("a\rb", "c", None),
            ("1", None, "\N{REPLACEMENT CHARACTER}"),
        ]
    )
    assert to_multiset(
        get_rejected_rows(parsed_df).select("line", "reason")
    ) == to_multiset([(" ", "field_count"), ("1;x;y;;;;", "bad_date")])


def test_text_file_read_in_splits_drops_only_the_header(spark, tmp_path):
    content = make_transaction_file(*[f"{trans_id};;;;;;" for trans_id in range(3000)])
    landing = open_landing(
        spark, write_landing_files(tmp_path, {"transactions_01012024.txt": content})
    )
    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        ids_df = read_feed(landing, TRANSACTIONS).select("trans_id")
        assert to_multiset(ids_df) == to_multiset(
            (str(trans_id),) for trans_id in range(3000)
        )


def test_workbook_reader_parses_cell_types_and_rejects_invalid_input(landing_of):
    rich_text_xml = (
        "<si><r><t>Но</t></r><r><t>вый</t></r><rPh><t>ignored</t></rPh></si>"
    )
    rows_without_cell_refs = (
        "<row><c><v>1</v></c></row>"
        '<row><c><v>1.2E3</v></c><c t="str"><f>X</f><v>POS</v></c><c t="s"><v>0</v></c><c/></row>'
    )
    files = {
        "a/terminals_01012024.xlsx": make_workbook_from_xml(
            rows_without_cell_refs, rich_text_xml
        ),
        "b/terminals_01012024.xlsx": make_workbook(
            ("T1", None, " <Аск> ", 12.0), (), ("", ""), shared=False
        ),
        "c/terminals_01012024.xlsx": make_workbook(
            ("T12345", "ATM"), (None, None, None, "x" * 255)
        ),
        "d/terminals_01012024.xlsx": make_workbook(("T2", "ATM"))[:-30],
        "e/terminals_01012024.xlsx": make_workbook_from_xml(
            '<row r="2"><c><v>1</v></c></row><row><c'
        ),
    }
    parsed_df = read_feed(landing_of(files), TERMINALS)
    assert to_multiset(
        get_accepted_rows(parsed_df).select(TERMINALS.columns)
    ) == to_multiset(
        [
            ("1200", "POS", "Новый", None),
            ("T1", None, " <Аск> ", "12"),
            (None, None, None, "x" * 255),
        ]
    )
    assert {
        row.path[0]: row.reason for row in get_rejected_rows(parsed_df).collect()
    } == {
        "c": "too_long",
        "d": "unreadable",
        "e": "unreadable",
    }


def test_blacklist_accepts_excel_serial_dates_and_date_strings(landing_of):
    rows = [
        (45292.5, "0001 000001"),
        ("2024-01-01", 1000002),
        (None, "3"),
        ("45292", "4"),
        (1, "5" * 12),
    ]
    parsed_df = read_feed(
        landing_of({"passport_blacklist_01012024.xlsx": make_workbook(*rows)}),
        BLACKLIST,
    )
    assert to_multiset(
        get_accepted_rows(parsed_df).select(BLACKLIST.columns)
    ) == to_multiset(
        [
            (datetime(2024, 1, 1, 12), "0001 000001"),
            (datetime(2024, 1, 1), "1000002"),
            (None, "3"),
        ]
    )
    assert to_multiset(get_rejected_rows(parsed_df).select("reason")) == to_multiset(
        [("bad_date",), ("too_long",)]
    )


def test_workbook_rows_round_trip(spark, awkward_bank):
    expected_rows = EdgeCaseBank().feed_rows()
    terminals_df = feeds.scan_terminals_xlsx(spark, awkward_bank).drop("path")
    blacklist_df = feeds.scan_blacklist_xlsx(spark, awkward_bank).drop("path")
    assert to_multiset(terminals_df) == to_multiset(expected_rows["terminal_snapshots"])
    assert to_multiset(blacklist_df) == to_multiset(expected_rows["passport_blacklist"])


def parse_sheet_with_regex(content: bytes) -> list[dict]:
    """Return a sample workbook's data rows keyed by column letter, without using an XML parser."""
    if not is_zipfile(BytesIO(content)):
        return []
    with ZipFile(BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_path = re.search(
        rf'Id="{rel_id}"[^>]*Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    rows = defaultdict(dict)
    cells = re.findall(
        r'(?s)<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', parts[f"xl/{sheet_path}"]
    )
    for column, row_number, attrs, body in cells:
        if 't="s"' in attrs:
            body = shared_strings[int(re.sub("<.*?>", "", body))]
        if row_number != "1" and (text := html.unescape(re.sub("<.*?>", "", body))):
            rows[row_number][column] = text if " t=" in attrs else Decimal(text)
    return list(rows.values())


def parse_expected_entry_time(cell: Decimal | str | None) -> datetime | None:
    if isinstance(cell, Decimal):
        return datetime(1899, 12, 30) + timedelta(seconds=round(cell * 86400))
    timestamp = cell and datetime.fromisoformat(cell)
    if timestamp and cell not in (str(timestamp), str(timestamp.date())):
        raise ValueError(cell)
    return timestamp


def test_sample_workbooks_match_reference_parser(spark, sample_data):
    bank_dir = str(sample_data / "sf0.1")
    files_sql = f"""SELECT feed, content, path, batch_date
                FROM ({FEED_CATALOG}) JOIN landing_files USING (path)"""
    expected_terminals, expected_blacklist = [], []
    for feed, content, *file_metadata in (
        connect_duckdb(bank_dir).execute(files_sql).fetchall()
    ):
        for row in parse_sheet_with_regex(content):
            values = [str(row[column]) if column in row else None for column in "ABCD"]
            if feed == TERMINALS.name:
                if all(
                    len(value or "") <= limit
                    for value, limit in zip(values, (5, 3, 70, 255))
                ):
                    expected_terminals.append((*values, *file_metadata))
            elif len(values[1] or "") <= 11:
                with suppress(ValueError):
                    expected_blacklist.append(
                        (
                            parse_expected_entry_time(row.get("A")),
                            values[1],
                            *file_metadata,
                        )
                    )
    assert to_multiset(feeds.scan_terminals_xlsx(spark, bank_dir)) == to_multiset(
        expected_terminals
    )
    assert to_multiset(feeds.scan_blacklist_xlsx(spark, bank_dir)) == to_multiset(
        expected_blacklist
    )


def test_ledger_records_loaded_and_rejected_counts_per_file(spark, tmp_path):
    files = {
        "transactions_01012024.txt": make_transaction_file(
            "1;;;;;;", "1;;;;;;", "", "bad"
        ),
        "transactions_02012024.txt": make_transaction_file(),
        "terminals_01012024.xlsx": b"not a workbook",
        "passport_blacklist_01012024.xlsx": make_workbook((1, "1"), (), ("never", "2")),
    }
    bank_dir = write_bank(
        tmp_path, landing_files=[(path, at(), data) for path, data in files.items()]
    )
    ledger_df = feeds.staging_load(spark, bank_dir).select(
        "path", "readable", "n_loaded", "n_rejected"
    )
    expected = [(True, 2, 1), (True, 0, 0), (False, 0, 0), (True, 1, 1)]
    assert to_multiset(ledger_df) == to_multiset(
        (path, *row) for path, row in zip(files, expected, strict=True)
    )


def test_reads_directories_with_hidden_prefixes_or_glob_characters(landing_of):
    directories = ["_hq", "a/.b/_c", "a", "[x]{y,z}*"]
    files = {
        f"{name}/transactions_01012024.txt": make_transaction_file("1;;;;;;")
        for name in directories
    }
    assert to_multiset(
        read_feed(landing_of(files), TRANSACTIONS).select("path")
    ) == to_multiset(zip(files))


def test_staging_reloads_changed_files_and_skips_unchanged_files(
    spark, landing_of, tmp_path
):
    def stage_files(*lines: str) -> Staging:
        files = {
            "a": make_transaction_file(*lines),
            "b": make_transaction_file("9;;;;;;", "bad"),
        }
        landing = landing_of(
            {f"{name}/transactions_01012024.txt": data for name, data in files.items()}
        )
        staging = Staging(spark, f"{tmp_path}/warehouse", [TRANSACTIONS])
        pending_df = staging.pending(landing)
        changed_dirs.append(
            [row.folder for row in pending_df.filter("known AND changed").collect()]
        )
        staging.load(landing, pending_df)
        assert staging.pending(landing).isEmpty()
        return staging

    changed_dirs = []
    stage_files("1;;;;;;", "2;;;;;.")
    staging = stage_files("3;;;;;;", "2;;;;;;")
    staged_feed = staging.feeds[TRANSACTIONS]
    assert changed_dirs == [[], ["a"]]
    assert to_multiset(staged_feed.rows.read().select("trans_id")) == to_multiset(
        zip("239")
    )
    assert to_multiset(staged_feed.rejects.read().select("line")) == to_multiset(
        [("bad",)]
    )
    ledger_df = staging.ledger.read().select("folder", "n_loaded", "n_rejected")
    assert to_multiset(ledger_df) == to_multiset([("a", 2, 0), ("b", 1, 1)])


def test_empty_landing_zone_has_nothing_to_load(spark, landing_of, tmp_path):
    landing = landing_of({})
    assert Staging(spark, f"{tmp_path}/warehouse").pending(landing).isEmpty()
    assert all(read_feed(landing, feed).isEmpty() for feed in FEED_EXTENSIONS)


def test_missing_or_mistyped_columns_raise_schema_mismatch(spark):
    source_df = make_df(spark, [], "account bigint, valid_to date, batch_date date")
    with pytest.raises(SchemaMismatchError, match="account is long, client is missing"):
        conform_to_schema(source_df, ACCOUNTS)


def test_error_lists_all_missing_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="card_snapshots.*card_transactions"):
        BankTables(spark, str(tmp_path)).require([CARDS, TRANSACTIONS])


def test_partitioned_jdbc_read_returns_a_snapshot_per_date(spark, tmp_path):
    # Derby is bundled with Spark. It runs embedded in the session's JVM and opens no port.
    url = "jdbc:derby:memory:bank;create=true"
    rows = [(card_id, f"{card_id}  ", "a1") for card_id in range(8)]
    make_df(spark, rows, "ID int, CARD_NUM string, ACCOUNT string").write.jdbc(
        url, "cards"
    )
    partition_options = {
        "partitionColumn": "ID",
        "lowerBound": "0",
        "upperBound": "8",
        "numPartitions": "4",
    }
    config_path = tmp_path / "bank.json"
    config_path.write_text(
        json.dumps(
            {"options": {"url": url}, "table_options": {"cards": partition_options}}
        )
    )
    snapshots_df = open_sources(spark, str(config_path)).snapshots(
        CARDS, [day(0), day(1)]
    )
    assert snapshots_df.rdd.getNumPartitions() == 4
    assert to_multiset(snapshots_df) == to_multiset(
        (str(n), "a1", day(d)) for n in range(8) for d in range(2)
    )

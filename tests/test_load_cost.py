"""Shuffle cost of loading one daily batch on top of 60 days of existing data.

Some rows arrive up to 40 days late, and automatic broadcast joins are disabled.
"""

import pytest
from pyspark.sql import DataFrame

from fraudloom.operators import reach
from fraudloom.plans.facts import UpsertFactTable, FactTable
from fraudloom.schemas import TERMINALS, TRANSACTIONS
from fraudloom.storage.scratch import materialize
from fraudloom.streaming import activity, detection, loading
from tests.support.meter import metered
from tests.support.rows import to_multiset, make_df, settings_of

DAYS, ROWS_PER_DAY, CARDS = 60, 1000, 200
STORED_ROW_COUNT = DAYS * ROWS_PER_DAY
# Late-arriving duplicates: a few rows from each of the last 40 days.
LATE_ROW_IDS = range(STORED_ROW_COUNT - 40 * ROWS_PER_DAY, STORED_ROW_COUNT, 397)


def transactions(ids_df: DataFrame, batch_day_expr: str) -> DataFrame:
    return ids_df.selectExpr(
        "lpad(id, 11, '0') AS trans_id",
        f"timestamp_seconds(id * 86400 div {ROWS_PER_DAY}) AS trans_date",
        "CAST(1 AS decimal(15,2)) AS amt",
        f"string(id % {CARDS}) AS card_num",
        "'PAYMENT' AS oper_type",
        "'SUCCESS' AS oper_result",
        "'T' AS terminal",
        f"date_from_unix_date(int({batch_day_expr})) AS batch_date",
    )


@pytest.fixture(scope="module")
def stored(spark) -> DataFrame:
    return materialize(
        transactions(spark.range(STORED_ROW_COUNT), f"id div {ROWS_PER_DAY}")
    )


@pytest.fixture(scope="module")
def delivery(spark) -> DataFrame:
    late_ids_df = spark.range(LATE_ROW_IDS.start, LATE_ROW_IDS.stop, LATE_ROW_IDS.step)
    ids_df = spark.range(STORED_ROW_COUNT, STORED_ROW_COUNT + ROWS_PER_DAY).union(
        late_ids_df
    )
    return materialize(transactions(ids_df, str(DAYS)))


def assert_low_load_cost(spark, load_fn) -> None:
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), metered(
        spark
    ) as metrics:
        load_fn()
    assert 0 < metrics.rows_shuffled < STORED_ROW_COUNT / 3


def test_fact_load_has_low_shuffle_cost(spark, stored, delivery, tmp_path):
    table = FactTable(spark, str(tmp_path), TRANSACTIONS)
    table.load(stored)
    assert_low_load_cost(spark, lambda: table.load(delivery))
    assert table.read().count() == STORED_ROW_COUNT + ROWS_PER_DAY


def test_upsert_does_not_rewrite_existing_files(spark, stored, delivery, tmp_path):
    table = UpsertFactTable(spark, str(tmp_path), TRANSACTIONS)
    table.merge(stored)
    existing_files = set(table.table.read().inputFiles())
    assert_low_load_cost(spark, lambda: table.merge(delivery))
    assert existing_files < set(table.table.read().inputFiles())
    assert table.read().count() == STORED_ROW_COUNT + ROWS_PER_DAY
    assert table.read().filter("first_batch < batch_date").count() == len(LATE_ROW_IDS)


@pytest.mark.parametrize(
    "name", ["facts", "expiry", "blacklist", "cities", "probing", "sessions"]
)
def test_micro_batch_has_low_shuffle_cost(spark, stored, delivery, tmp_path, name):
    owners = spark.range(CARDS).selectExpr(
        *[
            f"string(id) AS {column}"
            for column in ("card_num", "passport_num", "fio", "phone")
        ],
        *[
            f"timestamp_seconds(-1) AS {column}"
            for column in ("valid_to", "passport_valid_to")
        ],
    )
    terminals = make_df(spark, [("T", "POS", "city", None)], TERMINALS.schema)
    folder = str(tmp_path)
    job = {
        "facts": lambda: loading.UniqueFactStream(stored, folder, TRANSACTIONS),
        "expiry": lambda: detection.ExpiryStream(stored, folder, owners),
        "blacklist": lambda: detection.BlacklistStream(stored, stored, folder, owners),
        "cities": lambda: detection.CityHopStream(stored, folder, owners, terminals),
        "probing": lambda: detection.ProbingStream(stored, folder, owners),
        "sessions": lambda: activity.SessionStream(stored, folder),
    }[name]()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entry_expr = f"struct(timestamp_seconds(0) AS entry_dt, '{batch_id}' AS passport_num) AS entry"
        combined_df = batch_df.selectExpr("struct(*) AS transaction", entry_expr)
        job.absorb(combined_df if name == "blacklist" else batch_df, batch_id)

    process_batch(stored, 0)
    assert_low_load_cost(spark, lambda: process_batch(delivery, 1))


def test_prefilter_keeps_all_matches_when_keys_exceed_broadcast_limit(
    spark, stored, delivery, monkeypatch
):
    monkeypatch.setattr(reach, "MOST_KEYS", 50)
    filtered_df = reach.prefilter_by_keys(
        stored, delivery, TRANSACTIONS.key, TRANSACTIONS.time
    )
    assert len(LATE_ROW_IDS) < filtered_df.count() < STORED_ROW_COUNT / 10
    assert to_multiset(filtered_df) >= to_multiset(
        stored.join(delivery, list(TRANSACTIONS.key), "semi")
    )

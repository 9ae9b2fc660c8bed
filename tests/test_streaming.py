"""Tests for how streaming jobs handle late data and replayed micro-batches."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from fraudloom.schemas import (
    BLACKLIST,
    CARDS,
    DATE,
    INT,
    TERMINALS,
    TEXT,
    TIME,
    TRANSACTIONS,
    with_batch_date,
    schema,
)
from fraudloom.streaming.activity import DeclineStream, SessionStream
from fraudloom.streaming.detection import (
    BlacklistStream,
    CityHopStream,
    ExpiryStream,
    ProbingStream,
)
from fraudloom.streaming.job import StreamJob
from fraudloom.streaming.loading import HistoryStream, UniqueFactStream
from fraudloom.streaming.replay import ReplaySource, replay
from fraudloom.streaming.state import (
    EPOCHS_PER_COMPACTION,
    KeyedChangelog,
    AppendOnlyLog,
)
from tests.support.rows import at, to_multiset, day, make_df

CARDHOLDER_SCHEMA = schema(
    card_num=TEXT,
    passport_num=TEXT,
    fio=TEXT,
    phone=TEXT,
    valid_to=TIME,
    passport_valid_to=TIME,
)
OK, NO = "SUCCESS", "REJECT"


@pytest.fixture
def owners(spark):
    return make_df(
        spark, [("card", "passport", None, None, at(5), None)], CARDHOLDER_SCHEMA
    )


def make_replay_source(spark, *batches: list[tuple]) -> ReplaySource:
    """Build a single-card transaction source from batches of (second, result, amount, terminal)."""
    rows = [
        (
            f"{second:06d}",
            at(second),
            Decimal(amount),
            "card",
            "PAYMENT",
            result,
            terminal,
            day(day_offset),
        )
        for day_offset, batch in enumerate(batches)
        for second, result, amount, terminal in batch
    ]
    return ReplaySource(make_df(spark, rows, with_batch_date(TRANSACTIONS.schema)))


def run_with_crash_recovery(
    job_factory, sources: list[ReplaySource], *columns: str
) -> list:
    """Process two batches and return the result after each.

    The job fails once after writing the second batch, before Spark commits it to the checkpoint.
    A new job instance then resumes and reprocesses the same micro-batch.
    """

    def prepare_job(day_offset: int) -> StreamJob:
        for source in sources:
            source.deliver(day(day_offset), day(day_offset))
        return job_factory()

    def run_and_collect(job: StreamJob) -> list:
        job.catch_up()
        return sorted(map(tuple, job.result().select(*columns).collect()))

    first_result = run_and_collect(prepare_job(0))
    failing_job = prepare_job(1)
    process_batch = failing_job.absorb

    def process_batch_then_fail(batch_df, epoch):
        process_batch(batch_df, epoch)
        raise OSError("lost")

    failing_job.absorb = process_batch_then_fail
    with pytest.raises(StreamingQueryException, match="OSError: lost"):
        failing_job.catch_up()
    return [first_result, run_and_collect(job_factory())]


def test_late_event_merges_two_sessions(spark, tmp_path):
    source = make_replay_source(
        spark,
        [(0, OK, 1, "A"), (2400, NO, 1, "A"), (3601, OK, 1, "A")],
        [(1200, OK, 1, "A")],
    )
    results = run_with_crash_recovery(
        lambda: SessionStream(source.stream(), str(tmp_path)),
        [source],
        "started_at",
        "n_transactions",
    )
    assert results == [
        [(at(0), 1), (at(2400), 1), (at(3601), 1)],
        [(at(0), 3), (at(3601), 1)],
    ]


def test_late_events_add_and_retract_probing_alerts(spark, tmp_path, owners):
    complete_probe = [(1100, NO, 9, "A"), (1150, NO, 8, "A"), (1300, OK, 7, "A")]
    partial_probe = [(9100, NO, 8, "A"), (9700, OK, 7, "A")]
    source = make_replay_source(
        spark,
        complete_probe + partial_probe,
        [(1160, OK, 50, "A"), (9000, NO, 9, "A"), partial_probe[0]],
    )
    results = run_with_crash_recovery(
        lambda: ProbingStream(source.stream(), str(tmp_path), owners),
        [source],
        "started_at",
    )
    assert results == [[(at(1100),)], [(at(9000),)]]


def test_late_event_triggers_city_hop_alert_for_later_transaction(
    spark, tmp_path, owners
):
    terminals_df = make_df(
        spark, [(name, "POS", name, None) for name in "AB"], TERMINALS.schema
    )
    source = make_replay_source(
        spark,
        [(3700, OK, 1, "A"), (3800, OK, 1, "B")],
        [(100, OK, 1, "B"), (3800, OK, 1, "B")],
    )
    results = run_with_crash_recovery(
        lambda: CityHopStream(source.stream(), str(tmp_path), owners, terminals_df),
        [source],
        "event_dt",
    )
    assert results == [[(at(3800),)], [(at(3700),), (at(3800),)]]


def test_backdated_blacklist_entry_flags_earlier_successful_transactions(
    spark, tmp_path, owners
):
    transactions = make_replay_source(
        spark, [(10, OK, 1, "A"), (30, OK, 1, "A")], [(30, OK, 2, "A")]
    )
    entries = [(at(20), "passport", day(0)), (at(5), "passport", day(1))]
    blacklist = ReplaySource(make_df(spark, entries, with_batch_date(BLACKLIST.schema)))
    results = run_with_crash_recovery(
        lambda: BlacklistStream(
            transactions.stream(), blacklist.stream(), str(tmp_path), owners
        ),
        [transactions, blacklist],
        "trans_date",
        "blocked_since",
    )
    assert results == [[(at(30), at(20))], [(at(10), at(5)), (at(30), at(5))]]


def test_expiry_alert_is_written_exactly_once(spark, tmp_path, owners):
    source = make_replay_source(
        spark, [(5, OK, 1, "A"), (6, OK, 1, "A")], [(6, OK, 2, "A"), (7, OK, 1, "A")]
    )
    results = run_with_crash_recovery(
        lambda: ExpiryStream(source.stream(), str(tmp_path), owners),
        [source],
        "event_dt",
    )
    assert results == [[(at(6),)], [(at(6),), (at(7),)]]


def make_late_declines_source(spark) -> ReplaySource:
    on_time_events = [
        (0, NO, 1, "A"),
        (600, NO, 1, "A"),
        (601, NO, 1, "A"),
        (99999, OK, 1, "A"),
    ]
    return make_replay_source(spark, on_time_events, [(1199, NO, 1, "A")])


def test_late_declines_are_counted_in_event_time_windows(spark, tmp_path):
    source = make_late_declines_source(spark)
    results = run_with_crash_recovery(
        lambda: DeclineStream(source.stream(), str(tmp_path)),
        [source],
        "window_start",
        "n_failed",
    )
    assert results == [[(at(0), 3)], [(at(0), 4), (at(600), 3)]]


def test_declines_beyond_allowed_lateness_are_dropped(spark, tmp_path):
    source = make_late_declines_source(spark)
    bursts_df = replay(
        DeclineStream(source.stream(), str(tmp_path), lateness="1 hour"), source
    )
    assert to_multiset(bursts_df.select("window_start", "n_failed")) == to_multiset(
        [(at(0), 3)]
    )


def test_deduplication_keeps_first_record_per_key(spark, tmp_path):
    source = make_replay_source(
        spark, [(1, OK, 5, "A")] * 2, [(1, OK, 4, "A"), (2, OK, 6, "A")]
    )
    results = run_with_crash_recovery(
        lambda: UniqueFactStream(source.stream(), str(tmp_path), TRANSACTIONS),
        [source],
        "amt",
    )
    assert results == [[(5,)], [(5,), (6,)]]


def test_snapshot_merge_is_idempotent(spark, tmp_path):
    source = ReplaySource(
        make_df(
            spark,
            [("1", "a", day(0)), ("1", "b", day(1))],
            with_batch_date(CARDS.schema),
        )
    )
    results = run_with_crash_recovery(
        lambda: HistoryStream(source.stream(), str(tmp_path), CARDS),
        [source],
        "account",
        "deleted_flg",
    )
    assert results == [[("a", 0)], [("a", 1), ("b", 0)]]


def test_snapshot_split_across_micro_batches_produces_same_history(spark, tmp_path):
    rows = [
        (card, "a", day(day_offset), day(0))
        for card, day_offset in [("1", 0), ("2", 0), ("1", 1)]
    ]
    source_schema = schema(with_batch_date(CARDS.schema), arrival=DATE)
    source = ReplaySource(
        make_df(spark, [*rows, ("2", "a", day(1), day(1))], source_schema), "arrival"
    )
    results = run_with_crash_recovery(
        lambda: HistoryStream(source.stream(), str(tmp_path), CARDS),
        [source],
        "card_num",
        "deleted_flg",
    )
    assert results == [[("1", 0), ("2", 1)], [("1", 0), ("2", 0)]]


def test_compaction_preserves_data_when_epoch_is_replayed(spark, tmp_path):
    row_schema = schema(key=INT, n=INT)
    append_log = AppendOnlyLog(spark, f"{tmp_path}/log", row_schema)
    changelog = KeyedChangelog(
        spark, f"{tmp_path}/keyed", schema(key=INT), schema(n=INT)
    )
    changes = [(-2, [(1, 1), (2, 1)]), (-1, [(1, 2)]), (0, [(3, 9)]), (0, [(3, 3)])]
    for offset, rows in changes:
        epoch = EPOCHS_PER_COMPACTION + offset
        append_log.add(make_df(spark, rows, row_schema), epoch)
        changelog.upsert(
            make_df(spark, rows, row_schema),
            epoch,
            withdrawn=make_df(spark, [(2, 0)], row_schema),
        )
    assert to_multiset(append_log.read()) == to_multiset(
        [(1, 1), (2, 1), (1, 2), (3, 3)]
    )
    assert to_multiset(changelog.read()) == to_multiset([(1, 2), (3, 3)])
    compacted_df = changelog.table.read_without(EPOCHS_PER_COMPACTION)
    assert to_multiset(compacted_df.select("key", "live")) == to_multiset(
        [(1, True), (2, False)]
    )
    assert len(append_log.table.unused_folders()) == 3

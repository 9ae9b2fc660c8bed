"""Check SCD Type 2 histories against a Python reference that applies one snapshot at a time."""

from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fraudloom.operators.batches import filter_batches
from fraudloom.operators.history import build_history
from fraudloom.operators.snapshots import clean
from fraudloom.plans.histories import (
    ManagedHistory,
    LegacyHistory,
    StaleSnapshotError,
    store_compacted,
)
from fraudloom.schemas import CARDS, TERMINALS, with_batch_date
from tests.support.awkward_bank import EdgeCaseBank
from tests.support.rows import OPEN_END, at, to_multiset, day, make_df

DAYS = [day(day_index) for day_index in range(6)]
VALUES = st.sampled_from(["a", "a", "a", "b", None])
SNAPSHOT_ROWS = st.tuples(
    st.sampled_from([*"klmnopqrst", None]),
    VALUES,
    VALUES,
    st.just("x"),
    st.sampled_from(DAYS),
)


def compute_expected_history(
    rows: list[tuple], dates: list, null_safe: bool = False
) -> list[tuple]:
    def has_changed(old, new) -> bool:
        return any(
            a != b and (null_safe or None not in (a, b))
            for a, b in zip(old, new, strict=True)
        )

    closed, current = [], {}
    for date in dates:
        load_time = at(days=(date - day(0)).days + 1)
        distinct = {row[:-1] for row in rows if row[-1] == date and row[0] is not None}
        snapshot = {
            row[0]: row
            for row in distinct
            if sum(r[0] == row[0] for r in distinct) == 1
        }
        for key, (effective_from, values) in list(current.items()):
            if key not in snapshot or has_changed(values, snapshot[key]):
                closed.append(
                    (effective_from, load_time - timedelta(seconds=1), 1, *values)
                )
                del current[key]
        current = {
            key: (load_time, values) for key, values in snapshot.items()
        } | current
    return closed + [
        (effective_from, OPEN_END, 0, *values)
        for effective_from, values in current.values()
    ]


@given(rows=st.lists(SNAPSHOT_ROWS, min_size=50, max_size=70), null_safe=st.booleans())
def test_bulk_history_build_matches_sequential_reference(spark, rows, null_safe):
    snapshots = clean(
        make_df(spark, rows, with_batch_date(TERMINALS.schema)), TERMINALS
    )
    history = build_history(snapshots, TERMINALS, DAYS, null_safe=null_safe)
    assert to_multiset(history) == to_multiset(
        compute_expected_history(rows, DAYS, null_safe)
    )


def test_detects_changes_against_open_version_not_previous_snapshot(spark):
    accounts = {"via null": ["a", None, "b"], "from null": [None, "a", "b"]}
    rows = [
        (card, account, day(n))
        for card, values in accounts.items()
        for n, account in enumerate(values)
    ]
    history = build_history(
        make_df(spark, rows, with_batch_date(CARDS.schema)), CARDS, DAYS[:3]
    )
    assert to_multiset(history.select(CARDS.columns)) == to_multiset(
        [("via null", "a"), ("via null", "b"), ("from null", None)]
    )


@pytest.mark.parametrize("inherited", [False, True])
def test_history_merge_is_idempotent_and_rejects_stale_snapshots(
    spark, tmp_path, inherited
):
    def open_history():
        if inherited:
            return LegacyHistory(
                make_df(spark, [], TERMINALS.history_schema), str(tmp_path), TERMINALS
            )
        return ManagedHistory(spark, str(tmp_path), TERMINALS)

    rows = EdgeCaseBank().terminals
    dates = [day(0), day(1), day(3)]
    snapshots = make_df(spark, rows, with_batch_date(TERMINALS.schema))
    for batch_dates in (dates[:1], dates):
        open_history().merge(filter_batches(snapshots, batch_dates))
    version = open_history().table.version
    open_history().merge(filter_batches(snapshots, dates[-1:]))
    with pytest.raises(StaleSnapshotError):
        open_history().merge(filter_batches(snapshots, dates[1:]))
    assert open_history().table.version == version
    assert to_multiset(open_history().read()) == to_multiset(
        compute_expected_history(rows, dates)
    )


def test_backfill_repairs_incomplete_snapshot(spark, tmp_path):
    rows = EdgeCaseBank().terminals
    dates = [day(0), day(1), day(3), day(4)]
    incomplete_rows = [row for row in rows if row[-1] != day(1) or row[0] == "T0"]
    history = ManagedHistory(spark, str(tmp_path), TERMINALS)
    history.apply(
        make_df(spark, incomplete_rows, with_batch_date(TERMINALS.schema)), dates
    )
    complete_df = make_df(spark, rows, with_batch_date(TERMINALS.schema))
    with pytest.raises(StaleSnapshotError):
        history.apply(complete_df, [day(1)])
    history.apply(complete_df, dates[1:])
    assert to_multiset(history.read()) == to_multiset(
        compute_expected_history(rows, dates)
    )


def test_invalid_keys_are_quarantined_and_treated_as_absent(spark, tmp_path):
    invalid_rows = [
        ("1", "a", day(1), "conflict"),
        ("1", None, day(1), "conflict"),
        (None, "a", day(1), "null_key"),
    ]
    rows = [("1", "a", day(0))] * 2 + [row[:-1] for row in invalid_rows]
    history = ManagedHistory(spark, str(tmp_path), CARDS)
    history.merge(make_df(spark, rows, with_batch_date(CARDS.schema)))
    assert to_multiset(history.quarantine.read()) == to_multiset(invalid_rows)
    assert to_multiset(history.read()) == to_multiset(
        [(at(days=1), at(-1, days=2), 1, "1", "a")]
    )


def test_compaction_is_idempotent(spark, tmp_path):
    ranges = [
        (0, 9),
        (10, 200000),
        (50, 60),
        (200001, 200001),
        (200003, 200009),
        (7, 3),
    ]
    rows = [(at(start), at(end), 1, "1", None) for start, end in ranges]
    compacted_df = store_compacted(
        make_df(spark, rows, CARDS.history_schema), f"{tmp_path}/1", CARDS
    ).read()
    recompacted_df = store_compacted(
        compacted_df.drop("n_merged"), f"{tmp_path}/2", CARDS
    ).read()
    assert to_multiset(
        compacted_df.select("effective_from", "effective_to", "n_merged")
    ) == to_multiset([(at(0), at(200001), 4), (at(200003), at(200009), 1)])
    assert to_multiset(recompacted_df.drop("n_merged")) == to_multiset(
        compacted_df.drop("n_merged")
    )

"""Boundary tests for each rule on synthetic enriched rows. Each case uses a distinct passport."""

from decimal import Decimal

import pytest

from fraudloom.analytics.attempts import with_next_two_attempts
from fraudloom.rules.base import RuleContext
from fraudloom.rules.city_hop import CityHop
from fraudloom.rules.documents import (
    BlacklistedPassport,
    ExpiredContract,
    ExpiredPassport,
)
from fraudloom.rules.labels import INVALID_CONTRACT, INVALID_PASSPORT
from fraudloom.rules.probing import AmountProbing
from fraudloom.rules.report import alerts
from fraudloom.schemas import BLACKLIST, TEXT, TIME, TRANSACTIONS, schema
from tests.support.rows import START, at, to_multiset, day, make_df

ENRICHED_SCHEMA = schema(
    TRANSACTIONS.schema,
    valid_to=TIME,
    fio=TEXT,
    passport_num=TEXT,
    passport_valid_to=TIME,
    phone=TEXT,
    terminal_city=TEXT,
)
OK, NO = "SUCCESS", "REJECT"


def make_enriched_row(second, result=OK, amt=None, city=None, **columns) -> dict:
    amount = None if amt is None else Decimal(amt)
    return dict(
        columns,
        trans_date=at(second),
        oper_result=result,
        amt=amount,
        terminal_city=city,
    )


def evidence(
    spark, rows_by_passport: dict[str, list[dict]], blacklist=()
) -> RuleContext:
    rows = [
        {"trans_id": f"{passport} {index}", "passport_num": passport} | columns
        for passport, transactions in rows_by_passport.items()
        for index, columns in enumerate(transactions)
    ]
    return RuleContext(
        make_df(spark, rows, ENRICHED_SCHEMA),
        make_df(spark, blacklist, BLACKLIST.schema),
    )


def assert_rule_alerts(
    spark, rule, cases: dict[str, tuple[list[dict], list]], blacklist=()
):
    """Check alerts against cases mapping each passport to (rows, alert times in seconds from START)."""
    rows_by_passport = {passport: rows for passport, (rows, _) in cases.items()}
    actual = {passport: [] for passport in cases}
    for alert in (
        alerts(evidence(spark, rows_by_passport, blacklist), [rule])
        .orderBy("event_dt")
        .collect()
    ):
        actual[alert.passport].append((alert.event_dt - START).total_seconds())
    assert actual == {passport: seconds for passport, (_, seconds) in cases.items()}


@pytest.mark.parametrize(
    ("rule", "column"),
    [(ExpiredPassport(), "passport_valid_to"), (ExpiredContract(), "valid_to")],
)
def test_expiry(spark, rule, column):
    expiry = {column: at(0)}
    cases = {
        "at the limit and after": (
            [make_enriched_row(0, **expiry), make_enriched_row(1, **expiry)],
            [1],
        ),
        "no success": (
            [
                make_enriched_row(1, result, **expiry)
                for result in (NO, "success", "SUCCESS ", None)
            ],
            [],
        ),
        "no limit": ([make_enriched_row(1)], []),
    }
    assert_rule_alerts(spark, rule, cases)


def test_blacklist(spark):
    blacklist = [(at(0), "listed"), (at(5), "listed"), (None, "undated"), (at(0), None)]
    cases = {
        "listed": (
            [
                make_enriched_row(0),
                make_enriched_row(1),
                make_enriched_row(9),
                make_enriched_row(20, NO, trans_id="x"),
                make_enriched_row(30, trans_id=None),
            ],
            [1, 9],
        ),
        "shares id and time": (
            [make_enriched_row(20, trans_id="x"), make_enriched_row(21, trans_id="x")],
            [20],
        ),
        "undated": ([make_enriched_row(1)], []),
        None: ([make_enriched_row(1)], []),
    }
    assert_rule_alerts(spark, BlacklistedPassport(), cases, blacklist)


def test_city_hop(spark):
    def make_visits(*visits):
        return [make_enriched_row(second, city=city) for city, second in visits]

    cases = {
        "exactly an hour": (make_visits(("A", 0), ("B", 3600)), [3600]),
        "just over": (make_visits(("A", 0), ("B", 3600.000001)), []),
        "same second": (make_visits(("A", 0), ("B", 0)), []),
        "not the neighbour": (
            make_visits(("A", 0), ("B", 600), ("B", 1200), ("B", 3601)),
            [600, 1200],
        ),
        "there and back": (make_visits(("A", 0), ("B", 600), ("A", 1200)), [600, 1200]),
        "after two at once": (
            make_visits(("A", 0), ("B", 0), ("A", 5), ("A", 9)),
            [5, 9],
        ),
        "across midnight": (
            make_visits(("A", -3600), ("B", -1), ("B", 0), ("B", 1)),
            [-1, 0],
        ),
        "spelling": (make_visits(("A", 0), ("A ", 1)), [1]),
        "unknown city": (make_visits((None, 0), ("B", 1), (None, 2)), []),
        "failure": (
            [
                make_enriched_row(0, NO, city="A"),
                make_enriched_row(1, city="B"),
                make_enriched_row(2, NO, city="A"),
            ],
            [],
        ),
        None: (make_visits(("A", 0), ("B", 1)), []),
    }
    assert_rule_alerts(spark, CityHop(), cases)


def test_amount_probing(spark):
    duplicate_row = make_enriched_row(5, NO, 600, trans_id="twice")
    cases = {
        "exactly twenty minutes": (
            [
                make_enriched_row(0, NO, 900),
                make_enriched_row(300, NO, 600),
                make_enriched_row(1200, OK, 300),
            ],
            [1200],
        ),
        "just over": (
            [
                make_enriched_row(0, NO, 900),
                make_enriched_row(300, NO, 600),
                make_enriched_row(1201, OK, 300),
            ],
            [],
        ),
        "all at once": (
            [
                make_enriched_row(0, NO, 900),
                make_enriched_row(0, NO, 600),
                make_enriched_row(0, OK, 300),
            ],
            [],
        ),
        "two at once": (
            [
                make_enriched_row(0, NO, 900),
                make_enriched_row(1, NO, 600),
                make_enriched_row(1, OK, 300, trans_id="z"),
            ],
            [1],
        ),
        "shares the id": ([make_enriched_row(99999, NO, trans_id="z")], [99999]),
        "equal amounts": (
            [
                make_enriched_row(0, NO, 900),
                make_enriched_row(1, NO, 900),
                make_enriched_row(2, OK, 300),
            ],
            [],
        ),
        "no result": (
            [
                make_enriched_row(0, NO, 900),
                make_enriched_row(1, None, 600),
                make_enriched_row(2, OK, 300),
            ],
            [],
        ),
        "interrupted": (
            [
                make_enriched_row(0, NO, 900),
                make_enriched_row(1, OK, 800),
                make_enriched_row(2, NO, 600),
                make_enriched_row(3, OK, 300),
            ],
            [],
        ),
        "longer": (
            [
                make_enriched_row(0, NO, 900),
                make_enriched_row(1, NO, 800),
                make_enriched_row(2, NO, 600),
                make_enriched_row(3, OK, 300),
            ],
            [3],
        ),
        "repeated middle": (
            [
                make_enriched_row(0, NO, 900),
                duplicate_row,
                duplicate_row,
                make_enriched_row(9, OK, 300),
            ],
            [],
        ),
        "repeated start": (
            [
                duplicate_row,
                duplicate_row,
                make_enriched_row(6, NO, 500),
                make_enriched_row(9, OK, 300),
            ],
            [9],
        ),
        None: (
            [
                make_enriched_row(-1, NO, 900),
                make_enriched_row(60, NO, 600),
                make_enriched_row(120, OK, 300),
            ],
            [120],
        ),
    }
    assert_rule_alerts(spark, AmountProbing(), cases)
    assert_rule_alerts(
        spark, AmountProbing(skip_unknown=True), cases | {None: (cases[None][0], [])}
    )


def test_attempts_without_time_of_day_stay_ordered_across_id_blocks(spark):
    ids = [
        "",
        "1",
        *[f"{block:07d}{n:04d}" for block in (1, 2, 10**6) for n in range(6)],
    ]
    sorted_keys = [
        (time, i)
        for time in (at(0), at(0.5), at(1), None)
        for i in [*sorted(ids), None]
    ]
    df = make_df(
        spark,
        [{"trans_date": time, "trans_id": i} for time, i in sorted_keys],
        ENRICHED_SCHEMA,
    )
    result_df = with_next_two_attempts(df).select(
        "date_1", "trans_id_1", "date_3", "trans_id_3"
    )
    lead_2_keys = [*sorted_keys[2:], (None, None), (None, None)]
    assert to_multiset(result_df) == to_multiset(
        a + b for a, b in zip(sorted_keys, lead_2_keys, strict=True)
    )


def test_alerts_are_deduplicated_per_event_type(spark):
    expired_row = make_enriched_row(1, passport_valid_to=at(0), valid_to=at(0))
    alerts_df = alerts(
        evidence(spark, {"p": [expired_row, expired_row]}, [(at(0), "p")])
    )
    assert to_multiset(alerts_df.select("event_type")) == to_multiset(
        [(INVALID_PASSPORT,), (INVALID_CONTRACT,)]
    )

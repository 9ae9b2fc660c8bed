"""Check that estimates and samples match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fraudloom.analytics import bloom, sketches
from fraudloom.analytics.casework import sample_by_label
from fraudloom.queries import estimates, investigations
from fraudloom.queries.bank_sql import TRANSACTIONS
from fraudloom.queries.reports_sql import DISTINCT_ALERTS
from fraudloom.schemas import ALERT
from tests.support.rows import to_multiset, connect_duckdb, make_df


@pytest.fixture(params=["awkward", "large"])
def bank(request, awkward_bank, sample_data) -> str:
    return awkward_bank if request.param == "awkward" else str(sample_data / "sf0.1")


def test_approx_distinct_cards_within_error_bounds(spark, bank):
    cursor = connect_duckdb(bank).execute(
        f"""SELECT terminal, batch_date, count(*), count(DISTINCT card_num) FROM ({TRANSACTIONS})
            WHERE card_num IS NOT NULL AND terminal IS NOT NULL
            GROUP BY GROUPING SETS (terminal, batch_date, ())"""
    )
    expected = {row[:3]: row[3] for row in cursor.fetchall()}
    actual = {
        row[1:4]: row.approx_cards
        for row in estimates.approx_distinct_cards(spark, bank).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_amount_quantiles_within_error_bounds(spark, bank):
    cursor = connect_duckdb(bank).execute(
        """SELECT batch_date, oper_type, list(amt ORDER BY amt) FROM card_transactions
           WHERE oper_result = 'SUCCESS' AND amt IS NOT NULL GROUP BY ALL"""
    )
    groups = {row[:2]: row[2] for row in cursor.fetchall()}
    for row in estimates.approx_amount_quantiles(spark, bank).collect():
        amounts = groups.pop(row[:2])
        tolerance = 0.002 * len(amounts) + 1
        assert row.n_rows == len(amounts)
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(amounts)
                <= max_rank + tolerance
            )
    assert not groups


def test_approx_heavy_cards_within_error_bounds(spark, bank):
    sql = f"SELECT card_num, count(*) FROM ({TRANSACTIONS}) WHERE card_num IS NOT NULL GROUP BY 1"
    counts = dict(connect_duckdb(bank).execute(sql).fetchall())
    total = sum(counts.values())
    actual = {
        row.card_num: row for row in estimates.approx_heavy_cards(spark, bank).collect()
    }
    assert {card for card, n in counts.items() if n >= 0.002 * total} <= actual.keys()
    for card, row in actual.items():
        assert row.total_rows == total
        assert counts[card] >= 0.001 * total >= abs(row.approx_rows - counts[card])


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    card_expr = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1010 = 1 THEN 'light' ELSE string(id) END"
    actual_df = sketches.find_heavy_hitter_cards(
        spark.range(500_000).select(F.expr(card_expr).alias("card_num"))
    )
    assert [(row.card_num, row.approx_rows) for row in actual_df.collect()] == [
        ("heavy", pytest.approx(1000, abs=500))
    ]


@pytest.mark.parametrize("size", [0, 3, 50, 20_000])
def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path, size
):
    def make_passports(start: int, stop: int):
        return spark.range(start, stop).select(
            F.format_string("%010d", "id").alias("passport")
        )

    bloom.build_bloom_filter(make_passports(0, size), "passport").write.parquet(
        f"{tmp_path}/filter"
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        <= 4 * size + 1024
    )
    filter_df = spark.read.parquet(f"{tmp_path}/filter")
    assert (
        bloom.apply_bloom_filter(make_passports(0, size), "passport", filter_df).count()
        == size
    )
    assert (
        bloom.apply_bloom_filter(
            make_passports(20_000, 120_000), "passport", filter_df
        ).count()
        < 100
    )


def test_blacklist_screen_confirms_candidates_by_exact_match(spark, bank):
    expected_sql = """SELECT passport_num FROM client_snapshots INTERSECT
                SELECT passport_num FROM passport_blacklist WHERE passport_num IS NOT NULL"""
    actual_df = estimates.approx_blacklist_screen(spark, bank)
    assert to_multiset(actual_df.filter("listed").drop("listed")) == to_multiset(
        connect_duckdb(bank).execute(expected_sql).fetchall()
    )


def test_alert_sample_is_complete_spread_over_time_and_deterministic(
    spark, sample_bank
):
    all_alerts = (
        connect_duckdb(sample_bank)
        .execute(f"{DISTINCT_ALERTS} ORDER BY event_dt")
        .fetchall()
    )
    alerts_by_label = defaultdict(list)
    for *alert, label in all_alerts:
        alerts_by_label[label].append(tuple(alert))
    sample = investigations.alert_review_sample(spark, sample_bank).collect()
    for label, population in alerts_by_label.items():
        label_sample = [row for row in sample if row.event_type == label]
        assert sorted(row.draw_no for row in label_sample) == list(
            range(1, min(100, len(population)) + 1)
        )
        assert {row.n_alerts for row in label_sample} == {len(population)}
        relative_ranks = sorted(
            {population.index(row[2:6]) / len(population) for row in label_sample}
        )
        assert relative_ranks == pytest.approx(
            [n / len(label_sample) for n in range(len(label_sample))], abs=0.25
        )
    assert to_multiset(
        sample_by_label(make_df(spark, all_alerts[::-1], ALERT))
    ) == to_multiset(sample)

"""Tests for ML jobs, using held-out accuracy and patterns injected into synthetic data."""

from decimal import Decimal
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fraudloom.models import fraud_score, segments
from fraudloom.models.client_matching import normalize_name, match_clients
from fraudloom.models.sequences import score_transitions
from fraudloom.queries import models
from fraudloom.queries.bank import Bank
from fraudloom.queries.bank_sql import TRANSACTIONS, VERDICTS
from fraudloom.queries.rules_sql import FLAGS
from fraudloom.schemas import CLIENTS
from fraudloom.storage.scratch import materialize
from tests.support.rows import (
    assert_matches_sql,
    at,
    day,
    connect_duckdb,
    make_df,
    write_bank,
)


def test_fraud_score_ranks_held_out_fraud_above_legitimate_transactions(
    spark, sample_bank
):
    scored_df = materialize(models.fraud_score_model(spark, sample_bank))
    holdout_sql = f"""
        SELECT DISTINCT trans_id, trans_date, verdict
        FROM card_transactions LEFT JOIN ({VERDICTS}) USING (trans_id, trans_date)
        WHERE trans_id IS NOT NULL
          AND trans_date >= (SELECT max(batch_date) - 2 FROM card_transactions)
    """
    assert_matches_sql(scored_df.drop("score"), holdout_sql, sample_bank)
    rows = scored_df.collect()
    assert all(0 <= row.score <= 1 for row in rows)
    legit_scores, fraud_scores = (
        np.array([row.score for row in rows if row.verdict == v]) for v in (0, 1)
    )
    assert (fraud_scores[:, None] > legit_scores).mean() >= 0.75


def test_verdicts_after_cutoff_do_not_leak_into_scores(spark, awkward_bank, tmp_path):
    bank = Bank(spark, awkward_bank)
    cutoff = F.lit(at(days=3))
    enriched_df = materialize(bank.enriched())
    reviews_df = bank.reviews()

    def collect_scores(model_name: str, labels_df) -> dict:
        scored_df = fraud_score.train_and_score(
            enriched_df, labels_df, cutoff, f"{tmp_path}/{model_name}"
        )
        return {row[:2]: row.score for row in scored_df.collect()}

    baseline_scores = collect_scores(
        "earlier", reviews_df.filter(F.col("trans_date") < cutoff)
    )
    assert collect_scores("all", reviews_df) == pytest.approx(baseline_scores, abs=1e-6)
    assert set(
        collect_scores(
            "later", reviews_df.filter(F.col("trans_date") >= cutoff)
        ).values()
    ) == {0.5}


def test_segments_are_compact_and_cards_are_assigned_to_nearest_centroid(
    spark, sample_bank
):
    result_df = models.card_behaviour_segments(spark, sample_bank)
    features_sql = f"""
        SELECT card_num, avg(ln(amt)) AS mean_log_amt,
               avg(if(oper_type IN ('WITHDRAW', 'DEPOSIT'), 1, 0)) AS cash_share,
               avg(if(hour(trans_date) < 6, 1, 0)) AS night_share
        FROM ({TRANSACTIONS})
        WHERE oper_result = 'SUCCESS' AND amt > 0
          AND card_num IS NOT NULL AND trans_date IS NOT NULL
        GROUP BY card_num HAVING count(*) >= 5
    """
    assert_matches_sql(result_df.drop("segment"), features_sql, sample_bank)
    matrix = np.array(
        result_df.select(*segments.BEHAVIOUR_FEATURES, "segment").collect()
    )
    features = matrix[:, :3] / matrix[:, :3].std(axis=0)
    labels = matrix[:, 3].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * features.size
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95


def test_segmenting_single_card_assigns_segment_and_saves_model(
    spark, awkward_bank, tmp_path
):
    single_card_df = (
        Bank(spark, awkward_bank).transactions().filter("card_num = '0000'")
    )
    assert (
        segments.segment_cards(single_card_df, f"{tmp_path}/model").first().segment == 0
    )
    assert len(PipelineModel.load(f"{tmp_path}/model").stages[-1].clusterCenters()) == 1


def make_daily_payments() -> list[tuple]:
    """Generate one small payment per day for each of 30 clients, always in their home city."""
    rng, rows = Random(0), []
    for client, day_offset in product(range(30), range(40)):
        timestamp = at(3600 * rng.choice([9, 13, 18]), days=day_offset)
        amount = rng.randint(100, 200)
        city = f"city {client % 3}"
        rows.append(
            (str(client), timestamp, f"{client}/{day_offset}", amount, city, False)
        )
    return rows


def collect_step_scores(spark, rows: list[tuple]) -> dict:
    events_df = make_df(
        spark,
        [
            (*row[:3], None if row[3] is None else Decimal(row[3]), *row[4:])
            for row in rows
        ],
        "passport_num string, trans_date timestamp, trans_id string, amt decimal(15,2),"
        "terminal_city string, flagged boolean",
    )
    return {row.trans_id: row for row in score_transitions(events_df).collect()}


def test_flags_all_simultaneous_anomalies_without_false_positives(spark):
    anomalies = [
        (str(n), at(7200, days=20), f"planted {n}", 90_000, "far", False)
        for n in range(30)
    ]
    scores = collect_step_scores(spark, make_daily_payments() + anomalies)
    assert {trans_id for trans_id, row in scores.items() if row.unusual} == {
        row[2] for row in anomalies
    }


def test_flags_borderline_anomalies_and_scores_new_clients_and_nulls(spark):
    # Baseline clients all pay the same amount in the same city at the same hour.
    baseline_rows = [
        (str(n // 11), at(days=n % 11), str(n), 201, "big", False) for n in range(330)
    ]
    edge_case_rows = [
        *[("small", at(days=n), f"small/{n}", 10, "home", False) for n in range(10)],
        *[("idle", at(days=n), f"idle/{n}", 0, None, False) for n in range(10)],
        *[
            (client, at(days=10), client, 201, "big", False)
            for client in ("small", "idle")
        ],
        ("2", at(days=20), "already flagged", 90_000, "far away", True),
        ("new", at(days=20), "ordinary newcomer", 201, "big", False),
        ("newer", at(60_000), "odd newcomer", 90_000, "far away", False),
        ("3", at(days=20), "blank", None, None, False),
        ("3", None, "undated", None, None, False),
    ]
    scores = collect_step_scores(spark, baseline_rows + edge_case_rows)
    assert (
        scores["small"].unusual and scores["idle"].unusual and "undated" not in scores
    )
    assert scores["already flagged"].rule_hit and not scores["already flagged"].unusual
    assert scores["odd newcomer"].score > 10 * scores["ordinary newcomer"].score > 0
    assert all(np.isfinite(row.score) for row in scores.values())
    assert not any(scores[row[2]].unusual for row in baseline_rows)


def test_unusual_sequences_detect_fraud_missed_by_rules(spark, sample_data):
    bank_path = str(sample_data / "sf0.1")
    result_table = models.unusual_sequence_detection(spark, bank_path).toArrow()
    connection = connect_duckdb(bank_path)
    connection.register("found", result_table)
    joined_pdf = connection.execute(f"""
        WITH expected AS (
            SELECT passport_num, trans_id, trans_date, bool_or(flagged) AS flagged,
                   bool_or(terminal_city IS NOT NULL AND 10 * in_city < in_all) AS rare_city
            FROM (SELECT *, count(*) OVER (PARTITION BY passport_num) AS in_all,
                         count(*) OVER (PARTITION BY passport_num, terminal_city) AS in_city
                  FROM ({FLAGS}))
            WHERE passport_num IS NOT NULL AND trans_id IS NOT NULL AND trans_date IS NOT NULL
            GROUP BY ALL)
        FROM expected FULL JOIN found USING (passport_num, trans_id, trans_date)
        """).df()
    assert (
        len(joined_pdf) == len(result_table)
        and (joined_pdf.rule_hit == joined_pdf.flagged).all()
    )
    assert not (joined_pdf.unusual & joined_pdf.rule_hit).any()

    def compute_roc_auc(scores, is_positive) -> float:
        return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
            ~is_positive
        ).sum()

    unflagged_pdf = joined_pdf[~joined_pdf.rule_hit]
    labelled_pdf = unflagged_pdf.dropna(subset="verdict")
    is_fraud = labelled_pdf.verdict == 1
    assert compute_roc_auc(unflagged_pdf.score, unflagged_pdf.rare_city) >= 0.85
    assert compute_roc_auc(labelled_pdf.score, is_fraud) >= 0.6
    assert labelled_pdf.unusual[is_fraud].mean() >= 0.05
    assert is_fraud[labelled_pdf.unusual].mean() >= 1.5 * is_fraud.mean()


def test_name_variants_normalize_to_same_value(spark):
    variant_groups = [
        ["Жукёва-Шор", "ZHUKYOVA SHOR ", "Žukeva-Šor", "Жукёва-Шор"],
        ["Юрий", "Yuriy", "yurij"],
    ]
    names_df = make_df(
        spark,
        [(n, name) for n, group in enumerate(variant_groups) for name in group],
        "n int, name string",
    )
    normalized = (
        names_df.select("n", normalize_name(F.col("name"))).distinct().collect()
    )
    assert sorted(map(tuple, normalized)) == [(0, "zukevasor"), (1, "urii")]


def test_client_matching_finds_injected_duplicates_without_false_positives(spark):
    rng = Random(0)

    def make_name(cardinality: int) -> str:
        return "".join(
            "бвгдклмнпр"[int(digit)] + "а"
            for digit in f"{rng.randrange(cardinality):03d}"
        )

    def make_client(client_id: str) -> dict:
        return {
            "client_id": client_id,
            "last_name": make_name(900),
            "first_name": make_name(150),
            "patronymic": make_name(150),
            "date_of_birth": at(days=-rng.randrange(7000, 25000)),
            "passport_num": f"00{rng.randrange(10**8):08d}",
            "phone": rng.choice(["+0 000 000-00-00", f"+0 {rng.randrange(10**9)}"]),
        }

    originals = [make_client(f"a{index:03d}") for index in range(600)]
    changed_fields = [
        ("phone",),
        ("passport_num", "phone"),
        ("last_name", "passport_num", "phone"),
        ("first_name",),
    ]
    duplicates = []
    for index, original in enumerate(originals[:80]):
        new_values = make_client(f"b{index:03d}")
        duplicate = original | {
            field: new_values[field]
            for field in ("client_id", *changed_fields[index % 4])
        }
        duplicates.append(
            duplicate | {"patronymic": duplicate["patronymic"].upper() + " "}
        )
    twin_sibling = originals[99] | {
        "client_id": "twin",
        "first_name": "иная",
        "passport_num": "1",
    }
    unmatchable = [
        twin_sibling,
        {"client_id": "blank"},
        originals[0] | {"client_id": None},
    ]
    records = originals + duplicates + unmatchable
    result_rows = match_clients(make_df(spark, records, CLIENTS.schema)).collect()
    assert len(result_rows) == len(records) - 1
    assert {
        row.client_id: row.person_id
        for row in result_rows
        if row.client_id != row.person_id
    } == {f"b{index:03d}": f"a{index:03d}" for index in range(80)}


def test_fuzzy_matching_links_name_variants_but_not_twin_siblings(
    spark, sample_bank, tmp_path
):
    name_variants = [
        ("Наталья", "Наталия"),
        ("Софья", "София"),
        ("Александр", "Alexander"),
        ("Алексей", "Alexey"),
        ("Дмитрий", "Dmitry"),
        ("Юлия", "Julia"),
        ("Максим", "Maxim"),
        ("Светлана", "Свтелана"),
    ]
    sibling_names = [
        ("Александр", "Александра"),
        ("Марина", "Карина"),
        ("Алина", "Алёна"),
        ("Ян", "Яна"),
    ]
    # Apart from the ID, the records in each synthetic pair differ only in first name and passport.
    synthetic_clients = [
        {
            "client_id": f"planted {pair_index:02d}{side}",
            "last_name": f"Выдумкин{suffix}",
            "first_name": name,
            "patronymic": f"Небылич{suffix}",
            "date_of_birth": at(days=-9000 - pair_index),
            "passport_num": f"9999 {pair_index:05d}{side}",
            "phone": f"+0 999 {pair_index:07d}",
            "batch_date": day(0),
        }
        for pair_index, (pair, suffix) in enumerate(
            zip(name_variants + sibling_names, "абвгдеклмопр")
        )
        for side, name in enumerate(pair)
    ]
    same_name_clients = [
        {"client_id": f"namesake {n}", "first_name": "Светлана"} for n in range(9)
    ]
    sample_clients = (
        connect_duckdb(sample_bank).execute("FROM client_snapshots").fetchall()
    )
    bank_path = write_bank(
        tmp_path,
        client_snapshots=[*sample_clients, *synthetic_clients, *same_name_clients],
    )
    matched_df = models.fuzzy_client_matching(spark, bank_path).filter(
        "client_id > 'a' AND n_clients > 1"
    )
    assert {row.client_id: row.person_id for row in matched_df.collect()} == {
        f"planted {pair_index:02d}{side}": f"planted {pair_index:02d}0"
        for pair_index, side in product(range(len(name_variants)), range(2))
    }


def test_office_client_matching_tolerates_typos(spark, sample_bank):
    result_table = models.office_client_matching(spark, sample_bank).toArrow()
    connection = connect_duckdb(sample_bank)
    connection.register("found", result_table)
    # Treat a match on passport digits and date of birth as ground truth, even if the names differ.
    n_records, recall, n_matched = connection.execute("""
        SELECT count(*), avg((known_as IS NOT NULL)::INT) FILTER (certain), count(known_as)
        FROM found JOIN (
            SELECT record_id, EXISTS (
                FROM client_snapshots s WHERE s.date_of_birth = o.date_of_birth
                 AND replace(s.passport_num, ' ', '') = replace(o.passport_num, ' ', '')) AS certain
            FROM office_clients o) USING (record_id)
        """).fetchone()
    assert (
        n_records == len(result_table)
        and recall >= 0.95
        and 0.25 <= n_matched / n_records <= 0.7
    )

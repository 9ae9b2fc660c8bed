"""Queries for investigating fraud alerts and evaluating rule quality."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.analytics import casework, clients, rule_quality, terminals, velocity
from fraudloom.analytics.blacklist import find_retroactive_hits
from fraudloom.functions.clock import batch_timestamp
from fraudloom.operators.batches import latest_date
from fraudloom.queries.bank import Bank
from fraudloom.rules.base import RuleContext
from fraudloom.rules.report import alerts, flag_transactions
from fraudloom.schemas import CARDS, CLIENTS, TRANSACTIONS
from fraudloom.storage.scratch import materialize, only_result


@only_result
def daily_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count alerts and distinct passports per day and label."""
    return casework.build_daily_summary(alerts(Bank(spark, folder).evidence()))


@only_result
def repeat_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 100 people to investigate by distinct labels, then by alert count."""
    return casework.rank_top_offenders(alerts(Bank(spark, folder).evidence()))


@only_result
def alert_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each person's alerts into cases, so that each incident is investigated once."""
    return casework.sessionize_alerts(alerts(Bank(spark, folder).evidence()))


@only_result
def alert_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of 100 alerts per label for manual review."""
    return casework.sample_by_label(materialize(alerts(Bank(spark, folder).evidence())))


@only_result
def rule_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the alert volume of the two sequence rules across a range of time thresholds."""
    enriched = Bank(spark, folder).enriched(store_terminals=True)
    return rule_quality.sweep_thresholds(RuleContext(enriched))


@only_result
def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count transactions flagged by each combination of the five rules, including single rules."""
    flagged = flag_transactions(Bank(spark, folder).evidence(), ["passport_num", "amt"])
    return rule_quality.compute_rule_overlap(flagged)


@only_result
def rule_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each rule's precision and recall against analyst verdicts."""
    bank = Bank(spark, folder)
    flagged = flag_transactions(bank.evidence(), TRANSACTIONS.key)
    return rule_quality.compute_precision_and_recall(flagged, bank.reviews())


@only_result
def terminal_risk_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 10 terminals in each city by share of flagged transactions."""
    flagged = flag_transactions(
        Bank(spark, folder).evidence(), ["terminal_city", "terminal"]
    )
    return terminals.rank_terminals_by_risk(flagged)


@only_result
def fraud_exposure_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up total and flagged amounts by city and terminal type, with subtotals."""
    columns = ["terminal_city", "terminal_type", "oper_result", "amt"]
    return terminals.build_exposure_rollup(
        flag_transactions(Bank(spark, folder).evidence(), columns)
    )


def common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    """Find possibly compromised terminals, used by many cards shortly before confirmed fraud."""
    bank = Bank(spark, folder)
    return terminals.find_common_purchase_points(bank.transactions(), bank.reviews())


@only_result
def terminal_risk_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Score every card and terminal by propagating risk from cards with confirmed fraud."""
    bank = Bank(spark, folder)
    return terminals.propagate_risk(bank.transactions(), bank.reviews())


def card_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling card velocity features at each transaction time, for rules and models."""
    return velocity.compute_card_velocity(Bank(spark, folder).transactions())


@only_result
def retroactive_blacklist_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful transactions that were missed because the blacklist entry arrived later."""
    bank = Bank(spark, folder)
    return find_retroactive_hits(bank.owned_facts(), bank.blacklist())


@only_result
def spend_after_client_change(spark: SparkSession, folder: str) -> DataFrame:
    """Sum spend in the 48 hours after a phone or passport change, an account takeover signal."""
    bank = Bank(spark, folder)
    return clients.compute_spend_after_changes(
        bank.history(CLIENTS, null_safe=True), bank.owned_facts()
    )


def expiry_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """List cards whose contract or passport expires within 30 days, so owners can be notified."""
    bank = Bank(spark, folder)
    as_of = batch_timestamp(latest_date(bank.deliveries(CARDS)))
    return clients.build_expiry_watchlist(bank.owners(), bank.transactions(), as_of)


def shared_passports(spark: SparkSession, folder: str) -> DataFrame:
    """Find passports shared by multiple client records, which the rules treat as one person."""
    bank = Bank(spark, folder)
    return clients.find_shared_passports(bank.current(CLIENTS), bank.owners())


@only_result
def linked_client_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each client to a ring: a connected component linked by shared passports or phones."""
    return clients.find_client_rings(Bank(spark, folder).deliveries(CLIENTS))


@only_result
def blacklist_link_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return clients linked to a blacklisted person, with the shortest path length in hops."""
    bank = Bank(spark, folder)
    return clients.compute_distance_to_blacklist(
        bank.deliveries(CLIENTS), bank.blacklist()
    )

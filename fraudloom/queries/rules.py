"""Queries for each of the five fraud rules and their intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.analytics import attempts, travel
from fraudloom.analytics.blacklist import screen_transactions
from fraudloom.functions.columns import is_successful
from fraudloom.queries.bank import Bank, cast_to_string
from fraudloom.rules.base import RuleContext, FlagRule
from fraudloom.rules.city_hop import CityHop
from fraudloom.rules.documents import (
    BlacklistedPassport,
    ExpiredContract,
    ExpiredPassport,
)
from fraudloom.rules.probing import AmountProbing
from fraudloom.rules.report import alerts, flag_transactions
from fraudloom.storage.scratch import only_result

TRACE_COLUMNS = (
    "trans_id",
    "trans_date",
    "amt",
    "card_num",
    "terminal",
    "passport_num",
)


def fraud_expired_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for successful transactions after the owner's passport expired."""
    return alerts(
        RuleContext(Bank(spark, folder).owned_transactions()), [ExpiredPassport()]
    )


def fraud_expired_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for successful transactions after the account's contract expired."""
    return alerts(
        RuleContext(Bank(spark, folder).owned_transactions()), [ExpiredContract()]
    )


@only_result
def fraud_blacklisted_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for successful transactions after the owner's passport was blacklisted."""
    bank = Bank(spark, folder)
    return alerts(
        RuleContext(bank.owned_transactions(), bank.blacklist()),
        [BlacklistedPassport()],
    )


@only_result
def fraud_city_hop(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts when a person transacts successfully in a second city within an hour."""
    return alerts(RuleContext(Bank(spark, folder).enriched()), [CityHop()])


@only_result
def fraud_amount_probing(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for two failures then a success, with decreasing amounts, within 20 minutes."""
    return alerts(
        RuleContext(Bank(spark, folder).owned_transactions()), [AmountProbing()]
    )


@only_result
def flagged_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flagged transaction with the rules it triggered."""
    flagged_df = flag_transactions(
        Bank(spark, folder).evidence(store_terminals=True), TRACE_COLUMNS
    )
    return flagged_df.filter("flagged").drop("flagged")


def successful_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return successful enriched transactions, the input to four of the rules."""
    return cast_to_string(
        Bank(spark, folder).enriched().filter(is_successful()), "passport_valid_to"
    )


def blacklist_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Check every transaction, including failed attempts, against its owner's blacklist entries."""
    bank = Bank(spark, folder)
    return screen_transactions(bank.owned_transactions(), bank.blacklist())


@only_result
def blacklist_join_back(spark: SparkSession, folder: str) -> DataFrame:
    """Return successful transactions that share an ID and timestamp with a blacklist match."""
    bank = Bank(spark, folder)
    context = RuleContext(bank.owned_transactions(), bank.blacklist())
    return _get_rule_hits(context, BlacklistedPassport())


@only_result
def city_hop_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all pairs of successful transactions by one person in two cities within an hour."""
    return travel.find_city_hop_pairs(Bank(spark, folder).enriched())


@only_result
def city_hop_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate city hops by route to help distinguish neighbouring towns and typos from fraud."""
    return travel.aggregate_city_hop_routes(
        Bank(spark, folder).enriched(store_terminals=True)
    )


@only_result
def next_two_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction with the same person's next two, as input for sequence rules."""
    return attempts.with_next_two_attempts(Bank(spark, folder).owned_transactions())


@only_result
def elapsed_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seconds from each transaction to each of the same person's next two."""
    return attempts.compute_attempt_gaps(Bank(spark, folder).owned_transactions())


@only_result
def condition_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag which probing conditions each transaction meets, for near-miss analysis."""
    return attempts.evaluate_probing_conditions(
        Bank(spark, folder).owned_transactions()
    )


@only_result
def probe_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return transactions whose ID matches the final, successful attempt of a probing sequence."""
    return _get_rule_hits(
        RuleContext(Bank(spark, folder).owned_transactions()), AmountProbing()
    )


@only_result
def probing_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return complete probing sequences of any length, from the first failure to the success."""
    return attempts.find_probing_sequences(Bank(spark, folder).owned_transactions())


def _get_rule_hits(context: RuleContext, rule: FlagRule) -> DataFrame:
    flagged_df = flag_transactions(context, TRACE_COLUMNS, [rule])
    return flagged_df.filter("flagged").select(*TRACE_COLUMNS)

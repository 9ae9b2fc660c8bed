"""ML queries: fraud scoring, segmentation, outlier detection, rule mining and entity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.analytics.verdicts import with_verdict
from fraudloom.models import (
    client_matching,
    fraud_score,
    outliers,
    rule_mining,
    segments,
    sequences,
)
from fraudloom.operators.batches import latest_date
from fraudloom.operators.enrich import enrich
from fraudloom.operators.joins import union_by_name
from fraudloom.queries.bank import Bank
from fraudloom.rules.report import flag_transactions
from fraudloom.schemas import CLIENTS, TERMINALS
from fraudloom.storage.scratch import new_application_scratch_path, only_result

# The scoring period starts this many days before the latest batch date.
SCORING_DAYS = 2


@only_result
def fraud_score_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a fraud model on older reviewed transactions and score recent transactions."""
    bank = Bank(spark, folder)
    cutoff = F.date_sub(latest_date(bank.transactions()), SCORING_DAYS).cast(
        "timestamp"
    )
    model_path = new_application_scratch_path(spark, "fraud-score")
    return fraud_score.train_and_score(
        bank.enriched(), bank.reviews(), cutoff, model_path
    )


@only_result
def card_behaviour_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cards into five segments by transaction amounts, cash usage and night activity."""
    model_path = new_application_scratch_path(spark, "segments")
    return segments.segment_cards(Bank(spark, folder).transactions(), model_path)


@only_result
def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return successful transactions with amounts far above the card's median."""
    return outliers.find_amount_outliers(Bank(spark, folder).transactions())


@only_result
def candidate_rule_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Mine combinations of transaction features that analysts mostly labelled as fraud."""
    bank = Bank(spark, folder)
    labelled_df = with_verdict(
        bank.transactions().drop("batch_date"), bank.reviews(), "inner"
    )
    enriched_df = enrich(labelled_df.distinct(), bank.owners(), bank.current(TERMINALS))
    return rule_mining.mine_candidate_rules(enriched_df)


@only_result
def unusual_sequence_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Score each transaction's deviation from its owner's usual location, time and amount.

    A transaction is unusual if it deviates strongly but triggers no rule. Verdicts are joined for
    reference and do not affect the score.
    """
    bank = Bank(spark, folder)
    flagged_df = flag_transactions(bank.evidence(), sequences.EVENT_COLUMNS)
    return with_verdict(sequences.score_transitions(flagged_df), bank.reviews())


@only_result
def fuzzy_client_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each client ID to a person, allowing for passport, surname and spelling changes."""
    bank = Bank(spark, folder)
    return client_matching.match_clients(
        union_by_name([bank.deliveries(CLIENTS), bank.client_history()])
    )


@only_result
def office_client_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match records entered manually at the offices to the bank's existing clients."""
    bank = Bank(spark, folder)
    register_df = union_by_name([bank.deliveries(CLIENTS), bank.client_history()])
    return client_matching.match_to_register(bank.office_clients(), register_df)

"""Analyst verdicts, used as ground-truth labels for rule evaluation and model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.operators.joins import lookup
from fraudloom.schemas import TRANSACTIONS

FRAUD = 1


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `verdict` for each transaction: 1 for fraud, 0 for legitimate."""
    return (
        reviews.dropna(subset=[*TRANSACTIONS.key, "is_fraud"])
        .groupBy(*TRANSACTIONS.key)
        .agg(
            F.max_by("is_fraud", F.struct("reviewed_at", "review_id")).alias("verdict")
        )
    )


def with_verdict(
    transactions: DataFrame, reviews: DataFrame, how: str = "left"
) -> DataFrame:
    return lookup(transactions, get_latest_verdicts(reviews), TRANSACTIONS.key, how)


def find_defrauded_cards(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return cards with confirmed fraud and the time of each card's first case, `fraud_at`."""
    return (
        with_verdict(transactions.dropna(subset="card_num"), reviews, "inner")
        .filter(F.col("verdict") == FRAUD)
        .groupBy("card_num")
        .agg(F.min("trans_date").alias("fraud_at"))
    )

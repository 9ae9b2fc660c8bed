"""Mine frequent feature combinations with a high fraud rate as candidates for new rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.analytics.verdicts import FRAUD
from fraudloom.functions.columns import is_night

LARGE_AMOUNT = 10_000


def mine_candidate_rules(
    cases: DataFrame, min_cases: int = 5, min_fraud_rate: float = 0.5
) -> DataFrame:
    """Return itemsets that meet both `min_cases` (support) and `min_fraud_rate` (confidence).

    `cases` are enriched transactions with a `verdict`. Each has at most six features, so cases are
    first aggregated by feature set, and all non-empty subsets of each set are then enumerated.
    """
    features = F.array(
        F.concat(F.lit("type="), "oper_type"),
        F.concat(F.lit("device="), "terminal_type"),
        F.concat(F.lit("city="), "terminal_city"),
        F.when(is_night(), "night"),
        F.when(F.col("amt") >= LARGE_AMOUNT, "large"),
        F.when(F.isnull("passport_num"), "no_passport"),
    )
    bitmasks = F.sequence(F.lit(1), F.pow(2, F.size("profile")).cast("int") - 1)
    itemset = F.filter("profile", lambda _, position: F.getbit("mask", position) == 1)
    return (
        cases.groupBy(F.array_sort(F.array_compact(features)).alias("profile"))
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if(F.col("verdict") == FRAUD).alias("n_fraud"),
        )
        .filter(F.size("profile") > 0)
        .withColumn("mask", F.explode(bitmasks))
        .groupBy(itemset.alias("traits"))
        .agg(F.sum("n_cases").alias("n_cases"), F.sum("n_fraud").alias("n_fraud"))
        .filter(F.col("n_cases") >= min_cases)
        .filter(F.col("n_fraud") >= min_fraud_rate * F.col("n_cases"))
        .withColumn("traits", F.array_join("traits", "|"))
    )

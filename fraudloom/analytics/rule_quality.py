"""Rule evaluation: threshold sweeps, overlap, and precision and recall against analyst verdicts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.analytics.verdicts import FRAUD, with_verdict
from fraudloom.functions.clock import seconds_interval
from fraudloom.functions.columns import total
from fraudloom.operators.sieve import bloom_filter_rows
from fraudloom.rules.base import RuleContext
from fraudloom.rules.city_hop import CityHop
from fraudloom.rules.probing import AmountProbing
from fraudloom.rules.report import (
    ALERT_COLUMNS,
    STANDARD_FLAGS,
    run_pattern_searches,
    materialize_for_rules,
)
from fraudloom.schemas import TRANSACTIONS

SWEEP_LIMITS = (300, 600, 1200, 1800, 3600, 7200)


def sweep_thresholds(
    context: RuleContext, limits: Sequence[int] = SWEEP_LIMITS
) -> DataFrame:
    """Count the alerts and passports that each sequence rule would report at each time limit.

    Each rule runs once with the largest limit and records the minimum limit that triggers each alert.
    """
    rules = hop, probing = CityHop(max(limits)), AmountProbing(max(limits))
    context = materialize_for_rules(context, rules, list(ALERT_COLUMNS))
    hop_hits, probing_hits = (
        rule.flag(
            bloom_filter_rows(context.transactions, findings, rule.found_by), findings
        ).filter(rule.name)
        for rule, findings in zip(
            rules, run_pattern_searches(context, rules), strict=True
        )
    )
    hop_counts = _count_alerts_by_limit(
        hop.name, hop_hits, F.col("trans_date") - F.col("seen_elsewhere"), limits
    )
    return hop_counts.union(
        _count_alerts_by_limit(
            probing.name, probing_hits, F.col("probing_took"), limits
        )
    )


def _count_alerts_by_limit(
    rule_name: str, hits: DataFrame, min_limit: Column, limits: Sequence[int]
) -> DataFrame:
    passport_counts = (
        hits.groupBy(*ALERT_COLUMNS)
        .agg(F.min(min_limit).alias("needs"))
        .groupBy("passport_num")
        .agg(
            *[
                F.count_if(F.col("needs") <= seconds_interval(n)).alias(f"within_{n}")
                for n in limits
            ]
        )
    )

    def build_counts(limit: int) -> Column:
        n_alerts = F.col(f"within_{limit}")
        return F.struct(
            F.lit(rule_name).alias("rule"),
            F.lit(limit).alias("limit_seconds"),
            F.zeroifnull(F.sum(n_alerts)).alias("n_alerts"),
            F.count_if(F.isnotnull("passport_num") & (n_alerts > 0)).alias(
                "n_passports"
            ),
        )

    return passport_counts.agg(
        F.array(*map(build_counts, limits)).alias("rows")
    ).select(F.inline("rows"))


def compute_rule_overlap(
    flagged: DataFrame, flags: Sequence[str] = STANDARD_FLAGS
) -> DataFrame:
    """Compute totals for each combination of rules that fires on at least one transaction."""
    return (
        flagged.filter("flagged")
        .groupBy(*flags)
        .agg(
            F.count("*").alias("n_transactions"),
            F.count_distinct("passport_num").alias("n_passports"),
            total("amt").alias("total_amt"),
        )
    )


def compute_precision_and_recall(
    flagged: DataFrame, reviews: DataFrame, flags: Sequence[str] = STANDARD_FLAGS
) -> DataFrame:
    """Score each rule, and their union (`any`), against the verdicts on distinct transactions."""
    flag_by_rule = {flag: flag for flag in flags} | {"any": "flagged"}
    is_fraud = F.col("verdict") == FRAUD
    transactions = (
        with_verdict(flagged.dropna(subset=list(TRANSACTIONS.key)), reviews)
        .filter(F.col("flagged") | is_fraud)
        .groupBy(*TRANSACTIONS.key, "verdict")
        .agg(*[F.bool_or(flag).alias(flag) for flag in flag_by_rule.values()])
    )

    def score_rule(rule_name: str, is_flagged: Column) -> Column:
        n_reviewed = F.count_if(is_flagged & F.isnotnull("verdict"))
        n_fraud = F.count_if(is_flagged & is_fraud)
        return F.struct(
            F.lit(rule_name).alias("rule"),
            F.count_if(is_flagged).alias("n_flagged"),
            n_reviewed.alias("n_reviewed"),
            n_fraud.alias("n_fraud"),
            F.try_divide(n_fraud, n_reviewed).alias("precision"),
            F.try_divide(n_fraud, F.count_if(is_fraud)).alias("recall"),
        )

    scores = F.array(
        *[
            score_rule(rule_name, F.col(flag))
            for rule_name, flag in flag_by_rule.items()
        ]
    )
    return transactions.agg(scores.alias("rows")).select(F.inline("rows"))

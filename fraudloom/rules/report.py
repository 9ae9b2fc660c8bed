"""Evaluate a set of rules to flag transactions or produce deduplicated alerts for the report."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fraudloom.functions.columns import all_of, any_of
from fraudloom.operators.joins import union_by_name
from fraudloom.operators.sieve import with_bloom_filter_flag
from fraudloom.rules.base import (
    RuleContext,
    FlagRule,
    PatternRule,
    QueryRule,
    RowRule,
    Rule,
)
from fraudloom.rules.city_hop import CityHop
from fraudloom.rules.documents import (
    BlacklistedPassport,
    ExpiredContract,
    ExpiredPassport,
)
from fraudloom.rules.probing import AmountProbing
from fraudloom.session import run_concurrently
from fraudloom.storage.scratch import materialize

STANDARD_RULES = (
    ExpiredPassport(),
    BlacklistedPassport(),
    ExpiredContract(),
    CityHop(),
    AmountProbing(),
)
STANDARD_FLAGS = tuple(rule.name for rule in STANDARD_RULES)

# Maps enriched transaction columns to their names in the alert schema.
ALERT_COLUMNS = {
    "trans_date": "event_dt",
    "passport_num": "passport",
    "fio": "fio",
    "phone": "phone",
}


def materialize_for_rules(
    evidence: RuleContext, rules: Sequence[FlagRule], output_cols: Sequence[str]
) -> RuleContext:
    """Materialize the enriched transactions, pruned to the columns the rules or caller need."""
    required_cols = {*output_cols, *evidence.scope}.union(
        *[rule.reads for rule in rules]
    )
    df = evidence.transactions.select(sorted(required_cols))
    return replace(evidence, transactions=df if evidence.stored else materialize(df))


def ensure_materialized(evidence: RuleContext) -> RuleContext:
    """Materialize the full enriched transactions for query rules, if not already materialized."""
    if evidence.stored:
        return evidence
    return replace(
        evidence, transactions=materialize(evidence.transactions), stored=True
    )


def run_pattern_searches(
    evidence: RuleContext, rules: Sequence[PatternRule]
) -> list[DataFrame]:
    """Run the rules' searches concurrently.

    The results are materialized so Spark knows their size and, when they are small, can join them
    back without shuffling the transactions.
    """

    def run_search(rule: PatternRule) -> DataFrame:
        return materialize(rule.search(evidence))

    return run_concurrently(
        evidence.transactions.sparkSession, [partial(run_search, r) for r in rules]
    )


def flag_transactions(
    evidence: RuleContext,
    output_cols: Sequence[str],
    rules: Sequence[FlagRule] = STANDARD_RULES,
) -> DataFrame:
    """Return each transaction's `output_cols`, a flag per rule, and an overall `flagged` column."""
    pattern_rules = [rule for rule in rules if isinstance(rule, PatternRule)]
    if pattern_rules:
        evidence = materialize_for_rules(evidence, rules, output_cols)
    predicates = {
        rule.name: rule.fires() for rule in rules if isinstance(rule, RowRule)
    }
    # Unlike coalesce, converting null to false this way allows predicate pushdown on the flag.
    df = evidence.transactions.withColumns(
        {n: p & p.isNotNull() for n, p in predicates.items()}
    )
    rule_matches = list(
        zip(pattern_rules, run_pattern_searches(evidence, pattern_rules), strict=True)
    )
    flag_cols = [rule.name for rule in rules]
    any_flag = any_of(map(F.col, flag_cols))
    unflagged_dfs = []
    if pattern_rules and all(rule.found_by for rule in pattern_rules):
        # Prefilter with Bloom filters so that only candidate rows reach the exact joins.
        for rule, matches in rule_matches:
            df = with_bloom_filter_flag(df, matches, rule.found_by, rule.name)
        false_flags = [F.lit(False).alias(name) for name in (*flag_cols, "flagged")]
        df, unflagged_dfs = df.filter(any_flag), [
            df.filter(~any_flag).select(*output_cols, *false_flags)
        ]
    for rule, matches in rule_matches:
        df = rule.flag(df.drop(rule.name), matches)
    return union_by_name(
        [df.select(*output_cols, *flag_cols, any_flag.alias("flagged")), *unflagged_dfs]
    )


def validate_query_rules(evidence: RuleContext, rules: Sequence[QueryRule]) -> None:
    """Plan each query without reading any data, so that invalid queries fail fast."""
    for rule in rules:
        rule.select(evidence.transactions, evidence.blacklist)


def raw_alerts(
    evidence: RuleContext, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return one alert for each rule and reportable transaction that triggers it."""
    output_cols = [
        *ALERT_COLUMNS,
        *evidence.scope,
        *filter(None, [evidence.reportable]),
    ]
    alert_dfs = []
    if query_rules := [rule for rule in rules if not isinstance(rule, FlagRule)]:
        validate_query_rules(evidence, query_rules)
        evidence = ensure_materialized(evidence)
        for rule, tables in product(query_rules, _split_by_scope(evidence)):
            alert_dfs.append(
                rule.select(*tables).select(
                    *output_cols, F.lit(rule.label).alias("event_type")
                )
            )
    if flag_rules := [rule for rule in rules if isinstance(rule, FlagRule)]:
        labels = F.array_compact(
            F.array(*[F.when(F.col(r.name), r.label) for r in flag_rules])
        )
        flagged = flag_transactions(evidence, output_cols, flag_rules).filter("flagged")
        alert_dfs.append(
            flagged.select(*output_cols, F.explode(labels).alias("event_type"))
        )
    return (
        union_by_name(alert_dfs)
        .filter(evidence.reportable or "true")
        .select(*ALERT_COLUMNS, "event_type", *evidence.scope)
        .withColumnsRenamed(ALERT_COLUMNS)
    )


def alerts(evidence: RuleContext, rules: Sequence[Rule] = STANDARD_RULES) -> DataFrame:
    """Return the rules' alerts, deduplicated by person, timestamp and label."""
    return raw_alerts(evidence, rules).distinct()


def _split_by_scope(evidence: RuleContext) -> list[tuple[DataFrame, DataFrame | None]]:
    """Split the transactions and blacklist by batch so queries can't match rows across batches."""
    transactions = evidence.transactions
    blacklist = evidence.blacklist
    batches = (
        transactions.select(*evidence.scope).distinct().collect()
        if evidence.scope
        else []
    )

    def get_batch_tables(batch: Row) -> tuple[DataFrame, DataFrame | None]:
        in_batch = all_of(F.col(name) == batch[name] for name in evidence.scope)
        if evidence.cumulative:
            blacklist_to_date = blacklist.filter(
                F.col("batch_date") <= batch.batch_date
            )
            return transactions.filter(in_batch), blacklist_to_date.withColumn(
                "batch_date", F.lit(batch.batch_date)
            )
        return transactions.filter(in_batch), (
            None if blacklist is None else blacklist.filter(in_batch)
        )

    return [get_batch_tables(batch) for batch in batches] or [(transactions, blacklist)]

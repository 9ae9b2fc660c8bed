"""Fraud report queries: single-batch backfills, daily reports and end-to-end warehouse runs."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.analytics.casework import diff_backfill
from fraudloom.functions.clock import batch_timestamp
from fraudloom.operators.batches import batch_dates
from fraudloom.operators.joins import union_by_name
from fraudloom.plans.facts import FactTable
from fraudloom.plans.reports import ReportTable
from fraudloom.plans.warehouse import Warehouse, run_warehouse
from fraudloom.queries.bank import Bank
from fraudloom.rules.base import RuleContext, Rule
from fraudloom.rules.daily import batches_with_lookback, isolated_batches
from fraudloom.rules.report import (
    STANDARD_RULES,
    alerts,
    validate_query_rules,
    raw_alerts,
    ensure_materialized,
)
from fraudloom.rules.sql_rules import (
    RULEBOOKS,
    STARTER_RULES,
    packaged_rules,
    read_rules,
)
from fraudloom.schemas import DIMENSIONS, FACTS
from fraudloom.session import run_concurrently
from fraudloom.sources.systems import ExportedSnapshots
from fraudloom.storage.scratch import (
    new_application_scratch_path,
    only_result,
    scratch_scope,
)

# Example analyst query against the published tables.
ALERT_OVERVIEW = """
WITH people AS (
    SELECT DISTINCT report_dt, event_type, passport FROM dwh_report WHERE passport IS NOT NULL),
alerts AS (
    SELECT report_dt, event_type, count(*) AS n_alerts, count(DISTINCT passport) AS n_passports
    FROM dwh_report GROUP BY ALL),
listed AS (
    SELECT report_dt, event_type, count(*) AS n
    FROM people LEFT SEMI JOIN dwh_passport_blacklist ON passport = passport_num GROUP BY ALL),
clients AS (
    SELECT report_dt, event_type, count(DISTINCT client_id) AS n
    FROM people JOIN dwh_clients_history
      ON passport = passport_num AND report_dt BETWEEN effective_from AND effective_to
    GROUP BY ALL),
batches AS (
    SELECT timestamp(batch_date + 1) AS report_dt, count(*) AS n FROM dwh_transactions GROUP BY ALL)
SELECT report_dt, event_type, n_alerts, n_passports, zeroifnull(listed.n) AS n_listed,
       zeroifnull(clients.n) AS n_clients, zeroifnull(batches.n) AS n_batch_transactions
FROM alerts
LEFT JOIN listed USING (report_dt, event_type)
LEFT JOIN clients USING (report_dt, event_type)
LEFT JOIN batches USING (report_dt)
"""


def fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the five standard rules to all staged transactions as one batch and store the alerts."""
    bank = Bank(spark, folder)
    bank.require([*FACTS, *DIMENSIONS])
    return _backfill_report(bank, bank.evidence(), STANDARD_RULES).orderBy(
        F.asc_nulls_last("event_dt")
    )


def custom_rule_report(spark: SparkSession, folder: str, *rule_files: str) -> DataFrame:
    """Build the report from the given SQL rule files, defaulting to the two starter rules."""
    bank = Bank(spark, folder)
    if rule_files:
        return _backfill_report(bank, bank.evidence(), read_rules(spark, *rule_files))
    return _backfill_report(
        bank, RuleContext(bank.enriched()), packaged_rules(*STARTER_RULES)
    )


def sql_rulebook_report(
    spark: SparkSession,
    folder: str,
    rulebooks: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Store a report for each rulebook, a named list of SQL files replacing the built-in rules.

    The defaults are a rulebook of the five standard rules and an edited one with shorter time
    limits, no contract rule and only the latest blacklist batch.
    """
    if rulebooks is None:
        rule_sets = {name: packaged_rules(*files) for name, files in RULEBOOKS.items()}
    else:
        rule_sets = {
            name: read_rules(spark, *files) for name, files in rulebooks.items()
        }
    bank = Bank(spark, folder)
    context = bank.evidence()
    for rules in rule_sets.values():
        validate_query_rules(context, rules)
    with scratch_scope(spark):
        context = ensure_materialized(context)
        jobs = [
            partial(_backfill_report, bank, context, rules)
            for rules in rule_sets.values()
        ]
        reports = zip(rule_sets, run_concurrently(spark, jobs), strict=True)
    return union_by_name(
        df.select(F.lit(name).alias("rulebook"), "*") for name, df in reports
    )


@only_result
def alert_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per rule and matching transaction, before deduplication."""
    return raw_alerts(Bank(spark, folder).evidence(store_terminals=True))


@only_result
def distinct_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return deduplicated alerts from the five standard rules without storing a report."""
    return alerts(Bank(spark, folder).evidence())


def daily_fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build an isolated, point-in-time report for each staged day that has both feeds."""
    bank = Bank(spark, folder)
    report = ReportTable(spark, new_application_scratch_path(spark, "report"))
    with scratch_scope(spark):
        report.append_ready(
            bank.transactions(), bank.blacklist(), bank.stored_histories()
        )
    return report.read()


def daily_report_with_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Report each day with a cumulative blacklist and one-hour lookback, ignoring resent rows."""
    bank = Bank(spark, folder)
    warehouse_path = new_application_scratch_path(spark, "report")
    fact_tables = [FactTable(spark, warehouse_path, fact) for fact in FACTS]
    run_concurrently(
        spark,
        [partial(table.load, bank.deliveries(table.fact)) for table in fact_tables],
    )
    transactions, blacklist = fact_tables
    dates = transactions.table.batches
    report = ReportTable(spark, warehouse_path)
    with scratch_scope(spark):
        histories = bank.stored_histories()
        context = batches_with_lookback(
            transactions.read(), blacklist.read(), histories, dates
        )
        report.replace(context, dates)
    return report.read()


@only_result
def report_backfill_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts found only by the backfill or only by the daily report."""
    bank = Bank(spark, folder)
    transactions_df = bank.transactions()
    blacklist_df = bank.blacklist()
    dates = set(batch_dates(transactions_df)) & set(batch_dates(blacklist_df))
    daily_context = isolated_batches(
        transactions_df, blacklist_df, bank.stored_histories(), dates
    )
    contexts = bank.evidence(store_terminals=True), daily_context
    backfill_df, daily_df = run_concurrently(
        spark, [partial(alerts, context) for context in contexts]
    )
    return diff_backfill(
        backfill_df, daily_df.withColumn("report_dt", batch_timestamp())
    )


def daily_warehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline from landing files into an empty warehouse and return the report."""
    landing_path = Bank(spark, folder).landing().location
    return run_warehouse(
        spark, landing_path, folder, new_application_scratch_path(spark, "warehouse")
    ).report.read()


def warehouse_run_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an interruption in the second batch, resume the pipeline and return row counts.

    The interruption comes after that batch's dimension histories are written, but before its facts
    and report. Each restart relies only on persisted state, and the final run is a no-op.
    """
    bank = Bank(spark, folder)
    warehouse_path = new_application_scratch_path(spark, "warehouse")
    landing = bank.landing()
    sources = ExportedSnapshots(bank)
    if dates := batch_dates(landing.catalog())[:2]:
        interrupted_warehouse = Warehouse(spark, warehouse_path)
        if len(dates) > 1:
            interrupted_warehouse.run(landing, sources, through=dates[0])
        interrupted_warehouse.stage(landing, sources, through=dates[-1])
        interrupted_warehouse.load(DIMENSIONS)
    run_warehouse(spark, landing.location, folder, warehouse_path)
    return run_warehouse(spark, landing.location, folder, warehouse_path).row_counts()


def warehouse_sql_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline, publish its tables and aggregate daily alerts with Spark SQL.

    The latest day's report is recomputed after publishing. The published tables pick up the change
    automatically.
    """
    landing_path = Bank(spark, folder).landing().location
    warehouse_path = new_application_scratch_path(spark, "warehouse")
    warehouse = run_warehouse(spark, landing_path, folder, warehouse_path)
    Warehouse(spark, warehouse_path).publish()
    if reported_dates := warehouse.report.table.batches:
        warehouse.reassess(since=reported_dates[-1])
        warehouse.write_report()
    return spark.sql(ALERT_OVERVIEW)


def _backfill_report(
    bank: Bank, evidence: RuleContext, rules: Sequence[Rule]
) -> DataFrame:
    report = ReportTable(
        bank.spark, new_application_scratch_path(bank.spark, "report"), rules
    )
    if dates := batch_dates(bank.transactions()):
        report.backfill(evidence, dates[-1])
    return report.read()

"""Command line: `fraudloom run`, `watch`, `status`, `sql`, `publish`, `export` and `unused`."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fraudloom.plans.exports import export_report
from fraudloom.plans.warehouse import Warehouse
from fraudloom.rules.report import STANDARD_RULES
from fraudloom.rules.sql_rules import read_rules
from fraudloom.session import create_session
from fraudloom.sources.landing import open_landing
from fraudloom.sources.systems import open_sources
from fraudloom.streaming.loading import WarehouseStream

_STATUS_ROWS = 70


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fraudloom").setLevel(logging.INFO)
    options.command(SparkSession.getActiveSession() or create_session(), options)


def run(spark: SparkSession, options: Namespace) -> None:
    """Load all pending files and report the dates that are ready."""
    landing = open_landing(spark, options.landing)
    sources = open_sources(spark, options.sources)
    warehouse = _open_for_loading(spark, options)
    if options.reassess:
        warehouse.reassess(since=options.reassess)
    warehouse.run(landing, sources, options.through)


def watch(spark: SparkSession, options: Namespace) -> None:
    """Keep loading and reporting as files land."""
    landing = open_landing(spark, options.landing)
    sources = open_sources(spark, options.sources)
    job = WarehouseStream(landing, sources, _open_for_loading(spark, options))
    job.start(options.every).awaitTermination()


def status(spark: SparkSession, options: Namespace) -> None:
    """Show what the latest batches added, and which dates are held."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.row_counts().orderBy(F.desc("batch_date"), "table_name").show(
        _STATUS_ROWS
    )
    print("held:", ", ".join(map(str, warehouse.held_dates())) or "none")


def sql(spark: SparkSession, options: Namespace) -> None:
    """Show the result of a query on dwh_report, dwh_transactions, dwh_cards_history and so on."""
    Warehouse(spark, options.warehouse).publish()
    spark.sql(options.query).show(options.rows, truncate=False)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Create permanent views of the stored tables in a schema of the session's catalog."""
    print(*Warehouse(spark, options.warehouse).publish(f"{options.schema}."), sep="\n")


def export(spark: SparkSession, options: Namespace) -> None:
    """Write the report in time order as CSV files."""
    export_report(Warehouse(spark, options.warehouse).report.read(), options.to)


def unused(spark: SparkSession, options: Namespace) -> None:
    """List the folders of replaced or abandoned writes."""
    for folder in Warehouse(spark, options.warehouse).unused_folders():
        print(folder)


def _open_for_loading(spark: SparkSession, options: Namespace) -> Warehouse:
    rules = read_rules(spark, *options.rulebook) if options.rulebook else STANDARD_RULES
    rules = [*rules, *read_rules(spark, *options.rules)]
    return Warehouse(spark, options.warehouse, rules, options.lookback)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="fraudloom", description="Card warehouse and fraud report."
    )
    subparsers = parser.add_subparsers(required=True)
    add_arg = {}
    for command in (run, watch, status, sql, publish, export, unused):
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        add_arg[command] = subparser.add_argument
        add_arg[command](
            "--warehouse", required=True, help="folder of the stored tables"
        )
    for command in (run, watch):
        add_arg[command]("--landing", required=True, help="where the feed files land")
        add_arg[command](
            "--sources", required=True, help="snapshot folder, or JDBC options as JSON"
        )
        add_arg[command](
            "--rulebook", nargs="+", help="SQL rules in place of the standard five"
        )
        add_arg[command](
            "--rules", nargs="+", default=[], help="SQL rules to run in addition"
        )
        add_arg[command](
            "--lookback", action="store_true", help="catch patterns across midnight"
        )
    add_arg[run](
        "--through", type=date.fromisoformat, default=date.max, help="last date to load"
    )
    add_arg[run](
        "--reassess", type=date.fromisoformat, help="report again from this date on"
    )
    add_arg[watch](
        "--every", default="1 minute", help="how often to look for new files"
    )
    add_arg[sql]("query")
    add_arg[sql]("--rows", type=int, default=_STATUS_ROWS, help="how many rows to show")
    add_arg[publish]("--schema", required=True, help="an existing schema for the views")
    add_arg[export]("--to", required=True, help="a new folder for the CSV files")
    return parser

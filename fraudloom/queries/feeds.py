"""Queries that discover, read and stage office feed files and source system snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.parsing import date_in_name, parse_amount, parse_time
from fraudloom.operators.batches import get_latest_batch
from fraudloom.operators.joins import union_by_name
from fraudloom.plans.staging import (
    FILE_COUNTS,
    StagedFeed,
    Staging,
    source_staging_table,
)
from fraudloom.queries.bank import Bank
from fraudloom.schemas import (
    BLACKLIST,
    SOURCE_DIMENSIONS,
    TERMINALS,
    TRANSACTIONS,
    Dimension,
    Fact,
)
from fraudloom.session import run_concurrently
from fraudloom.sources import catalog
from fraudloom.sources.feeds import (
    get_accepted_rows,
    read_feed,
    get_rejected_rows,
    split_transactions,
)
from fraudloom.sources.systems import ExportedSnapshots
from fraudloom.storage.scratch import new_application_scratch_path, only_result


def feed_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the feed files in the landing zone, with the batch date parsed from each file name."""
    return Bank(spark, folder).landing().catalog()


def earliest_file_per_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the next file to load and the backlog size for each office and feed."""
    return catalog.earliest_files(feed_catalog(spark, folder))


def batch_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Check which dates have the feeds required for a report, and count offices missing any."""
    return catalog.compute_batch_readiness(feed_catalog(spark, folder))


def scan_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid lines of all transaction files into typed rows."""
    return get_accepted_rows(read_feed(Bank(spark, folder).landing(), TRANSACTIONS))


def transaction_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid transaction lines, with a rejection reason for the sender."""
    quarantine = StagedFeed(
        spark, new_application_scratch_path(spark, "staging"), TRANSACTIONS
    ).rejects
    quarantine.replace(
        get_rejected_rows(read_feed(Bank(spark, folder).landing(), TRANSACTIONS))
    )
    return quarantine.read()


def scan_terminals_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid rows of all terminal workbooks, quarantining invalid rows and files."""
    return _stage_feed(spark, folder, TERMINALS)


def scan_blacklist_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid rows of all blacklist workbooks, quarantining invalid rows and files."""
    return _stage_feed(spark, folder, BLACKLIST)


@only_result
def staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every feed file in the landing zone and return the ledger's per-file row counts."""
    landing = Bank(spark, folder).landing()
    staging = Staging(spark, new_application_scratch_path(spark, "staging"))
    staging.load(landing, staging.pending(landing))
    return staging.ledger.read().select(FILE_COUNTS.names)


def scan_source_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest full snapshots of cards, accounts and clients, and return their union."""
    sources = ExportedSnapshots(Bank(spark, folder))
    staging_path = new_application_scratch_path(spark, "staging")

    def stage_snapshot(dimension: Dimension) -> DataFrame:
        table = source_staging_table(spark, staging_path, dimension)
        table.replace(get_latest_batch(sources.exports(dimension)))
        source_col = F.lit(dimension.name).alias("source")
        return table.read().select(source_col, "batch_date", *dimension.columns)

    return union_by_name(
        run_concurrently(spark, [partial(stage_snapshot, d) for d in SOURCE_DIMENSIONS])
    )


def batch_date_from_name(spark: SparkSession, folder: str) -> DataFrame:
    """List every landing zone file with the date in its name, if any, to debug skipped files."""
    files = Bank(spark, folder).landing().files()
    return files.select("path", date_in_name(catalog.file_name()).alias("batch_date"))


def parse_decimal_comma(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and parsed amount for every transaction line."""
    fields = split_transactions(Bank(spark, folder).landing().transaction_lines())
    raw_amount = F.col("amt")
    return fields.select(
        "path", raw_amount.alias("text"), parse_amount(raw_amount).alias("amt")
    )


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and parsed timestamp for every transaction line."""
    fields = split_transactions(Bank(spark, folder).landing().transaction_lines())
    raw_time = F.col("trans_date")
    return fields.select(
        "path", raw_time.alias("text"), parse_time(raw_time).alias("trans_date")
    )


def _stage_feed(spark: SparkSession, folder: str, feed: Dimension | Fact) -> DataFrame:
    staged_feed = StagedFeed(
        spark, new_application_scratch_path(spark, "staging"), feed
    )
    staged_feed.load(Bank(spark, folder).landing(), load=1)
    return staged_feed.rows.read()

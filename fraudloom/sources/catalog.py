"""Classify landing files by feed and batch date based on their file names."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.parsing import date_in_name
from fraudloom.schemas import BLACKLIST, TERMINALS, TRANSACTIONS, Dimension, Fact

# A feed's files are named <feed>_DDMMYYYY.<extension>.
FEED_EXTENSIONS = {TRANSACTIONS: "txt", TERMINALS: "xlsx", BLACKLIST: "xlsx"}

CATALOG_COLUMNS = ("path", "folder", "feed", "batch_date", "n_bytes")


def file_name() -> Column:
    return F.substring_index("path", "/", -1)


def feed_files(files: DataFrame) -> DataFrame:
    """Keep files named with a known feed and a valid date; add `folder`, `feed` and `batch_date`.

    Backups, partial uploads and any other files in a landing folder are ignored.
    """
    name = file_name()
    feed_matches = [
        F.when(name.rlike(rf"\A{feed.name}_[0-9]{{8}}\.{extension}\z"), feed.name)
        for feed, extension in FEED_EXTENSIONS.items()
    ]
    return files.withColumns(
        {
            "folder": F.regexp_extract("path", r"(?s)\A(.*)/", 1),
            "feed": F.coalesce(*feed_matches),
            "batch_date": date_in_name(name),
        }
    ).dropna(subset=["feed", "batch_date"])


def filter_by_feed(files: DataFrame, feed: Dimension | Fact) -> DataFrame:
    return files.filter(F.col("feed") == feed.name)


def dates_by_feed(files: DataFrame) -> dict[str, set[date]]:
    feed_dates = files.groupBy("feed").agg(F.collect_set("batch_date")).collect()
    return {feed: set(dates) for feed, dates in feed_dates}


def earliest_files(catalog: DataFrame) -> DataFrame:
    """Return the next file to load and the pending file count for each folder and feed."""
    return catalog.groupBy("folder", "feed").agg(
        F.min_by("path", "batch_date").alias("path"),
        F.min("batch_date").alias("batch_date"),
        F.count("*").alias("n_pending"),
    )


def compute_batch_readiness(catalog: DataFrame) -> DataFrame:
    """For each batch date, count the files per feed and the folders still missing a fact feed.

    A date is ready for reporting once it has a transaction and a blacklist file, from any folders.
    """
    count_cols = {
        "n_transaction_files": TRANSACTIONS,
        "n_blacklist_files": BLACKLIST,
        "n_terminal_files": TERMINALS,
    }
    has_facts = (F.col("n_transaction_files") > 0) & (F.col("n_blacklist_files") > 0)
    n_folders = catalog.agg(F.count_distinct("folder")).scalar()
    return (
        catalog.groupBy("batch_date", "folder")
        .agg(
            *[
                F.count_if(F.col("feed") == feed.name).alias(n)
                for n, feed in count_cols.items()
            ]
        )
        .groupBy("batch_date")
        .agg(
            F.count_if(has_facts).alias("n_complete"),
            *[F.sum(n).alias(n) for n in count_cols],
        )
        .select(
            "batch_date",
            *count_cols,
            (n_folders - F.col("n_complete")).alias("n_incomplete_folders"),
            has_facts.alias("ready"),
        )
    )

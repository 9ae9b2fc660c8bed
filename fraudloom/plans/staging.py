"""The staging layer: typed feed rows, quarantined rows and a ledger of ingested files."""

from collections.abc import Collection, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.operators.batches import batch_dates
from fraudloom.operators.joins import lookup, union_by_name
from fraudloom.schemas import (
    BOOLEAN,
    DATE,
    LONG,
    TEXT,
    TIME,
    TOTAL,
    TRANSACTIONS,
    Dimension,
    Fact,
    with_batch_date,
    schema,
)
from fraudloom.session import run_concurrently
from fraudloom.sources.catalog import FEED_EXTENSIONS, dates_by_feed
from fraudloom.sources.feeds import (
    REJECT,
    UNREADABLE,
    get_accepted_rows,
    read_feed,
    get_rejected_rows,
)
from fraudloom.sources.landing import Landing
from fraudloom.storage.files import VersionedDocument
from fraudloom.storage.scratch import cached, materialize
from fraudloom.storage.table import Table

FILE_COUNTS = schema(
    path=TEXT,
    feed=TEXT,
    batch_date=DATE,
    readable=BOOLEAN,
    n_loaded=LONG,
    n_rejected=LONG,
)
_FILE_VERSION = schema(n_bytes=LONG, modified_at=TIME, digest=TEXT)
_LEDGER = schema(
    FILE_COUNTS, _FILE_VERSION, folder=TEXT, total_amt=TOTAL, last_event=TIME
)


def source_staging_table(
    spark: SparkSession, folder: str, dimension: Dimension
) -> Table:
    """Return the staging table for a source table's snapshots."""
    return Table(
        spark,
        f"{folder}/staging/{dimension.name}",
        with_batch_date(dimension.schema),
        "batch_date",
    )


class StagedFeed:
    """The accepted and rejected rows of one file feed, partitioned by batch date."""

    def __init__(self, spark: SparkSession, folder: str, feed: Dimension | Fact):
        self.feed = feed
        table_schema = schema(feed.schema, path=TEXT, batch_date=DATE)
        self.rows = Table(
            spark, f"{folder}/staging/{feed.name}", table_schema, "batch_date"
        )
        self.rejects = Table(
            spark, f"{folder}/quarantine/{feed.name}_rows", REJECT, "batch_date"
        )

    def load(self, landing: Landing, load: int) -> None:
        """Parse the landing files once and append to the staging and quarantine tables."""
        with cached(read_feed(landing, self.feed)) as parsed:
            writes = [
                partial(self.rows.append, get_accepted_rows(parsed), load),
                partial(self.rejects.append, get_rejected_rows(parsed), load),
            ]
            run_concurrently(landing.spark, writes)

    def withdraw(self, files: DataFrame, dates: Collection[date], load: int) -> None:
        """Delete the rows for `dates` that were ingested from `files` before the given load."""
        exclude_files = partial(
            lookup, table=files.select("path"), keys=["path"], how="anti"
        )
        for table in (self.rows, self.rejects):
            table.rewrite_without(load, dates, exclude_files)

    def accounts(self, load: int) -> DataFrame:
        """Return statistics per `path` on the rows that a load staged and quarantined."""
        reason = F.col("reason")
        aggregations = [
            (F.count_if(reason == UNREADABLE) == 0).alias("readable"),
            F.count_if(reason.isNull()).alias("n_loaded"),
            F.count_if(reason != UNREADABLE).alias("n_rejected"),
        ]
        if self.feed is TRANSACTIONS:
            aggregations += [
                F.sum("amt").alias("total_amt"),
                F.max("trans_date").alias("last_event"),
            ]
        all_rows = union_by_name(
            [self.rows.read_load(load), self.rejects.read_load(load)]
        )
        return all_rows.groupBy("path").agg(*aggregations)


class Staging:
    """Staging tables holding the rows from the latest version of each landed file.

    The ledger is committed last, and its version determines the load ID. After a failure, the same
    files are still pending and the retry reuses the ID, overwriting the failed attempt's rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feeds: Iterable[Dimension | Fact] = FEED_EXTENSIONS,
    ):
        self.spark = spark
        self.feeds = {feed: StagedFeed(spark, folder, feed) for feed in feeds}
        self.ledger = Table(spark, f"{folder}/staging/ledger", _LEDGER, "batch_date")
        self._withdrawals = VersionedDocument(spark, f"{folder}/staging/withdrawals")

    def pending(self, landing: Landing, through: date = date.max) -> DataFrame:
        """Return the new or modified files with a batch date on or before `through`.

        A file is opened only if its size or modification time differs from the ledger. It is
        `known` if its path was loaded before, and `changed` unless that load had the same content.
        """
        is_staged_feed = F.col("feed").isin([feed.name for feed in self.feeds])
        loaded = self.ledger.read().select(
            "path", F.struct(*_FILE_VERSION.names).alias("loaded")
        )
        is_unmodified = F.expr(
            "n_bytes <=> loaded.n_bytes AND modified_at <=> loaded.modified_at"
            " AND (digest IS NULL OR digest = loaded.digest)"
        )
        files = landing.versions().filter(
            is_staged_feed & (F.col("batch_date") <= through)
        )
        files = materialize(files.join(loaded, "path", "left").filter(~is_unmodified))
        files = landing.with_digests(files)
        # An interrupted load may have deleted rows that are still recorded in the ledger.
        is_ledger_consistent = (
            self._withdrawals.content.get("load") != self.ledger.version + 1
        )
        same_content = (
            F.col("digest").eqNullSafe(F.col("loaded.digest")) & is_ledger_consistent
        )
        return files.withColumns(
            {"known": F.isnotnull("loaded"), "changed": ~same_content}
        ).drop("loaded")

    def load(self, landing: Landing, files: DataFrame) -> None:
        """Stage the changed files from `pending`, replacing their previously loaded rows.

        All of `files` are upserted into the ledger, whether or not their content changed.
        """
        load_id = self.ledger.version + 1
        changed = files.filter("changed")
        changed_landing = landing.only(changed)
        jobs = [
            partial(feed.load, changed_landing, load_id) for feed in self.feeds.values()
        ]
        *_, dates = run_concurrently(self.spark, [*jobs, partial(batch_dates, files)])
        if self.ledger.version:
            self._withdraw(changed.filter("known"), load_id)

        file_stats = union_by_name(
            feed.accounts(load_id) for feed in self.feeds.values()
        )
        header_only_stats = {"readable": True, "n_loaded": 0, "n_rejected": 0}
        existing = self.ledger.read(dates)
        unchanged = files.filter("NOT changed")
        entries = [
            existing.join(files, "path", "anti"),
            existing.drop(*_FILE_VERSION.names).join(
                unchanged.select("path", *_FILE_VERSION.names), "path"
            ),
            changed.join(file_stats, "path", "left").fillna(header_only_stats),
        ]
        self.ledger.replace(union_by_name(entries), dates)

    def row_counts(self) -> DataFrame:
        """Return `n_rows` per batch date and `table_name` ("staged" or "rejected")."""
        staged = union_by_name(feed.rows.read() for feed in self.feeds.values())
        rejects = union_by_name(feed.rejects.read() for feed in self.feeds.values())
        tables = {
            "staged": staged,
            "rejected": rejects.filter(F.col("reason") != UNREADABLE),
        }
        return (
            union_by_name(
                df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
            )
            .groupBy("table_name", "batch_date")
            .agg(F.count("*").alias("n_rows"))
        )

    def _withdraw(self, files: DataFrame, load: int) -> None:
        if dates := dates_by_feed(files):
            self._withdrawals.save({"load": load})
            feeds = [
                staged for feed, staged in self.feeds.items() if feed.name in dates
            ]
            jobs = [partial(f.withdraw, files, dates[f.feed.name], load) for f in feeds]
            run_concurrently(self.spark, jobs)

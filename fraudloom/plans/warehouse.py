"""The end-to-end pipeline: landed files to staging, histories, fact tables and the fraud report."""

import logging
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.operators.joins import union_by_name
from fraudloom.plans.facts import FactTable
from fraudloom.plans.histories import ManagedHistory
from fraudloom.plans.reports import ReportTable
from fraudloom.plans.staging import Staging, source_staging_table
from fraudloom.rules.base import RuleContext, Rule
from fraudloom.rules.daily import batches_with_lookback, isolated_batches
from fraudloom.rules.report import STANDARD_RULES
from fraudloom.schemas import (
    DIMENSIONS,
    FACTS,
    SOURCE_DIMENSIONS,
    TERMINALS,
    Dimension,
    Fact,
)
from fraudloom.session import configure, run_concurrently
from fraudloom.sources.catalog import dates_by_feed
from fraudloom.sources.landing import Landing, open_landing
from fraudloom.sources.systems import SourceSystem, open_sources
from fraudloom.storage.files import VersionedDocument
from fraudloom.storage.scratch import scratch_scope
from fraudloom.storage.table import Table

_REPORT = "report"
_log = logging.getLogger(__name__)


class ProgressTracker:
    """Tracks the pending batch dates for each table.

    Dates are marked pending before their input is staged and cleared after their output is written.
    Every step is idempotent, so a failure at any point causes no data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._document = VersionedDocument(spark, f"{folder}/progress")
        self._noting = Lock()

    def due(self, table: str) -> set[date]:
        return {
            date.fromisoformat(day) for day in self._document.content.get(table, [])
        }

    def note(self, dates_by_table: Mapping[str, Collection[date]]) -> None:
        with self._noting:
            pending = {
                table: sorted(day.isoformat() for day in self.due(table).union(dates))
                for table, dates in dates_by_table.items()
                if dates
            }
            self._save(self._document.content | pending)

    def strike_off(self, tables: Collection[str]) -> None:
        self._save(
            {t: dates for t, dates in self._document.content.items() if t not in tables}
        )

    def _save(self, content: dict) -> None:
        if content != self._document.content:
            self._document.save(content)
            _log.info("still to do: %s", content or "nothing")


class Warehouse:
    """All persisted tables under one root folder. Concurrent writers are not supported.

    A run processes all pending dates in one pass per table, with the same result as processing
    them sequentially. A late or corrected file triggers downstream reprocessing, so the tables
    depend only on the latest file contents, not on arrival order. The exception is a source that
    retains no history: a run snapshots it once, for the first new date after its last snapshot.

    With `lookback`, a batch is evaluated with the cumulative blacklist and the last hour of the
    previous day, and redelivered rows raise no alerts. Otherwise batches are evaluated in isolation.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Sequence[Rule] = STANDARD_RULES,
        lookback: bool = False,
    ):
        self.spark = configure(spark)
        self.folder = folder
        self.lookback = lookback
        self.staging = Staging(spark, folder)
        self.copies = {
            d: source_staging_table(spark, folder, d) for d in SOURCE_DIMENSIONS
        }
        self.histories = {d: ManagedHistory(spark, folder, d) for d in DIMENSIONS}
        self.facts = {fact: FactTable(spark, folder, fact) for fact in FACTS}
        self.report = ReportTable(spark, folder, rules)
        self.progress = ProgressTracker(spark, folder)

    def run(
        self, landing: Landing, sources: SourceSystem, through: date = date.max
    ) -> None:
        """Process pending files up to `through` and resume unfinished work from earlier runs."""
        with scratch_scope(self.spark):
            self.stage(landing, sources, through)
            self.load([*DIMENSIONS, *FACTS])
            self.write_report()

    def stage(
        self, landing: Landing, sources: SourceSystem, through: date = date.max
    ) -> None:
        """Stage pending files and snapshot the source tables for each new date."""
        files = self.staging.pending(landing, through)
        self.progress.note(self._work_for(dates_by_feed(files.filter("changed"))))
        jobs = [
            partial(self._copy_source, sources, dimension)
            for dimension in SOURCE_DIMENSIONS
        ]
        # After a failure, run the load even with no files, to overwrite a partially staged one.
        if (
            any(self.progress.due(feed.name) for feed in self.staging.feeds)
            or not files.isEmpty()
        ):
            jobs.append(partial(self.staging.load, landing, files))
        run_concurrently(self.spark, jobs)

    def load(self, tables: Iterable[Dimension | Fact]) -> None:
        """Bring histories and fact tables up to date with staging."""
        pending_tables = [table for table in tables if self.progress.due(table.name)]
        run_concurrently(
            self.spark, [partial(self._load, table) for table in pending_tables]
        )
        self.progress.strike_off([table.name for table in pending_tables])

    def write_report(self) -> None:
        """Write the report for pending dates that have both fact feeds, and defer the rest."""
        if pending_dates := self.progress.due(_REPORT):
            dates = pending_dates & self.ready_dates()
            for deferred_date in sorted(pending_dates - dates):
                _log.warning(
                    "the report of %s is held until both fact feeds are in",
                    deferred_date,
                )
            if dates:
                self.report.replace(self._evidence(dates), dates)
            self.progress.strike_off([_REPORT])

    def reassess(self, since: date) -> None:
        """Mark reports from `since` onward for the next run to rebuild, e.g. after a rule change."""
        self._report_again([day for day in self._known_dates() if day >= since])

    def publish(self, prefix: str = "dwh_") -> list[str]:
        """Register the report, fact tables and histories as SQL views and return the view names.

        The views resolve the committed rows at query time, so they reflect writes from any job.
        A schema-qualified prefix, such as `bank.`, creates permanent views.
        """
        tables = {_REPORT: (self.report.table, self.report.table.schema)}
        for fact, fact_table in self.facts.items():
            tables[fact.name] = fact_table.table, fact_table.table.schema
        for dimension, history in self.histories.items():
            tables[f"{dimension.name}_history"] = (
                history.table,
                dimension.history_schema,
            )
        view_type = "VIEW" if "." in prefix else "TEMPORARY VIEW"

        def create_view(name: str) -> str:
            table, view_schema = tables[name]
            query = table.as_sql(view_schema.names)
            self.spark.sql(f"CREATE OR REPLACE {view_type} {prefix}{name} AS {query}")
            return prefix + name

        return run_concurrently(
            self.spark, [partial(create_view, name) for name in tables]
        )

    def ready_dates(self) -> set[date]:
        """Return the dates for which both a transaction file and a blacklist file were loaded."""
        loaded = dates_by_feed(self.staging.ledger.read())
        return set.intersection(*[loaded.get(fact.name, set()) for fact in FACTS])

    def held_dates(self) -> list[date]:
        """Return the dates whose report is deferred because a fact feed is missing."""
        return sorted(self._known_dates() - self.ready_dates())

    def row_counts(self) -> DataFrame:
        """Count the rows inserted per table and batch, and how many have since been closed."""
        tables = {fact.name: table.read() for fact, table in self.facts.items()}
        tables[_REPORT] = self.report.table.read()
        for dimension, history in self.histories.items():
            batch_date = F.date_sub(F.to_date("effective_from"), 1)
            tables[dimension.name] = history.read().withColumn("batch_date", batch_date)
        return (
            union_by_name(
                df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
            )
            .groupBy("table_name", "batch_date")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.col("deleted_flg") == 1).alias("n_closed"),
            )
        )

    def unused_folders(self) -> list[str]:
        """List the folders that no table needs. They are safe to delete while no job is running."""
        tables = [self.staging.ledger, *self.copies.values(), self.report.table]
        tables += [fact.table for fact in self.facts.values()]
        for feed in self.staging.feeds.values():
            tables += [feed.rows, feed.rejects]
        for history in self.histories.values():
            tables += [history.table, history.quarantine]
        return [folder for table in tables for folder in table.unused_folders()]

    def _known_dates(self) -> set[date]:
        return set.intersection(*[set(table.batches) for table in self.copies.values()])

    def _work_for(self, feed_dates: Mapping[str, set[date]]) -> dict[str, set[date]]:
        """Return the dates each table must process, given the changed dates of each feed."""
        known_dates = self._known_dates()
        dates = set().union(*feed_dates.values())
        pending = dict(feed_dates)
        for dimension in SOURCE_DIMENSIONS:
            pending[dimension.name] = dates - known_dates
        # With lookback, later batches also read these facts, so their reports must be rebuilt.
        fact_dates = [
            day for fact in FACTS if self.lookback for day in pending.get(fact.name, ())
        ]
        pending[_REPORT] = dates | {
            day for day in known_dates if fact_dates and day > min(fact_dates)
        }
        return pending

    def _copy_source(self, sources: SourceSystem, dimension: Dimension) -> None:
        table = self.copies[dimension]
        if dates := self.progress.due(dimension.name) - set(table.batches):
            snapshot_dates = sorted(dates)
            if not sources.keeps_past:
                # An earlier snapshot would backdate current values; a second would duplicate them.
                last_snapshot_date = max(table.batches, default=date.min)
                snapshot_dates = [
                    day for day in snapshot_dates if day >= last_snapshot_date
                ][:1]
            table.replace(
                sources.snapshots(dimension, snapshot_dates),
                dates,
                batches=dates,
                grouped=True,
            )

    def _staged(self, table: Dimension | Fact) -> Table:
        return self.copies.get(table) or self.staging.feeds[table].rows

    def _load(self, table: Dimension | Fact) -> None:
        """Load a table's pending dates and reprocess the later dates that depend on them."""
        staged = self._staged(table)
        pending_dates = self.progress.due(table.name)
        if table in self.facts:
            self.facts[table].revise(staged, pending_dates)
            return
        snapshot_dates = staged.partitions
        if table is TERMINALS:
            # A readable workbook counts as a snapshot even if it has no valid rows.
            readable_files = self.staging.ledger.read().filter("readable")
            snapshot_dates = dates_by_feed(readable_files).get(TERMINALS.name, ())
        history = self.histories[table]
        start_date = min(pending_dates)
        dates = [day for day in snapshot_dates if day >= start_date]
        reported_dates = [day for day in self.report.table.batches if day >= start_date]
        if reported_dates or any(day >= start_date for day in history.table.batches):
            history.revise(
                staged.read(dates),
                dates,
                start_date,
                reported_dates,
                self._report_again,
            )
        else:
            history.apply(staged.read(dates), dates)

    def _report_again(self, dates: Collection[date]) -> None:
        self.progress.note({_REPORT: dates})

    def _evidence(self, dates: Collection[date]) -> RuleContext:
        histories = {
            d: history.read(since=min(dates)) for d, history in self.histories.items()
        }
        if self.lookback:
            transactions, blacklist = (self.facts[fact].read() for fact in FACTS)
            return batches_with_lookback(transactions, blacklist, histories, dates)
        transactions, blacklist = (self._staged(fact).read(dates) for fact in FACTS)
        return isolated_batches(transactions, blacklist, histories, dates)


def run_warehouse(
    spark: SparkSession, landing: str, sources: str, folder: str
) -> Warehouse:
    """Ingest all pending files from a landing location into the warehouse at `folder`."""
    warehouse = Warehouse(spark, folder)
    warehouse.run(open_landing(spark, landing), open_sources(spark, sources))
    return warehouse

"""Persisted SCD Type 2 history tables, with merge logic shared by all dimensions."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.analytics.history_audit import compact_history, repair_history
from fraudloom.functions.clock import OPEN_END, batch_timestamp, date_array
from fraudloom.operators.batches import batch_dates, filter_batches
from fraudloom.operators.history import (
    apply_changes,
    build_history,
    diff_snapshot,
    get_versions_by_batch,
)
from fraudloom.operators.joins import union_by_name
from fraudloom.operators.snapshots import (
    validate_keys,
    get_invalid_rows,
    get_valid_rows,
)
from fraudloom.schemas import DATE, TEXT, Dimension, with_batch_date, schema
from fraudloom.storage.scratch import cached, materialize, scratch_scope
from fraudloom.storage.table import Table

_OPEN_END_DATE = date.fromisoformat(OPEN_END[:10])


class StaleSnapshotError(ValueError):
    """Raised when a snapshot is older than one that was already applied."""


class StoredHistory(ABC):
    """A history table with a quarantine table for snapshot rows with null or conflicting keys."""

    def __init__(
        self, table: Table, folder: str, dimension: Dimension, null_safe: bool
    ):
        self.table = table
        self.dimension = dimension
        self.null_safe = null_safe
        quarantine_schema = schema(with_batch_date(dimension.schema), reason=TEXT)
        path = f"{folder}/quarantine/{dimension.name}_keys"
        self.quarantine = Table(table.spark, path, quarantine_schema, "batch_date")

    def merge(self, snapshots: DataFrame) -> None:
        """Merge snapshots in date order.

        The last applied snapshot is skipped if redelivered. Older ones raise `StaleSnapshotError`.
        """
        dates = batch_dates(snapshots)
        last_applied = max(self.table.batches, default=None)
        if dates and last_applied and dates[0] < last_applied:
            raise StaleSnapshotError(
                f"{self.table.path} is at {last_applied} and can't go back to {dates[0]}"
            )
        self.apply(snapshots, [day for day in dates if day != last_applied])

    @abstractmethod
    def apply(self, snapshots: DataFrame, dates: Collection[date]) -> None:
        """Apply the snapshots for `dates`. An empty snapshot closes all open versions."""

    @contextmanager
    def _cleaned(
        self, snapshots: DataFrame, dates: Collection[date]
    ) -> Iterator[DataFrame]:
        """Quarantine the invalid snapshot rows for `dates` and yield the valid rows."""
        snapshots = filter_batches(snapshots, dates)
        cache_context = cached(validate_keys(snapshots, self.dimension))
        with scratch_scope(self.table.spark), cache_context as validated:
            self.quarantine.replace(
                get_invalid_rows(snapshots, validated, self.dimension), dates
            )
            yield get_valid_rows(validated)


class ManagedHistory(StoredHistory):
    """A history table maintained by this library from the first snapshot onward.

    Versions are partitioned by close date. A merge rewrites the open versions and adds the newly
    closed ones, so its cost scales with the snapshot size rather than the full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dimension: Dimension,
        null_safe: bool = False,
    ):
        table_schema = schema(dimension.history_schema, closed_on=DATE)
        table = Table(
            spark, f"{folder}/history/{dimension.name}", table_schema, "closed_on"
        )
        super().__init__(table, folder, dimension, null_safe)

    def read(self, since: date = date.min) -> DataFrame:
        """Read all versions, excluding any that closed before `since`."""
        partitions = [day for day in self.table.partitions if day >= since]
        return self.table.read(partitions).drop("closed_on")

    def apply(self, snapshots: DataFrame, dates: Collection[date]) -> None:
        """Roll back to before the earliest of `dates`, then apply their snapshots in one pass.

        This allows a late or incomplete snapshot to be corrected, provided `dates` includes every
        later snapshot that was already applied.
        """
        if not dates:
            return
        start_date = min(dates)
        if missing := [
            day for day in self.table.batches if day > start_date and day not in dates
        ]:
            raise StaleSnapshotError(
                f"going back to {start_date} needs the snapshots of {missing} too"
            )
        with self._cleaned(snapshots, dates) as valid_rows:
            versions = self._rebuilt(valid_rows, dates, start_date)
            self.table.replace(versions, [*dates, _OPEN_END_DATE], batches=dates)

    def revise(
        self,
        snapshots: DataFrame,
        dates: Collection[date],
        since: date,
        dependent_dates: Collection[date],
        on_invalidate: Callable[[list[date]], None],
    ) -> None:
        """Rebuild from `since` using only the snapshots for `dates`, and write changed partitions.

        `dependent_dates` are the batch dates that have read this history. Before the history is
        written, `on_invalidate` is called with those whose lookup results will change.
        """
        old = self.table.read([day for day in self.table.partitions if day >= since])
        removed_dates = {day for day in self.table.batches if day >= since} - set(dates)
        with self._cleaned(
            filter_batches(snapshots, dates), [*dates, *removed_dates]
        ) as valid_rows:
            new = materialize(self._rebuilt(valid_rows, dates, since))
            diffs = materialize(old.subtract(new)), materialize(new.subtract(old))
            before, after = (
                get_versions_by_batch(df, self.dimension, dependent_dates)
                for df in diffs
            )
            on_invalidate(
                batch_dates(before.subtract(after).union(after.subtract(before)))
            )
            partitions = batch_dates(
                union_by_name(diffs).selectExpr("closed_on AS batch_date")
            )
            changed = new.filter(
                F.array_contains(date_array(partitions), F.col("closed_on"))
            )
            self.table.replace(changed, {*partitions, *removed_dates}, batches=dates)

    def _rebuilt(
        self, valid_rows: DataFrame, dates: Collection[date], since: date
    ) -> DataFrame:
        """Rebuild the versions not closed before `since` by replaying snapshots from that date."""
        open_before = self.read(since).filter(
            F.col("effective_from") < batch_timestamp(F.lit(since))
        )
        versions = build_history(
            valid_rows, self.dimension, dates, open_before, self.null_safe
        )
        return versions.withColumn("closed_on", F.to_date("effective_to"))


class LegacyHistory(StoredHistory):
    """A history migrated from another system, which may have overlaps, duplicates or wrong flags.

    A merge makes no assumptions about its consistency and preserves rows unaffected by the snapshot.
    Each merge writes a new table version, so the old one stays readable until the write completes.
    """

    def __init__(
        self,
        legacy_history: DataFrame,
        folder: str,
        dimension: Dimension,
        null_safe: bool = False,
    ):
        path = f"{folder}/inherited/{dimension.name}"
        table = Table(legacy_history.sparkSession, path, dimension.history_schema)
        super().__init__(table, folder, dimension, null_safe)
        self._inherited = legacy_history

    def read(self) -> DataFrame:
        return self.table.read() if self.table.version else self._inherited

    def apply(self, snapshots: DataFrame, dates: Collection[date]) -> None:
        for day in sorted(dates):
            history = self.read()
            batch_ts = batch_timestamp(F.lit(day))
            with (
                self._cleaned(snapshots, [day]) as valid_rows,
                cached(
                    diff_snapshot(history, valid_rows, self.dimension, self.null_safe)
                ) as changes,
            ):
                merged = apply_changes(history, changes, self.dimension, batch_ts)
                self.table.replace(merged, batches=[day])


def store_compacted(history: DataFrame, folder: str, dimension: Dimension) -> Table:
    """Write a compacted copy of a history and quarantine the rows that can't be compacted."""
    return _store(*compact_history(history, dimension), folder, "compacted", dimension)


def store_repaired(history: DataFrame, folder: str, dimension: Dimension) -> Table:
    """Write a repaired copy of a history and quarantine the rejected rows."""
    with scratch_scope(history.sparkSession):
        return _store(
            *repair_history(history, dimension), folder, "repaired", dimension
        )


def _store(
    versions: DataFrame,
    rejected: DataFrame,
    folder: str,
    kind: str,
    dimension: Dimension,
) -> Table:
    spark = versions.sparkSession
    quarantine_path = f"{folder}/quarantine/{dimension.name}_not_{kind}"
    Table(spark, quarantine_path, rejected.schema).replace(rejected)
    table = Table(spark, f"{folder}/{kind}/{dimension.name}", versions.schema)
    table.replace(versions)
    return table

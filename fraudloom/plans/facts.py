"""Stored fact tables, partitioned by the date of each row's source batch."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.columns import null_as_false
from fraudloom.operators.batches import batch_dates, filter_batches
from fraudloom.operators.facts import (
    find_resent_keys,
    split_by_key_completeness,
    filter_new_rows,
)
from fraudloom.operators.joins import lookup
from fraudloom.operators.reach import prefilter_by_keys
from fraudloom.schemas import DATE, Fact, with_batch_date, schema
from fraudloom.storage.scratch import materialize, scratch_scope
from fraudloom.storage.table import Table


class FactTable:
    """Fact table that keeps each key's earliest batch. Resent rows are skipped even if changed."""

    def __init__(self, spark: SparkSession, folder: str, fact: Fact):
        self.fact = fact
        path = f"{folder}/facts/{fact.name}"
        self.table = Table(
            spark, path, with_batch_date(fact.schema), "batch_date", sort_by=fact.time
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def load(self, incoming: DataFrame) -> None:
        """Append batches that are not yet loaded, as if processed sequentially in date order."""
        self.apply(incoming, set(batch_dates(incoming)) - set(self.table.batches))

    def apply(self, incoming: DataFrame, dates: Collection[date]) -> None:
        """Load the given batch dates, overwriting their existing partitions."""
        if not dates:
            return
        other_dates = set(self.table.partitions) - set(dates)
        stored = self.table.read(other_dates) if other_dates else None
        with scratch_scope(self.table.spark):
            new_rows = filter_new_rows(
                filter_batches(incoming, dates), self.fact, stored
            )
            self.table.replace(new_rows, dates, batches=dates, grouped=True)

    def revise(self, staging: Table, dates: Collection[date]) -> None:
        """Reload the given batch dates from staging, along with any affected later dates.

        A later date is affected if it stores a key that the reload adds to an earlier batch,
        or if it resent a key that the reload removes from one.
        """
        dates = set(dates)
        if (
            later_dates := {day for day in staging.partitions if day > min(dates)}
            - dates
        ):
            columns = [*self.fact.key, "batch_date"]
            old_keys, new_keys = (
                table.read(dates).select(columns) for table in (self.table, staging)
            )
            dates |= self._dates_with(
                self.table.read(later_dates), new_keys.subtract(old_keys)
            )
            dates |= self._dates_with(
                staging.read(later_dates), old_keys.subtract(new_keys)
            )
        self.apply(staging.read(dates), dates)

    def _dates_with(self, rows: DataFrame, keys: DataFrame) -> set[date]:
        with scratch_scope(self.table.spark):
            keys = materialize(keys.select(*self.fact.key))
            rows = prefilter_by_keys(rows, keys, self.fact.key, self.fact.time)
            return set(
                batch_dates(lookup(rows, keys, self.fact.key, "semi", match_nulls=True))
            )


class UpsertFactTable:
    """Fact table that exposes each key's latest batch, so resent rows supersede stored ones.

    Uses merge-on-read to avoid rewriting earlier partitions. Each correction records the first and
    last batch dates of its key, which readers use to filter out superseded rows.
    """

    def __init__(self, spark: SparkSession, folder: str, fact: Fact):
        self.fact = fact
        source_schema = with_batch_date(fact.schema)
        table_schema = schema(source_schema, first_seen=DATE, last_seen=DATE)
        path = f"{folder}/corrected/{fact.name}"
        self.table = Table(spark, path, table_schema, "batch_date", sort_by=fact.time)
        self.quarantine = Table(
            spark, f"{folder}/quarantine/{fact.name}_keys", source_schema, "batch_date"
        )

    def read(self) -> DataFrame:
        """Return each key's distinct rows from its latest batch, with the key's `first_batch`."""
        stored = self.table.read()
        source_cols = self.quarantine.schema.names
        batch_ranges = stored.dropna(subset="last_seen").groupBy(*self.fact.key)
        batch_ranges = batch_ranges.agg(
            F.min("first_seen").alias("first"), F.max("last_seen").alias("last")
        )
        return (
            lookup(stored, batch_ranges, self.fact.key)
            .filter(~null_as_false(F.col("batch_date") < F.col("last")))
            .select(
                *source_cols, F.coalesce("first", "batch_date").alias("first_batch")
            )
        )

    def merge(self, incoming: DataFrame) -> None:
        """Upsert batches in any order. Batch date, not arrival order, determines precedence."""
        dates = batch_dates(incoming)
        valid_rows, invalid_rows = split_by_key_completeness(incoming, self.fact)
        self.quarantine.replace(invalid_rows, dates)
        rows = valid_rows.unionByName(self.table.read(dates).select(valid_rows.columns))
        stored = self.table.read() if self.table.partitions else None
        with scratch_scope(self.table.spark):
            with_batch_ranges = lookup(
                rows.distinct(),
                find_resent_keys(rows, self.fact, stored),
                self.fact.key,
            )
            self.table.replace(with_batch_ranges, dates, batches=dates)

"""Streaming warehouse loads: file ingestion, facts, dimension histories and the full pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.columns import total
from fraudloom.operators.batches import batch_dates
from fraudloom.operators.facts import split_by_key_completeness
from fraudloom.operators.reach import prefilter_by_keys
from fraudloom.plans.histories import ManagedHistory
from fraudloom.plans.staging import Staging, source_staging_table
from fraudloom.plans.warehouse import Warehouse
from fraudloom.schemas import TRANSACTIONS, Dimension, Fact, with_batch_date
from fraudloom.sources.landing import Landing
from fraudloom.sources.systems import SourceSystem
from fraudloom.streaming.job import StreamJob
from fraudloom.streaming.state import AppendOnlyLog


class WarehouseStream(StreamJob):
    """Runs the warehouse pipeline on new or replaced landing files, in any arrival order.

    The warehouse's own ledger and progress tracking make micro-batch retries idempotent.
    """

    def __init__(self, landing: Landing, sources: SourceSystem, warehouse: Warehouse):
        super().__init__(landing.watch(), warehouse.folder)
        self.landing = landing
        self.sources = sources
        self.warehouse = warehouse

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        self.warehouse.run(self.landing.increment(batch_df), self.sources)

    def result(self) -> DataFrame:
        return self.warehouse.report.read()


class FeedIngestStream(StreamJob):
    """Stages transaction files as they land, with control totals for each office and date."""

    def __init__(self, landing: Landing, folder: str):
        super().__init__(landing.watch(), folder)
        self.landing = landing
        self.staging = Staging(self.spark, folder, [TRANSACTIONS])

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        increment = self.landing.increment(batch_df)
        pending_files = self.staging.pending(increment)
        if not pending_files.isEmpty():
            self.staging.load(increment, pending_files)

    def result(self) -> DataFrame:
        return (
            self.staging.ledger.read()
            .groupBy("folder", "batch_date")
            .agg(
                F.sum("n_loaded").alias("n_loaded"),
                F.sum("n_rejected").alias("n_rejected"),
                total("total_amt").alias("total_amt"),
                F.max("last_event").alias("last_event"),
            )
        )


class UniqueFactStream(StreamJob):
    """Deduplicates facts by key, keeping one row from each key's earliest batch."""

    def __init__(self, stream: DataFrame, folder: str, fact: Fact):
        super().__init__(stream, folder)
        self.fact = fact
        table_schema = with_batch_date(fact.schema)
        self.facts = AppendOnlyLog(
            self.spark, f"{folder}/unique/{fact.name}", table_schema, fact.time
        )
        self.quarantine = AppendOnlyLog(
            self.spark, f"{folder}/quarantine/{fact.name}_keyless", table_schema
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        key_cols = list(self.fact.key)
        valid_df, missing_key_df = split_by_key_completeness(batch_df, self.fact)
        self.quarantine.add(missing_key_df, epoch)
        row_struct = F.struct(
            "batch_date", *[name for name in self.fact.columns if name not in key_cols]
        )
        deduped_df = (
            valid_df.groupBy(key_cols)
            .agg(F.min(row_struct).alias("row"))
            .select(*key_cols, "row.*")
        )
        existing_df = prefilter_by_keys(
            self.facts.before(epoch), valid_df, key_cols, self.fact.time
        )
        self.facts.add(deduped_df.join(existing_df, key_cols, "anti"), epoch)

    def result(self) -> DataFrame:
        return self.facts.read()


class HistoryStream(StreamJob):
    """Merges snapshots into a dimension history. Snapshots may arrive in parts and out of order."""

    def __init__(self, snapshots: DataFrame, folder: str, dimension: Dimension):
        super().__init__(snapshots, folder)
        self.parts = source_staging_table(self.spark, folder, dimension)
        self.history = ManagedHistory(self.spark, folder, dimension)

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        self.parts.append(batch_df, epoch)
        if incoming_dates := batch_dates(self.parts.read_load(epoch)):
            # Roll back the history and reapply each snapshot with all parts received so far.
            replay_dates = [
                day for day in self.parts.partitions if day >= incoming_dates[0]
            ]
            self.history.apply(self.parts.read(replay_dates), replay_dates)

    def result(self) -> DataFrame:
        return self.history.read()

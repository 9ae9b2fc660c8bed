"""Shared views over the bank's tables, used as inputs by many queries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from fraudloom.functions.clock import timestamp_literal, time_text
from fraudloom.operators.batches import batch_dates, get_latest_batch
from fraudloom.operators.enrich import build_card_owners, enrich, with_owner
from fraudloom.operators.facts import filter_new_rows
from fraudloom.operators.history import build_history, get_current_versions
from fraudloom.operators.joins import hint_hash_join
from fraudloom.operators.snapshots import clean, clean_and_partition_by_key
from fraudloom.rules.base import RuleContext
from fraudloom.schemas import (
    CLIENTS,
    DIMENSIONS,
    SOURCE_DIMENSIONS,
    TERMINALS,
    TRANSACTIONS,
    Dimension,
)
from fraudloom.session import run_concurrently
from fraudloom.sources.landing import PackedLanding
from fraudloom.sources.tables import BankTables
from fraudloom.storage.scratch import materialize

# The batch timestamp of the last run that wrote the legacy client history.
HANDOVER_TIMESTAMP = "2023-12-20 00:00:00"


class Bank(BankTables):
    def landing(self) -> PackedLanding:
        return PackedLanding(self.spark, self.path("landing_files"))

    def current(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's latest snapshot after cleaning."""
        return clean(get_latest_batch(self.deliveries(dimension)), dimension).drop(
            "batch_date"
        )

    def history(self, dimension: Dimension, null_safe: bool = False) -> DataFrame:
        """Build a dimension's SCD Type 2 history from all of its snapshots."""
        snapshots = self.deliveries(dimension)
        valid_rows = clean_and_partition_by_key(snapshots, dimension)
        dates = batch_dates(snapshots)
        return build_history(valid_rows, dimension, dates, null_safe=null_safe)

    def histories(
        self, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> dict[Dimension, DataFrame]:
        histories = run_concurrently(
            self.spark, [partial(self.history, d) for d in dimensions]
        )
        return dict(zip(dimensions, histories, strict=True))

    def stored_histories(self) -> dict[Dimension, DataFrame]:
        """Materialize all `histories` so that Spark has size statistics for join planning."""
        histories = self.histories()
        jobs = [partial(materialize, versions) for versions in histories.values()]
        return dict(zip(histories, run_concurrently(self.spark, jobs), strict=True))

    def inherited_clients(self, as_of: str) -> DataFrame:
        """Return the legacy history's current client versions that are effective at `as_of`."""
        return get_current_versions(
            self.client_history(), timestamp_literal(as_of)
        ).select(CLIENTS.columns)

    def owners(self) -> DataFrame:
        """Join each current card to its account and client."""
        return build_card_owners(
            *[self.current(dimension) for dimension in SOURCE_DIMENSIONS]
        )

    def owned_transactions(self) -> DataFrame:
        """Join all staged transactions to their current card owners."""
        return with_owner(self.transactions(), hint_hash_join(self.owners()))

    def owned_facts(self) -> DataFrame:
        """Drop redelivered transactions as a fact load does, then join the current card owners."""
        facts = filter_new_rows(self.transactions(), TRANSACTIONS, sieve=False)
        return with_owner(facts, self.owners())

    def enriched(self, store_terminals: bool = False) -> DataFrame:
        """Enrich all staged transactions with their current card owners and terminals.

        `store_terminals` materializes the terminals. This uses scratch space, but lets Spark
        broadcast them when they are small enough, which avoids shuffling the transactions.
        """
        transactions = self.transactions().drop("batch_date")
        terminals = self.current(TERMINALS)
        if store_terminals:
            terminals = materialize(terminals)
        return enrich(transactions, self.owners(), terminals)

    def evidence(self, store_terminals: bool = False) -> RuleContext:
        """Build a single-batch rule context from all staged transactions and blacklist entries."""
        return RuleContext(self.enriched(store_terminals), self.blacklist())


def cast_to_string(df: DataFrame, column: str) -> DataFrame:
    """Format a timestamp column as a string so any consumer can read the `OPEN_END` sentinel."""
    return df.withColumn(column, time_text(column))

"""Queries that build, read and audit the SCD2 histories of the four dimensions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.analytics import history_audit
from fraudloom.analytics.quality import find_key_violations
from fraudloom.functions.clock import batch_timestamp, previous_second
from fraudloom.operators import history
from fraudloom.operators.batches import get_earliest_batch, earliest_date
from fraudloom.operators.joins import union_by_name
from fraudloom.operators.snapshots import clean
from fraudloom.plans.histories import (
    ManagedHistory,
    LegacyHistory,
    store_compacted,
    store_repaired,
)
from fraudloom.queries.bank import HANDOVER_TIMESTAMP, Bank, cast_to_string
from fraudloom.schemas import (
    ACCOUNTS,
    CLIENTS,
    DIMENSIONS,
    TERMINALS,
    VALIDITY,
    Dimension,
)
from fraudloom.session import run_concurrently
from fraudloom.storage.scratch import new_application_scratch_path

AUDIT_DATES = ("2023-01-01", "2023-04-01", "2023-07-01", "2023-10-01")


def dimension_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store all four dimension histories and return each version's key and validity range."""
    bank = Bank(spark, folder)

    def load_history(dimension: Dimension) -> DataFrame:
        return _store_history(bank.deliveries(dimension), dimension).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.key).alias("dim_key"),
            *VALIDITY.names,
        )

    return union_by_name(
        run_concurrently(
            spark, [partial(load_history, dimension) for dimension in DIMENSIONS]
        )
    )


def scd2_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize the account history from the first snapshot."""
    return _store_history(
        get_earliest_batch(Bank(spark, folder).deliveries(ACCOUNTS)), ACCOUNTS
    )


def terminal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the terminal history from all snapshots."""
    return _store_history(Bank(spark, folder).deliveries(TERMINALS), TERMINALS)


def client_history_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Build the client history with null-safe comparison, capturing changes to and from null."""
    return _store_history(
        Bank(spark, folder).deliveries(CLIENTS), CLIENTS, null_safe=True
    )


def scd2_apply_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the first client snapshot into the legacy history from earlier runs."""
    bank = Bank(spark, folder)
    client_history = LegacyHistory(
        bank.client_history(), new_application_scratch_path(spark, "history"), CLIENTS
    )
    client_history.merge(get_earliest_batch(bank.deliveries(CLIENTS)))
    return cast_to_string(client_history.read(), "effective_to")


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the first snapshot against the legacy history for new, changed and deleted clients."""
    bank = Bank(spark, folder)
    snapshot = clean(get_earliest_batch(bank.deliveries(CLIENTS)), CLIENTS)
    return history.diff_snapshot(bank.client_history(), snapshot, CLIENTS)


def diff_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return clients in the first snapshot with no current version, including returning ones."""
    return _changes_of_type(spark, folder, history.NEW)


def diff_changed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first snapshot's rows for clients that differ from their current version."""
    return _changes_of_type(spark, folder, history.CHANGED)


def diff_deleted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current versions of clients missing from the first snapshot."""
    deleted = _changes_of_type(spark, folder, history.DELETED)
    return dim_current(spark, folder).join(deleted, CLIENTS.key, "semi")


def union_keys_to_close(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys whose versions the first client snapshot would close."""
    return history.get_keys_to_close(snapshot_diff(spark, folder), CLIENTS)


def union_rows_to_open(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of the first client snapshot that would open a new version."""
    return history.get_rows_to_open(snapshot_diff(spark, folder), CLIENTS)


def scd2_close_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the legacy history after only the version-closing step of its first merge."""
    bank = Bank(spark, folder)
    keys = union_keys_to_close(spark, folder)
    closed = history.close_versions(
        bank.client_history(), keys, CLIENTS, _first_batch_timestamp(bank)
    )
    return cast_to_string(closed, "effective_to")


def scd2_open_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the versions that the first merge inserts into the legacy history."""
    rows = union_rows_to_open(spark, folder)
    effective_from = _first_batch_timestamp(Bank(spark, folder))
    return cast_to_string(
        history.open_versions(rows, CLIENTS, effective_from), "effective_to"
    )


def run_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamps at which each client snapshot opens and closes versions."""
    batch_dates = (
        Bank(spark, folder).deliveries(CLIENTS).select("batch_date").distinct()
    )
    return batch_dates.withColumns(
        {"opens_at": batch_timestamp(), "closes_at": previous_second(batch_timestamp())}
    )


def dim_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the clients flagged as current in the legacy history."""
    return history.get_current_versions(Bank(spark, folder).client_history()).select(
        CLIENTS.columns
    )


def dim_valid_at(
    spark: SparkSession, folder: str, as_of: str = HANDOVER_TIMESTAMP
) -> DataFrame:
    """Return current clients whose version is also valid at `as_of` (default: handover time)."""
    return Bank(spark, folder).inherited_clients(as_of)


def clients_as_of(
    spark: SparkSession, folder: str, timestamps: Sequence[str] = AUDIT_DATES
) -> DataFrame:
    """Return point-in-time client snapshots, by default at the start of each quarter of 2023."""
    return history_audit.get_snapshots_as_of(
        Bank(spark, folder).client_history(), CLIENTS, timestamps
    )


def snapshot_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find null, duplicate and conflicting keys in all snapshots of all dimensions."""
    bank = Bank(spark, folder)
    return union_by_name(
        find_key_violations(bank.deliveries(dimension), dimension)
        for dimension in DIMENSIONS
    )


def missed_null_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find current client values that are stale because changes to or from null are not tracked."""
    bank = Bank(spark, folder)
    return history_audit.find_null_mismatches(
        bank.history(CLIENTS), bank.current(CLIENTS), CLIENTS
    )


def history_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find clients whose legacy versions violate an SCD2 invariant."""
    return history_audit.find_integrity_violations(
        Bank(spark, folder).client_history(), CLIENTS
    )


def history_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Build a column-level change log from the legacy client history."""
    return history_audit.build_change_log(Bank(spark, folder).client_history(), CLIENTS)


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact and store the legacy client history, merging duplicate and adjacent versions."""
    legacy_history = Bank(spark, folder).client_history()
    compacted = store_compacted(
        legacy_history, new_application_scratch_path(spark, "history"), CLIENTS
    )
    return cast_to_string(compacted.read(), "effective_to")


def client_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and store the legacy client history so that a lookup matches at most one version."""
    legacy_history = Bank(spark, folder).client_history()
    repaired = store_repaired(
        legacy_history, new_application_scratch_path(spark, "history"), CLIENTS
    )
    return cast_to_string(repaired.read(), "effective_to")


def _store_history(
    snapshots: DataFrame, dimension: Dimension, null_safe: bool = False
) -> DataFrame:
    spark = snapshots.sparkSession
    table = ManagedHistory(
        spark, new_application_scratch_path(spark, "history"), dimension, null_safe
    )
    table.merge(snapshots)
    return cast_to_string(table.read(), "effective_to")


def _changes_of_type(spark: SparkSession, folder: str, change_type: str) -> DataFrame:
    changes = snapshot_diff(spark, folder)
    return changes.filter(F.col("change_type") == change_type).drop("change_type")


def _first_batch_timestamp(bank: Bank) -> Column:
    return batch_timestamp(earliest_date(bank.deliveries(CLIENTS)))

"""Streaming queries that replay stored batches in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.plans.warehouse import Warehouse
from fraudloom.queries.bank import Bank, cast_to_string
from fraudloom.schemas import CARDS, TERMINALS, TRANSACTIONS
from fraudloom.sources.landing import PackedLanding
from fraudloom.sources.systems import ExportedSnapshots
from fraudloom.storage.scratch import (
    new_application_scratch_path,
    materialize,
    only_result,
)
from fraudloom.streaming import activity, detection, loading
from fraudloom.streaming.replay import ReplaySource, replay


@only_result
def stream_warehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on files arriving out of date order and return the report."""
    bank = Bank(spark, folder)
    source = ReplaySource(bank.landing().files(), "modified_at")
    warehouse = Warehouse(spark, new_application_scratch_path(spark, "warehouse"))
    landing = PackedLanding(spark, source.path)
    return replay(
        loading.WarehouseStream(landing, ExportedSnapshots(bank), warehouse), source
    )


@only_result
def stream_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stage transaction files as they land, and return the control totals by office and date."""
    source = ReplaySource(Bank(spark, folder).landing().files(), "modified_at")
    return replay(
        loading.FeedIngestStream(PackedLanding(spark, source.path), _state_path(spark)),
        source,
    )


@only_result
def stream_fact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the transaction stream into a fact table with one row per key."""
    source = ReplaySource(Bank(spark, folder).transactions())
    return replay(
        loading.UniqueFactStream(source.stream(), _state_path(spark), TRANSACTIONS),
        source,
    )


@only_result
def stream_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge snapshots into the card history as they arrive."""
    source = ReplaySource(Bank(spark, folder).deliveries(CARDS))
    history_df = replay(
        loading.HistoryStream(source.stream(), _state_path(spark), CARDS), source
    )
    return cast_to_string(history_df, "effective_to")


@only_result
def stream_expiry_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alert on expired passports and contracts as transactions arrive."""
    bank = Bank(spark, folder)
    source = ReplaySource(bank.transactions())
    owners_df = materialize(bank.owners())
    return replay(
        detection.ExpiryStream(source.stream(), _state_path(spark), owners_df), source
    )


@only_result
def stream_blacklist_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match the transaction stream against the blacklist stream, regardless of arrival order."""
    bank = Bank(spark, folder)
    transaction_source = ReplaySource(bank.transactions())
    blacklist_source = ReplaySource(bank.blacklist())
    job = detection.BlacklistStream(
        transaction_source.stream(),
        blacklist_source.stream(),
        _state_path(spark),
        materialize(bank.owners()),
    )
    return replay(job, transaction_source, blacklist_source)


@only_result
def stream_city_hop(spark: SparkSession, folder: str) -> DataFrame:
    """Detect city hops within an hour on the stream, including across batch boundaries."""
    bank = Bank(spark, folder)
    source = ReplaySource(bank.transactions())
    owners_df = materialize(bank.owners())
    terminals_df = materialize(bank.current(TERMINALS))
    return replay(
        detection.CityHopStream(
            source.stream(), _state_path(spark), owners_df, terminals_df
        ),
        source,
    )


@only_result
def stream_amount_probing(spark: SparkSession, folder: str) -> DataFrame:
    """Detect amount probing on the stream, tolerating duplicate and late-arriving rows."""
    bank = Bank(spark, folder)
    source = ReplaySource(bank.transactions())
    owners_df = materialize(bank.owners())
    return replay(
        detection.ProbingStream(source.stream(), _state_path(spark), owners_df), source
    )


@only_result
def stream_terminal_declines(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of declined transactions per terminal using sliding windows."""
    source = ReplaySource(Bank(spark, folder).transactions())
    return replay(activity.DeclineStream(source.stream(), _state_path(spark)), source)


@only_result
def stream_card_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the transaction stream by card."""
    source = ReplaySource(Bank(spark, folder).transactions())
    return replay(activity.SessionStream(source.stream(), _state_path(spark)), source)


def _state_path(spark: SparkSession) -> str:
    return new_application_scratch_path(spark, "stream")

"""Streaming activity aggregates: decline bursts per terminal and sessions per card."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.clock import MINUTE
from fraudloom.functions.columns import is_failed, null_as_false, is_successful, total
from fraudloom.operators.reach import in_slots, expand_to_adjacent_slots
from fraudloom.operators.spans import merge_spans
from fraudloom.schemas import LONG, TEXT, TIME, TOTAL, schema
from fraudloom.storage.scratch import cached, materialize
from fraudloom.streaming.job import StreamJob
from fraudloom.streaming.state import KeyedChangelog

_WINDOW_SCHEMA = schema(terminal=TEXT, window_start=TIME, window_end=TIME)
_SESSION_SCHEMA = schema(card_num=TEXT, started_at=TIME, ended_at=TIME)
_COUNTS_SCHEMA = schema(n_transactions=LONG, n_failed=LONG)


class DeclineStream(StreamJob):
    """Tracks sliding windows in which a terminal had at least `min_failures` failed transactions.

    Window totals are partially aggregated before the shuffle and kept in Spark's state store.
    By default state never expires, so late data is never dropped. Set `lateness` to a watermark
    delay such as `60 days` to evict older windows.
    """

    output_mode = "update"

    def __init__(
        self,
        transactions: DataFrame,
        folder: str,
        window_duration: str = "20 minutes",
        slide_duration: str = "10 minutes",
        min_failures: int = 3,
        lateness: str | None = None,
    ):
        valid_df = transactions.dropna(subset=["terminal", "trans_date"])
        if lateness is not None:
            valid_df = valid_df.withWatermark("trans_date", lateness)
        bursts = (
            valid_df.groupBy(
                "terminal", F.window("trans_date", window_duration, slide_duration)
            )
            .agg(
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                F.count("*").alias("n_transactions"),
                F.count_if(is_failed()).alias("n_failed"),
                total(F.when(is_failed(), F.col("amt"))).alias("failed_amt"),
            )
            .filter(F.col("n_failed") >= min_failures)
            .drop("window")
        )
        super().__init__(bursts, folder)
        value_schema = schema(_COUNTS_SCHEMA, failed_amt=TOTAL)
        self.bursts = KeyedChangelog(
            self.spark, f"{folder}/bursts", _WINDOW_SCHEMA, value_schema
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        self.bursts.upsert(batch_df, epoch)

    def result(self) -> DataFrame:
        return self.bursts.read()


class SessionStream(StreamJob):
    """Sessionizes transactions per card, splitting on inactivity longer than `gap_seconds`.

    Session aggregates can be merged just like individual transactions, so no other state is
    needed. Each micro-batch is merged with nearby stored sessions, and a late row can merge two
    existing sessions.
    """

    def __init__(
        self, transactions: DataFrame, folder: str, gap_seconds: int = 20 * MINUTE
    ):
        super().__init__(transactions.dropna(subset=["card_num", "trans_date"]), folder)
        self.gap_seconds = gap_seconds
        value_schema = schema(_COUNTS_SCHEMA, success_amt=TOTAL)
        self.sessions = KeyedChangelog(
            self.spark, f"{folder}/sessions", _SESSION_SCHEMA, value_schema, "ended_at"
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        new_sessions = batch_df.select(
            "card_num",
            F.col("trans_date").alias("started_at"),
            F.col("trans_date").alias("ended_at"),
            F.lit(1).alias("n_transactions"),
            null_as_false(is_failed()).cast("int").alias("n_failed"),
            F.when(is_successful(), F.col("amt")).alias("success_amt"),
        )
        with cached(self._within_reach(new_sessions, epoch)) as adjacent_sessions:
            merged_sessions = merge_spans(
                new_sessions.unionByName(adjacent_sessions),
                keys=["card_num"],
                start="started_at",
                end="ended_at",
                gap_seconds=self.gap_seconds,
                totals={
                    "n_transactions": F.sum,
                    "n_failed": F.sum,
                    "success_amt": total,
                },
            )
            self.sessions.upsert(merged_sessions, epoch, withdrawn=adjacent_sessions)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _within_reach(self, new_sessions: DataFrame, epoch: int) -> DataFrame:
        """Return stored sessions that overlap the time slots around a new row for the same card."""
        width = self.gap_seconds
        start_times = materialize(new_sessions.select("card_num", "started_at"))
        slots = expand_to_adjacent_slots(start_times, "card_num", "started_at", width)
        return self.sessions.before(
            epoch,
            lambda changes: in_slots(
                changes, slots, "started_at", width, until="ended_at"
            ),
        )

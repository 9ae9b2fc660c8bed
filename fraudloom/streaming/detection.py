"""Streaming evaluation of the fraud rules.

Owners and terminals are static DataFrames. Each micro-batch is evaluated together with only the
stored rows relevant to it, and results don't depend on micro-batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.columns import null_as_false, is_successful
from fraudloom.operators.enrich import enrich, with_owner
from fraudloom.operators.joins import lookup, union_by_name
from fraudloom.operators.reach import MOST_KEYS, in_slots, expand_to_adjacent_slots
from fraudloom.rules.base import RuleContext
from fraudloom.rules.city_hop import CityHop, is_visit
from fraudloom.rules.documents import (
    ExpiredContract,
    ExpiredPassport,
    blocked_passports,
    filter_blocked_transactions,
)
from fraudloom.rules.probing import (
    PROBING_LIMIT_SECONDS,
    identified_attempts,
    filter_probing_candidates,
    probing_matches,
)
from fraudloom.rules.report import raw_alerts
from fraudloom.schemas import ALERT, AMOUNT, TEXT, TIME, schema
from fraudloom.storage.scratch import materialize
from fraudloom.streaming.job import StreamJob
from fraudloom.streaming.state import KeyedChangelog, AppendOnlyLog

_EVENT_SCHEMA = schema(passport_num=TEXT, trans_id=TEXT, trans_date=TIME)
_VISIT_SCHEMA = schema(
    _EVENT_SCHEMA, terminal_city=TEXT, oper_result=TEXT, fio=TEXT, phone=TEXT
)
_ATTEMPT_SCHEMA = schema(_EVENT_SCHEMA, amt=AMOUNT, oper_result=TEXT)
_PROBE_SCHEMA = schema(_EVENT_SCHEMA, amt=AMOUNT)
_START_SCHEMA = schema(started_at=TIME)
_SUCCESS_SCHEMA = schema(
    trans_id=TEXT, trans_date=TIME, card_num=TEXT, passport_num=TEXT
)
_BLOCK_SCHEMA = schema(blocked_since=TIME)


class ExpiryStream(StreamJob):
    """Emits deduplicated alerts for expired passports and contracts."""

    def __init__(self, transactions: DataFrame, folder: str, owners: DataFrame):
        super().__init__(transactions, folder)
        self.owners = owners
        self.alerts = AppendOnlyLog(self.spark, f"{folder}/alerts", ALERT, "event_dt")

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        context = RuleContext(with_owner(batch_df, self.owners))
        self.alerts.add_unseen(
            raw_alerts(context, [ExpiredPassport(), ExpiredContract()]), epoch
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class CityHopStream(StreamJob):
    """Emits alerts for visits to two cities within `limit_seconds`, regardless of arrival order."""

    def __init__(
        self,
        transactions: DataFrame,
        folder: str,
        owners: DataFrame,
        terminals: DataFrame,
        limit_seconds: int = CityHop.limit_seconds,
    ):
        super().__init__(transactions, folder)
        self.owners = owners
        self.terminals = terminals
        self.rule = CityHop(limit_seconds)
        self.visits = AppendOnlyLog(
            self.spark, f"{folder}/visits", _VISIT_SCHEMA, "trans_date"
        )
        self.alerts = AppendOnlyLog(self.spark, f"{folder}/alerts", ALERT, "event_dt")

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        enriched_df = enrich(batch_df, self.owners, self.terminals)
        new_visits = self.visits.add(enriched_df.filter(is_visit()), epoch)
        visits = _union_with_adjacent_state(
            new_visits, self.visits.before(epoch), self.rule.limit_seconds
        )
        # New visits can only add alerts, so no retractions are needed.
        self.alerts.add_unseen(
            raw_alerts(RuleContext(visits, stored=True), [self.rule]), epoch
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class ProbingStream(StreamJob):
    """Tracks probing matches for identified owners. A late row can complete or retract a match."""

    def __init__(
        self,
        transactions: DataFrame,
        folder: str,
        owners: DataFrame,
        limit_seconds: int = PROBING_LIMIT_SECONDS,
    ):
        super().__init__(transactions, folder)
        self.owners = owners
        self.limit_seconds = limit_seconds
        self.attempts = AppendOnlyLog(
            self.spark, f"{folder}/attempts", _ATTEMPT_SCHEMA, "trans_date"
        )
        self.matches = KeyedChangelog(
            self.spark, f"{folder}/matches", _PROBE_SCHEMA, _START_SCHEMA, "trans_date"
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        width = self.limit_seconds
        new_attempts = self.attempts.add(
            identified_attempts(with_owner(batch_df, self.owners)), epoch
        )
        attempts = _union_with_adjacent_state(
            new_attempts, self.attempts.before(epoch), width
        )
        distinct_candidates = filter_probing_candidates(attempts, width).distinct()
        # A new row affects matches that end in its time slot or the next, so recompute those.
        slots = expand_to_adjacent_slots(
            new_attempts, "passport_num", "trans_date", width, before=0
        )
        filter_affected = partial(in_slots, slots=slots, time="trans_date", width=width)
        matches = filter_affected(
            materialize(probing_matches(distinct_candidates, width))
        )
        self.matches.upsert(
            matches, epoch, withdrawn=self.matches.before(epoch, filter_affected)
        )

    def result(self) -> DataFrame:
        return self.matches.read().withColumnRenamed("passport_num", "passport")


class BlacklistStream(StreamJob):
    """Joins the transaction and blacklist streams.

    A backdated blacklist entry also matches successful transactions that were already processed.
    """

    def __init__(
        self,
        transactions: DataFrame,
        blacklist: DataFrame,
        folder: str,
        owners: DataFrame,
    ):
        streams = [
            transactions.select(F.struct("*").alias("transaction")),
            blacklist.select(F.struct("*").alias("entry")),
        ]
        super().__init__(union_by_name(streams), folder)
        self.owners = owners
        self.successes = AppendOnlyLog(
            self.spark, f"{folder}/successes", _SUCCESS_SCHEMA, "trans_date"
        )
        self.blocked = KeyedChangelog(
            self.spark, f"{folder}/blocked", schema(passport_num=TEXT), _BLOCK_SCHEMA
        )
        self.hits = KeyedChangelog(
            self.spark, f"{folder}/hits", _SUCCESS_SCHEMA, _BLOCK_SCHEMA
        )

    def absorb(self, batch_df: DataFrame, epoch: int) -> None:
        successes = with_owner(
            batch_df.select("transaction.*").filter(is_successful()), self.owners
        )
        new_successes = self.successes.add(
            successes.dropna(subset=_SUCCESS_SCHEMA.names), epoch
        )

        existing_entries = self.blocked.before(epoch).withColumnRenamed(
            "blocked_since", "known_since"
        )
        entries = lookup(
            blocked_passports(batch_df.select("entry.*")),
            existing_entries,
            ["passport_num"],
        )
        is_new_or_backdated = ~null_as_false(
            F.col("known_since") <= F.col("blocked_since")
        )
        updated_entries = self.blocked.upsert(
            entries.filter(is_new_or_backdated), epoch
        )

        hit_dfs = [filter_blocked_transactions(new_successes, self.blocked.read())]
        min_blocked_since = F.min(F.unix_micros("blocked_since"))
        num_updated, cutoff_micros = updated_entries.agg(
            F.count("*"), min_blocked_since
        ).first()
        if num_updated:
            is_after_cutoff = F.col("trans_date") > F.timestamp_micros(
                F.lit(cutoff_micros)
            )
            updated_entries = (
                F.broadcast(updated_entries)
                if num_updated <= MOST_KEYS
                else updated_entries
            )
            hit_dfs.append(
                filter_blocked_transactions(
                    self.successes.before(epoch).filter(is_after_cutoff),
                    updated_entries,
                )
            )
        self.hits.upsert(union_by_name(hit_dfs).distinct(), epoch)

    def result(self) -> DataFrame:
        return self.hits.read().withColumnRenamed("passport_num", "passport")


def _union_with_adjacent_state(
    new_df: DataFrame, state_df: DataFrame, width: int
) -> DataFrame:
    """Union new rows with state rows for the same passport in the same or adjacent time slots.

    The new rows are already written to storage, so only the state rows are materialized.
    """
    slots = expand_to_adjacent_slots(new_df, "passport_num", "trans_date", width)
    return new_df.unionByName(
        materialize(in_slots(state_df, slots, "trans_date", width))
    )

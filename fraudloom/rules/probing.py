"""Detection of card limit probing: attempts with decreasing amounts until one succeeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.clock import MINUTE, follows_within, time_bucket
from fraudloom.functions.columns import all_of, is_failed, is_successful
from fraudloom.operators.joins import lookup
from fraudloom.operators.sequences import (
    balanced_block_id,
    filter_slots_with_variation,
    nulls_last_sort_keys,
    with_offset_rows,
)
from fraudloom.rules.base import RuleContext, PatternRule
from fraudloom.rules.labels import AMOUNT_PROBING
from fraudloom.storage.scratch import materialize

PROBING_LIMIT_SECONDS = 20 * MINUTE
ATTEMPT_COLUMNS = ("trans_id", "trans_date", "amt", "oper_result")
_ROW_ID = "_serial"


def filter_probing_candidates(
    transactions: DataFrame, limit_seconds: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return candidates for a probing sequence, which needs two failures with different amounts."""
    bucket = time_bucket("trans_date", limit_seconds)
    failed_amount = F.when(is_failed(), F.col("amt"))
    return filter_slots_with_variation(
        transactions, ["passport_num", *scope], bucket, failed_amount
    )


def materialize_attempts(
    transactions: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Materialize each passport's attempts with a unique row ID to distinguish duplicates.

    A sequence can then be split between any two rows, and no task has to group duplicates to
    count them.
    """
    row_id = F.monotonically_increasing_id().alias(_ROW_ID)
    return materialize(
        transactions.select("passport_num", *scope, *ATTEMPT_COLUMNS, row_id)
    )


def identified_attempts(transactions: DataFrame) -> DataFrame:
    """Return attempts with a non-null passport number, transaction ID and timestamp."""
    non_null_df = transactions.dropna(subset=["passport_num", "trans_id", "trans_date"])
    return non_null_df.select("passport_num", *ATTEMPT_COLUMNS)


def with_adjacent_attempts(
    attempts: DataFrame,
    offsets: Mapping[str, int],
    scope: Sequence[str] = (),
    where: Column | None = None,
    values: Sequence[str] = (),
) -> DataFrame:
    """Add the attempts at the given lag/lead offsets in each passport's sequence as structs.

    A sequence spans all cards of a passport, and attempts with a null passport share one sequence.
    Timestamp ties are broken by ID, descending amount and result, so the order is deterministic.
    The input is read more than once and should be materialized. Use `materialize_attempts` if it
    contains duplicates. The structs hold the columns in `values`, or all non-key ones by default.
    """
    keys = ["passport_num", *scope]
    order_by = nulls_last_sort_keys(
        "trans_date", "trans_id", -F.col("amt"), "oper_result"
    )
    if _ROW_ID in attempts.columns:
        order_by.append(_ROW_ID)
    block_id = balanced_block_id(attempts, [*keys, *order_by])
    values = values or attempts.drop(*keys, _ROW_ID).columns
    return with_offset_rows(
        attempts, keys, order_by, block_id, values, offsets, where
    ).drop(_ROW_ID)


def build_probing_conditions(
    first: Column,
    second: Column,
    third: Column,
    limit_seconds: int = PROBING_LIMIT_SECONDS,
) -> dict[str, Column]:
    """Build the conditions for three consecutive attempt structs to form a probing sequence."""
    return {
        "results_match": is_failed(first) & is_failed(second) & is_successful(third),
        "amounts_fall": (first["amt"] > second["amt"]) & (second["amt"] > third["amt"]),
        "in_time": follows_within(
            first["trans_date"], third["trans_date"], limit_seconds
        ),
    }


def probing_matches(
    attempts: DataFrame, limit_seconds: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each probing sequence's last attempt and `started_at`. Duplicates count separately."""
    first = F.col("first")
    second = F.col("second")
    third = F.struct(*ATTEMPT_COLUMNS)
    is_probing = all_of(
        build_probing_conditions(first, second, third, limit_seconds).values()
    )
    offsets = {"first": -2, "second": -1}
    matches = with_adjacent_attempts(
        materialize_attempts(attempts, scope), offsets, scope, is_probing
    )
    started_at = first["trans_date"].alias("started_at")
    return matches.select(
        "passport_num", *scope, "trans_id", "trans_date", "amt", started_at
    )


@dataclass(frozen=True)
class AmountProbing(PatternRule):
    """Flags a success directly after two failures, with decreasing amounts, within the time limit.

    All other rows with the same transaction ID are also flagged. Transactions with a null passport
    are treated as belonging to one person, unless `skip_unknown` excludes them from the search.
    """

    name = "amount_probing"
    label = AMOUNT_PROBING
    reads = ("passport_num", *ATTEMPT_COLUMNS)
    found_by = ("trans_id",)
    limit_seconds: int = PROBING_LIMIT_SECONDS
    skip_unknown: bool = False

    def search(self, context: RuleContext) -> DataFrame:
        """Return each transaction ID that ends a sequence, with its shortest sequence duration."""
        df = context.transactions
        scope = context.scope
        limit_seconds = self.limit_seconds
        if self.skip_unknown:
            df = df.dropna(subset="passport_num")
        candidates = filter_probing_candidates(df, limit_seconds, scope)
        return (
            probing_matches(candidates, limit_seconds, scope)
            .groupBy("trans_id", *scope)
            .agg(F.min(F.col("trans_date") - F.col("started_at")).alias("probing_took"))
        )

    def flag(self, df: DataFrame, matches: DataFrame) -> DataFrame:
        """Add the rule's flag column, and the `probing_took` duration for flagged rows."""
        join_keys = [name for name in matches.columns if name != "probing_took"]
        return lookup(df, matches, join_keys).withColumn(
            self.name, F.isnotnull("probing_took")
        )

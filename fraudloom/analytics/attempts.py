"""Per-person transaction sequence analysis, for designing and explaining sequence rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.clock import elapsed_seconds, seconds_interval
from fraudloom.functions.columns import is_failed, null_as_false, is_successful
from fraudloom.operators.sequences import balanced_block_id, with_running_aggregate
from fraudloom.rules.probing import (
    ATTEMPT_COLUMNS,
    PROBING_LIMIT_SECONDS,
    build_probing_conditions,
    identified_attempts,
    filter_probing_candidates,
    materialize_attempts,
    with_adjacent_attempts,
)
from fraudloom.storage.scratch import materialize

_ATTEMPT_STRUCT_NAMES = ("first", "second", "third")
_FLAT_NAMES = dict(
    zip(ATTEMPT_COLUMNS, ("trans_id", "date", "amt", "oper_result"), strict=True)
)


def build_attempt_triples(
    transactions: DataFrame, value_columns: Sequence[str] = ATTEMPT_COLUMNS
) -> DataFrame:
    """Return each transaction as `first`, with the passport's next two as `second` and `third`.

    The latter two contain only `value_columns`, since Spark carries unused struct fields through a sort.
    """
    offsets = {"second": 1, "third": 2}
    attempts = with_adjacent_attempts(
        materialize_attempts(transactions), offsets, values=value_columns
    )
    return attempts.select(
        "passport_num", F.struct(*ATTEMPT_COLUMNS).alias("first"), "second", "third"
    )


def with_next_two_attempts(transactions: DataFrame) -> DataFrame:
    """Flatten the output of `build_attempt_triples` into columns suffixed 1 to 3."""
    columns = [
        F.col(struct_name)[field].alias(f"{prefix}_{position}")
        for position, struct_name in enumerate(_ATTEMPT_STRUCT_NAMES, 1)
        for field, prefix in _FLAT_NAMES.items()
    ]
    return build_attempt_triples(transactions).select("passport_num", *columns)


def compute_attempt_gaps(transactions: DataFrame) -> DataFrame:
    """Compute the seconds from each transaction to each of the same passport's next two."""
    return build_attempt_triples(transactions, ["trans_date"]).select(
        "passport_num",
        "first.trans_id",
        "first.trans_date",
        elapsed_seconds("first.trans_date", "second.trans_date").alias(
            "seconds_to_second"
        ),
        elapsed_seconds("first.trans_date", "third.trans_date").alias(
            "seconds_to_third"
        ),
    )


def evaluate_probing_conditions(transactions: DataFrame) -> DataFrame:
    """Return a 0/1 flag per probing condition for each dated transaction with two predecessors."""
    conditions = build_probing_conditions(*map(F.col, _ATTEMPT_STRUCT_NAMES))
    flags = [
        null_as_false(condition).cast("int").alias(name)
        for name, condition in conditions.items()
    ]
    complete_triples = build_attempt_triples(transactions).filter(
        F.isnotnull("third.trans_date")
    )
    return complete_triples.select(
        "passport_num", "third.trans_id", "third.trans_date", *flags
    )


def find_probing_sequences(
    transactions: DataFrame, limit_seconds: int = PROBING_LIMIT_SECONDS
) -> DataFrame:
    """Find successes directly preceded by two or more failures of decreasing amount within the limit.

    A step is a failure whose next attempt has a smaller amount. Steps are rare. A chain of steps
    ends at the first non-step attempt, which a running minimum propagates back to every step.
    """
    attempts = materialize(identified_attempts(transactions))
    candidates = materialize(
        filter_probing_candidates(attempts, limit_seconds).distinct()
    )
    is_step = is_failed() & (F.col("amt") > F.col("next.amt"))
    next_is_step = is_failed(F.col("next")) & (F.col("next.amt") > F.col("later.amt"))
    # Include the negated amount so the struct's sort order matches the attempt order.
    negated_amount = (-F.col("next.amt")).alias("falling")
    chain_end = F.struct(
        "next.trans_date",
        "next.trans_id",
        negated_amount,
        "next.amt",
        "next.oper_result",
    )
    steps = materialize(
        with_adjacent_attempts(candidates, {"next": 1, "later": 2}, where=is_step)
        .withColumn("ending", F.when(~null_as_false(next_is_step), chain_end))
        .drop("next", "later")
    )
    chains = with_running_aggregate(
        steps,
        "ending",
        F.min,
        F.col("ending"),
        keys=["passport_num"],
        order=[F.desc("trans_date"), F.desc("trans_id"), F.asc("amt")],
        block=-balanced_block_id(
            steps, ["passport_num", "trans_date", "trans_id", -F.col("amt")]
        ),
    )
    within_limit = F.col("ending.trans_date") <= F.col("trans_date") + seconds_interval(
        limit_seconds
    )
    return (
        chains.filter(is_successful(F.col("ending")) & within_limit)
        .groupBy(F.col("passport_num").alias("passport"), "ending")
        .agg(
            F.count("*").alias("n_failures"),
            F.min("trans_date").alias("started_at"),
            F.max("amt").alias("first_amt"),
        )
        .filter(F.col("n_failures") >= 2)
        .select(
            "passport",
            "ending.trans_id",
            "ending.trans_date",
            "ending.amt",
            "n_failures",
            "started_at",
            "first_amt",
        )
    )

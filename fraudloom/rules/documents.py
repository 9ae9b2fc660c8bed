"""Rules that validate the cardholder's documents: the passport and the account contract.

They compare full timestamps, so a document expiring at midnight is invalid for the rest of the day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.columns import null_as_false, is_successful
from fraudloom.operators.joins import lookup, mark_matches
from fraudloom.operators.sieve import bloom_filter_rows
from fraudloom.rules.base import RuleContext, PatternRule, RowRule
from fraudloom.rules.labels import INVALID_CONTRACT, INVALID_PASSPORT
from fraudloom.schemas import TRANSACTIONS


def blocked_passports(blacklist: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each passport's earliest entry as `blocked_since`. Later entries are redundant."""
    return (
        blacklist.dropna(subset=["passport_num", "entry_dt"])
        .groupBy("passport_num", *scope)
        .agg(F.min("entry_dt").alias("blocked_since"))
    )


def filter_blocked_transactions(
    transactions: DataFrame, blocked: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return transactions, successful or not, made after the cardholder's passport was blocked."""
    is_after_block = F.col("trans_date") > F.col("blocked_since")
    return lookup(
        transactions, blocked, ["passport_num", *scope], "inner", where=is_after_block
    )


def filter_blocked_as_of_batch(
    transactions: DataFrame, blocked: DataFrame
) -> DataFrame:
    """Return transactions blocked by a blacklist entry from the same or an earlier `batch_date`."""
    entries = blocked.withColumnRenamed("batch_date", "known_on")
    join_condition = F.expr("known_on <= batch_date AND trans_date > blocked_since")
    return lookup(transactions, entries, ["passport_num"], "semi", where=join_condition)


class ExpiredPassport(RowRule):
    """Flags successful transactions made after the cardholder's passport expired."""

    name = "expired_passport"
    label = INVALID_PASSPORT
    reads = ("oper_result", "trans_date", "passport_valid_to")

    def fires(self) -> Column:
        return is_successful() & (F.col("trans_date") > F.col("passport_valid_to"))


class ExpiredContract(RowRule):
    """Flags successful transactions made after the account contract expired."""

    name = "expired_contract"
    label = INVALID_CONTRACT
    reads = ("oper_result", "trans_date", "valid_to")

    def fires(self) -> Column:
        return is_successful() & (F.col("trans_date") > F.col("valid_to"))


class BlacklistedPassport(PatternRule):
    """Flags successful transactions made after the cardholder's passport was blacklisted.

    Rows with the same ID and timestamp count as one transaction, so a successful row is also
    flagged when another row with that key matches the blacklist.
    """

    name = "blacklisted_passport"
    label = INVALID_PASSPORT
    reads = ("oper_result", "trans_id", "trans_date", "passport_num")
    found_by = ("trans_id", "trans_date")

    def search(self, context: RuleContext) -> DataFrame:
        if context.blacklist is None:
            raise ValueError(f"{self.name} needs evidence with a blacklist")
        blocked = blocked_passports(context.blacklist, context.scope)
        candidates = bloom_filter_rows(
            context.transactions, context.blacklist, ["passport_num"]
        )
        if context.cumulative:
            matches = filter_blocked_as_of_batch(candidates, blocked)
        else:
            matches = filter_blocked_transactions(candidates, blocked, context.scope)
        return matches.select(*TRANSACTIONS.key, *context.scope).distinct()

    def flag(self, df: DataFrame, matches: DataFrame) -> DataFrame:
        marked = mark_matches(df, matches, self.name)
        return marked.withColumn(
            self.name, null_as_false(is_successful() & F.col(self.name))
        )

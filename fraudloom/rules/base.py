"""Rule interfaces and their evaluation context."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class RuleContext:
    """Inputs for rule evaluation: enriched transactions and an optional blacklist.

    Rows are partitioned by the `scope` columns and each partition is evaluated independently.
    Scoping by `batch_date` evaluates multiple isolated batches in one pass. If `reportable` names
    a boolean column, only rows where it is true raise alerts; the others only provide context.
    Entries in a `cumulative` blacklist apply to their own batch and all later batches. `stored`
    means the transactions are read directly from files and need not be materialized again.
    """

    transactions: DataFrame
    blacklist: DataFrame | None = None
    scope: tuple[str, ...] = ()
    reportable: str | None = None
    cumulative: bool = False
    stored: bool = False


class FlagRule:
    """A rule that computes a flag for every transaction, so multiple rules can share one pass.

    `name` is the boolean flag column, `label` is the alert label, and `reads` lists the enriched
    columns that the rule requires.
    """

    name: ClassVar[str]
    label: ClassVar[str]
    reads: ClassVar[tuple[str, ...]]


class RowRule(FlagRule, ABC):
    """A rule defined by a row-level predicate."""

    @abstractmethod
    def fires(self) -> Column:
        """Return the rule's predicate. Null is treated as false."""


class PatternRule(FlagRule, ABC):
    """A rule that searches the full context for a pattern, then flags the matching rows.

    `found_by` optionally lists key columns on which a row must match a search result to trigger
    the rule. Most non-matching rows are then left unflagged without being passed to `flag`.
    """

    found_by: ClassVar[tuple[str, ...]] = ()

    @abstractmethod
    def search(self, context: RuleContext) -> DataFrame:
        """Return a narrow DataFrame of matches, such as the keys of the matching transactions."""

    @abstractmethod
    def flag(self, df: DataFrame, matches_df: DataFrame) -> DataFrame:
        """Add the rule's non-null flag column to transactions from the context."""


class QueryRule(Protocol):
    """A rule that selects transactions with an arbitrary query, run in a separate pass."""

    label: str

    def select(
        self, enriched_df: DataFrame, blacklist_df: DataFrame | None
    ) -> DataFrame:
        """Return the matching rows of one batch with all of their columns."""


type Rule = FlagRule | QueryRule

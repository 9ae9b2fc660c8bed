"""Banking column expressions shared across jobs."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudloom.functions.clock import open_end
from fraudloom.schemas import TOTAL

SUCCESS = "SUCCESS"
NIGHT_END_HOUR = 6


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def null_as_false(condition: Column) -> Column:
    """Convert a condition to a non-nullable boolean, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_successful(operation: Column | None = None) -> Column:
    """Check whether the row's or struct's operation succeeded. Case- and whitespace-sensitive."""
    return (
        F.col("oper_result") if operation is None else operation["oper_result"]
    ) == SUCCESS


def is_failed(operation: Column | None = None) -> Column:
    """Check whether `oper_result` is anything but success. A null result evaluates to null."""
    return ~is_successful(operation)


def is_night() -> Column:
    return F.hour("trans_date") < NIGHT_END_HOUR


def total(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)


def full_name() -> Column:
    """Concatenate last name, first name and patronymic, keeping the separators for null parts."""
    parts = ("last_name", "first_name", "patronymic")
    return F.concat_ws(" ", *[F.coalesce(part, F.lit("")) for part in parts])


def passport_expiry() -> Column:
    """Return the client's passport expiry, or `OPEN_END` if the passport never expires."""
    return F.coalesce("passport_valid_to", open_end())

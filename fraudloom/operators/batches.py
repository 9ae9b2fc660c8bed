"""Helpers for filtering rows by batch date."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def batch_dates(rows: DataFrame) -> list[date]:
    """Return the distinct batch dates, oldest first. At most one row per day is collected."""
    return sorted(
        row.batch_date for row in rows.select("batch_date").distinct().collect()
    )


def filter_batches(rows: DataFrame, dates: Collection[date]) -> DataFrame:
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return rows.filter(f"batch_date IN ({date_literals or 'NULL'})")


def earliest_date(rows: DataFrame) -> Column:
    return rows.select("batch_date").orderBy("batch_date").limit(1).scalar()


def latest_date(rows: DataFrame) -> Column:
    return rows.select("batch_date").orderBy(F.desc("batch_date")).limit(1).scalar()


def get_earliest_batch(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("batch_date") == earliest_date(rows))


def get_latest_batch(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("batch_date") == latest_date(rows))

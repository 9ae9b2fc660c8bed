"""The bank's card, account and client source tables, read as a full snapshot for every batch."""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.functions.clock import date_array
from fraudloom.operators.batches import filter_batches
from fraudloom.schemas import Dimension, with_batch_date
from fraudloom.sources.tables import BankTables, trim_trailing_spaces
from fraudloom.storage.files import Location

# The source types that can be cast losslessly to each warehouse type.
_CONVERTIBLE = {
    "string": ("string", "char", "varchar"),
    "timestamp": ("timestamp", "timestamp_ntz", "date"),
    "date": ("date",),
}


class SchemaMismatchError(ValueError):
    """Raised when a source column is missing or has an incompatible type."""


class SourceSystem(Protocol):
    """A source of dimension snapshots. `keeps_past` is true if it retains historical snapshots."""

    keeps_past: ClassVar[bool]

    def snapshots(self, dimension: Dimension, dates: Collection[date]) -> DataFrame:
        """Return the dimension's snapshot for each date, in its fixed schema plus `batch_date`."""


def conform_to_schema(source: DataFrame, dimension: Dimension) -> DataFrame:
    """Validate a source against its fixed schema and cast it. Extra columns are dropped."""
    expected_schema = with_batch_date(dimension.schema)
    actual_types = {
        column.name.lower(): column.dataType.typeName() for column in source.schema
    }
    mismatches = [
        f"{column.name} is {actual_types.get(column.name, 'missing')}"
        for column in expected_schema
        if actual_types.get(column.name) not in _CONVERTIBLE[column.dataType.typeName()]
    ]
    if mismatches:
        raise SchemaMismatchError(f"{dimension.name}: {', '.join(mismatches)}")
    columns = [
        F.col(column.name).cast(column.dataType).alias(column.name)
        for column in expected_schema
    ]
    return trim_trailing_spaces(source.select(columns))


@dataclass(frozen=True)
class ExportedSnapshots:
    """Daily exports in Parquet. A date that wasn't exported has no rows."""

    keeps_past = True
    tables: BankTables

    def exports(self, dimension: Dimension) -> DataFrame:
        return conform_to_schema(
            self.tables.spark.read.parquet(self.tables.path(dimension)), dimension
        )

    def snapshots(self, dimension: Dimension, dates: Collection[date]) -> DataFrame:
        return filter_batches(self.exports(dimension), dates)


@dataclass(frozen=True)
class Database:
    """Live tables named `cards`, `accounts` and `clients`, read over JDBC.

    Live tables have no history, so every pending date gets the current snapshot. `options` are
    passed to Spark's JDBC source, with per-table overrides in `table_options`. To read a large
    table in parallel, set `partitionColumn`, `lowerBound`, `upperBound` and `numPartitions` there.
    """

    keeps_past = False
    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    table_options: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def snapshots(self, dimension: Dimension, dates: Collection[date]) -> DataFrame:
        options = {
            "dbtable": dimension.name,
            "fetchsize": "10000",
            **self.options,
            **self.table_options.get(dimension.name, {}),
        }
        table = self.spark.read.format("jdbc").options(**options).load()
        return conform_to_schema(
            table.withColumn("batch_date", F.explode(date_array(dates))), dimension
        )


def open_sources(spark: SparkSession, location: str) -> SourceSystem:
    """Open an export folder, or a database from a `.json` file of `options` and `table_options`."""
    if location.endswith(".json"):
        return Database(spark, **json.loads(Location(spark, location).read_text()))
    return ExportedSnapshots(BankTables(spark, location))

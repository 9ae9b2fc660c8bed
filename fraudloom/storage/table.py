"""Parquet tables with atomic, idempotent writes.

Plain Parquet can't overwrite data that a query is still reading, or replace several partitions
atomically. Each write therefore goes to a new directory and then commits a manifest listing the
active directories. A job that fails mid-write leaves the table unchanged. Files are never deleted.
"""

from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from fraudloom.storage.files import VersionedDocument, Location

# Schema-only directory that lets plain Parquet readers infer the schema of an empty table.
_SCHEMA_FOLDER = "write=schema"

type Change = Callable[[DataFrame], DataFrame]


def _build_cast_expr(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"


class _Part(NamedTuple):
    folder: str
    day: str | None
    load: int | None


class Table:
    """A snapshot of a table taken when it is opened, plus any writes made through this instance.

    `partition_by` is the date column used to partition, read and overwrite the data. Rows within
    a file are sorted by `sort_by`, so filters on that column can skip most of the file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._manifest = VersionedDocument(spark, f"{path}/_manifest")

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._manifest.version

    @property
    def batches(self) -> list[date]:
        """The batch dates marked as completed, including those that produced no rows."""
        return [
            date.fromisoformat(day) for day in self._manifest.content.get("batches", [])
        ]

    @property
    def partitions(self) -> list[date]:
        """The dates of all non-empty partitions."""
        return sorted(
            {date.fromisoformat(part.day) for part in self._parts() if part.day}
        )

    def read(self, partitions: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if partitions is None:
            return self._scan(self._parts())
        partition_dates = {day.isoformat() for day in partitions}
        return self._scan(
            [part for part in self._parts() if part.day in partition_dates]
        )

    def read_load(self, load_id: int) -> DataFrame:
        """Read the rows appended by the given load."""
        return self._scan([part for part in self._parts() if part.load == load_id])

    def read_without(self, load_id: int) -> DataFrame:
        """Read the table excluding the given load, so a retry doesn't see its earlier output."""
        return self._scan([part for part in self._parts() if part.load != load_id])

    def append(self, df: DataFrame, load_id: int) -> None:
        """Append rows under `load_id`, replacing any previous attempt at that load."""
        retained_parts = [part for part in self._parts() if part.load != load_id]
        self._commit(retained_parts + self._write(df, load_id), self.batches)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[date] | None = None,
        batches: Collection[date] = (),
        grouped: bool = False,
    ) -> None:
        """Overwrite the whole table or the given partitions, and mark `batches` as completed.

        A listed partition with no new rows is emptied, and stays marked as completed only if it
        is in `batches`. Set `grouped` to skip the shuffle when the input is already mostly
        clustered by partition, as source batches are.
        """
        new_parts = self._write(df, None, grouped or len(partitions or ()) == 1)
        retained_parts = []
        if partitions is not None:
            partition_dates = {day.isoformat() for day in partitions}
            if unexpected_dates := sorted(
                {part.day for part in new_parts} - partition_dates
            ):
                raise ValueError(
                    f"{self.path}: rows for {unexpected_dates} lie outside the replaced dates"
                )
            retained_parts = [
                part for part in self._parts() if part.day not in partition_dates
            ]
        self._commit(
            retained_parts + new_parts,
            set(self.batches).difference(partitions or ()).union(batches),
        )

    def rewrite_without(
        self, load_id: int, partitions: Collection[date], transform: Change
    ) -> None:
        """Rewrite the given partitions with `transform`, leaving rows from `load_id` untouched."""
        partition_dates = {day.isoformat() for day in partitions}
        self._rewrite(
            [
                p
                for p in self._parts()
                if p.day in partition_dates and p.load != load_id
            ],
            transform,
        )

    def compact_loads(self, before: int, reduce: Change = lambda df: df) -> None:
        """Compact loads with IDs below `before` into one write, optionally pruned by `reduce`.

        The compacted loads must not be retried afterwards.
        """
        self._rewrite(
            [p for p in self._parts() if p.load is not None and p.load < before], reduce
        )

    def as_sql(self, columns: Collection[str]) -> str:
        """Build a SQL query that selects `columns` from a partitioned table.

        The query resolves the latest manifest at run time, so it stays current and doesn't
        depend on this library.
        """
        schema_path = f"{self.path}/{_SCHEMA_FOLDER}/{self._partition_by}=1970-01-01"
        self._scan([]).drop(self._partition_by).write.parquet(
            schema_path, mode="ignore"
        )
        self._manifest.create_if_absent()
        root = Location(self.spark, self.path).qualified().replace("`", "``")
        return f"""
            SELECT {", ".join(columns)} FROM parquet.`{root}`
            WHERE array_contains(
                (SELECT transform(from_json(latest, 'parts array<array<string>>').parts, p -> p[0])
                 FROM (SELECT max_by(value, _metadata.file_name) AS latest
                       FROM text.`{root}/_manifest/*.json`)),
                concat('write=', write, '/{self._partition_by}=', string({self._partition_by})))
        """

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted directories for a retention job to delete between runs."""
        referenced = {
            _SCHEMA_FOLDER,
            *(part.folder.partition("/")[0] for part in self._parts()),
        }
        names = Location(self.spark, self.path).children()
        return [
            f"{self.path}/{n}"
            for n in names
            if n.startswith("write=") and n not in referenced
        ]

    def _parts(self) -> list[_Part]:
        return [_Part(*part) for part in self._manifest.content.get("parts", [])]

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            null_exprs = [_build_cast_expr("NULL", field) for field in self.schema]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*[f"{self.path}/{p.folder}" for p in parts]).select(
            self.schema.names
        )

    def _rewrite(self, old_parts: list[_Part], transform: Change) -> None:
        if old_parts:
            retained_parts = [part for part in self._parts() if part not in old_parts]
            self._commit(
                retained_parts + self._write(transform(self._scan(old_parts)), None),
                self.batches,
            )

    def _write(
        self, df: DataFrame, load_id: int | None, grouped: bool = False
    ) -> list[_Part]:
        folder = f"write=w{uuid4().hex}"
        output_path = f"{self.path}/{folder}"
        df = df.selectExpr(
            *[_build_cast_expr(f"`{field.name}`", field) for field in self.schema]
        )
        if self._partition_by and not grouped:
            # Rebalance so that each task doesn't write a small file for every date.
            df = df.hint("rebalance", self._partition_by)
        if self._sort_by:
            df = df.sortWithinPartitions(
                *filter(None, [self._partition_by, self._sort_by])
            )
        if self._partition_by is None:
            df.write.parquet(output_path)
            return [_Part(folder, None, load_id)]
        df.write.partitionBy(self._partition_by).parquet(output_path)
        prefix = f"{self._partition_by}="
        names = [
            n
            for n in Location(self.spark, output_path).children()
            if n.startswith(prefix)
        ]
        return [
            _Part(f"{folder}/{name}", name.removeprefix(prefix), load_id)
            for name in names
        ]

    def _commit(self, parts: list[_Part], batches: Collection[date]) -> None:
        completed_batches = sorted(day.isoformat() for day in batches)
        self._manifest.save({"parts": parts, "batches": completed_batches})

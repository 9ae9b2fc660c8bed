"""Landing zones for feed files: a directory tree, or a Parquet table with one file per row."""

import sys
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.operators.joins import lookup, union_by_name
from fraudloom.schemas import PACKED_FILE, TRANSACTIONS, Dimension, Fact
from fraudloom.session import configure
from fraudloom.sources.catalog import (
    CATALOG_COLUMNS,
    FEED_EXTENSIONS,
    feed_files,
    filter_by_feed,
)
from fraudloom.storage.files import Location, escape_glob
from fraudloom.storage.scratch import materialize

# Pickle `_skip_headers` by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINES_PER_CHUNK = 4096
_FILE_SCHEMAS = {
    "binaryFile": "path string, modificationTime timestamp, length long, content binary",
    "text": "value string",
}


@dataclass(frozen=True)
class Landing(ABC):
    """A read-only view of the feed files at a location. Files are never moved or renamed."""

    spark: SparkSession
    location: str
    chosen: DataFrame | None = None

    def catalog(self) -> DataFrame:
        """Return one row per feed file. Empty files are treated as not yet arrived."""
        return self._feed_files().select(*CATALOG_COLUMNS)

    def versions(self) -> DataFrame:
        """Return the catalog with each path's latest `modified_at` and, if available, `digest`."""
        version = F.struct("modified_at", "digest", "n_bytes")
        group_cols = [name for name in CATALOG_COLUMNS if name != "n_bytes"]
        latest = (
            self._feed_files().groupBy(group_cols).agg(F.max(version).alias("version"))
        )
        return latest.select(*group_cols, "version.*")

    def only(self, versions: DataFrame) -> Self:
        """Return a copy whose contents are restricted to the given file `versions`."""
        return replace(self, chosen=versions)

    @abstractmethod
    def with_digests(self, versions: DataFrame) -> DataFrame:
        """Populate `digest` for the given `versions`. Files with equal digests yield equal rows."""

    @abstractmethod
    def watch(self) -> DataFrame:
        """Return a stream that emits a micro-batch whenever files may have arrived."""

    @abstractmethod
    def increment(self, batch: DataFrame) -> Self:
        """Return this landing zone restricted, where possible, to one micro-batch of `watch`."""

    @abstractmethod
    def contents(self, feed: Dimension | Fact) -> DataFrame:
        """Return the path, batch date and binary content of each file in a feed."""

    @abstractmethod
    def transaction_lines(self) -> DataFrame:
        """Return the path, batch date and text of each line, skipping headers and empty lines."""

    @abstractmethod
    def _listing(self) -> DataFrame:
        """List `path`, `n_bytes`, `modified_at` and `digest` for all files, regardless of name."""

    def _feed_files(self) -> DataFrame:
        return feed_files(self._listing()).filter(F.col("n_bytes") > 0)


@dataclass(frozen=True)
class PackedLanding(Landing):
    """Files packed into a Parquet table of `path`, `modified_at` and `content`.

    A redelivered file appears as an updated row, or as a new row with a later `modified_at`.
    """

    arrivals: DataFrame | None = None

    def files(self) -> DataFrame:
        if self.arrivals is not None:
            return self.arrivals
        return self.spark.read.schema(PACKED_FILE).parquet(self.location)

    def with_digests(self, versions: DataFrame) -> DataFrame:
        return versions

    def watch(self) -> DataFrame:
        return self.spark.readStream.schema(PACKED_FILE).parquet(self.location)

    def increment(self, batch: DataFrame) -> Self:
        return replace(self, arrivals=batch)

    def contents(self, feed: Dimension | Fact) -> DataFrame:
        files = filter_by_feed(feed_files(self.files()), feed).filter(
            F.length("content") > 0
        )
        if self.chosen is not None:
            join_keys = ["path", "modified_at"]
            files = lookup(
                files,
                self.chosen.select(join_keys),
                join_keys,
                "semi",
                match_nulls=True,
            )
        return files.select("path", "batch_date", "content")

    def transaction_lines(self) -> DataFrame:
        text = F.make_valid_utf8(F.col("content").cast("string"))
        lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
        return (
            self.contents(TRANSACTIONS)
            .select("path", "batch_date", F.posexplode(lines).alias("position", "line"))
            .filter((F.col("position") > 0) & (F.col("line") != ""))
            # One file may hold most of the lines, so repartition before parsing to avoid skew.
            .repartition("path", F.floor(F.col("position") / _LINES_PER_CHUNK))
            .drop("position")
        )

    def _listing(self) -> DataFrame:
        size = F.length("content").cast("long").alias("n_bytes")
        return self.files().select("path", size, "modified_at", _content_digest())


class FolderLanding(Landing):
    """Files in a directory tree, identified by relative path. Text files are read in splits."""

    def with_digests(self, versions: DataFrame) -> DataFrame:
        landing = self.only(versions)
        # A sum of line hashes can be computed per split, regardless of file size.
        checksum = (
            F.sum(F.xxhash64("line").cast("decimal(20,0)"))
            .cast("string")
            .alias("digest")
        )
        digests = [landing.transaction_lines().groupBy("path").agg(checksum)]
        for feed in FEED_EXTENSIONS.keys() - {TRANSACTIONS}:
            digests.append(landing.contents(feed).select("path", _content_digest()))
        versions = versions.drop("digest").join(union_by_name(digests), "path", "left")
        return materialize(versions.fillna({"digest": ""}))

    def watch(self) -> DataFrame:
        # A file stream source reports each path only once, so it would miss overwritten files.
        return self.spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)

    def increment(self, batch: DataFrame) -> Self:
        return self

    def contents(self, feed: Dimension | Fact) -> DataFrame:
        files = self._open(feed, "binaryFile").select(self._relative_path(), "content")
        return self._with_batch_date(files, feed)

    def transaction_lines(self) -> DataFrame:
        lines = self._open(TRANSACTIONS, "text", lineSep="\n").select(
            self._relative_path(),
            F.regexp_replace(F.make_valid_utf8("value"), r"\r\z", "").alias("line"),
            (F.col("_metadata.file_block_start") == 0).alias("in_first_split"),
        )
        data_lines = lines.mapInArrow(_skip_headers, "path string, line string")
        return self._with_batch_date(
            data_lines.filter(F.col("line") != ""), TRANSACTIONS
        )

    def _listing(self) -> DataFrame:
        files = self._list([self.location])
        root = Location(self.spark, self.location)
        depths = F.sequence(F.lit(0), F.regexp_count("path", F.lit("/")))
        parents = F.transform(
            depths, lambda depth: F.slice(F.split("path", "/"), 1, depth)
        )
        listed_folders = (
            files.select(F.explode(parents).alias("names"))
            .filter("size(names) > 0")
            .distinct()
        )
        # Check for skipped hidden folders only if the listing doesn't account for every folder.
        if listed_folders.count() < root.count_folders() and (
            hidden := root.hidden_folders()
        ):
            return files.union(self._list(hidden))
        return files

    def _list(self, folders: list[str]) -> DataFrame:
        return self._read(folders, "binaryFile", recursiveFileLookup="true").select(
            self._relative_path(),
            F.col("length").alias("n_bytes"),
            F.col("modificationTime").alias("modified_at"),
            F.lit(None).cast("string").alias("digest"),
        )

    def _wanted(self, feed: Dimension | Fact) -> DataFrame:
        catalog = self.catalog() if self.chosen is None else self.chosen
        return filter_by_feed(catalog, feed).select("path", "batch_date")

    def _open(
        self, feed: Dimension | Fact, file_format: str, **options: str
    ) -> DataFrame:
        """Read a feed's selected files by path, without listing the directory tree again."""
        paths = [
            f"{self.location}/{file.path}" for file in self._wanted(feed).collect()
        ]
        return self._read(paths, file_format, **options)

    def _read(self, paths: list[str], file_format: str, **options: str) -> DataFrame:
        patterns = [escape_glob(path) for path in paths]
        return self.spark.read.load(
            patterns, file_format, _FILE_SCHEMAS[file_format], **options
        )

    def _with_batch_date(self, df: DataFrame, feed: Dimension | Fact) -> DataFrame:
        return lookup(df, self._wanted(feed), ["path"], "inner")

    def _relative_path(self) -> Column:
        root = Location(self.spark, self.location).qualified().rstrip("/")
        # The path is a URI, where "+" is literal. Escape it so it isn't decoded as a space.
        path = F.url_decode(
            F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        )
        return F.substr(path, F.lit(len(root) + 2)).alias("path")


def _content_digest() -> Column:
    return F.sha2("content", 256).alias("digest")


def _skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file's first split. Assumes tasks read splits sequentially."""
    prev_path = pa.array([""])
    for batch in filter(len, batches):
        first_split_paths = pc.if_else(batch["in_first_split"], batch["path"], "").cast(
            pa.string()
        )
        path_changed = pc.not_equal(
            first_split_paths, pa.concat_arrays([prev_path, first_split_paths[:-1]])
        )
        is_header = pc.and_(path_changed, batch["in_first_split"])
        yield batch.select(["path", "line"]).filter(pc.invert(is_header))
        prev_path = first_split_paths[-1:]


def open_landing(spark: SparkSession, location: str) -> Landing:
    """Open a `PackedLanding` if the location ends in `.parquet`, or a `FolderLanding` otherwise."""
    landing_cls = (
        PackedLanding if location.rstrip("/").endswith(".parquet") else FolderLanding
    )
    return landing_cls(configure(spark), location)

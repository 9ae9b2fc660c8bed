"""Streaming state backed by Parquet tables.

Source rows can arrive weeks late, so a watermark can't safely evict state. Tables on shared storage
can hold unbounded state, and micro-batches join against them with adaptive query execution, which
splits skewed keys. A state store would pin each key to one task.

Each epoch writes only its own rows. Small files from recent epochs are compacted periodically,
so each row is written at most twice.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fraudloom.operators.joins import lookup, union_by_name
from fraudloom.operators.reach import prefilter_by_keys
from fraudloom.schemas import BOOLEAN, LONG, schema
from fraudloom.storage.scratch import materialize
from fraudloom.storage.table import Change, Table

EPOCHS_PER_COMPACTION = 64


def _is_compaction_due(epoch: int) -> bool:
    return epoch > 0 and epoch % EPOCHS_PER_COMPACTION == 0


class AppendOnlyLog:
    """An append-only state table, sorted within files for lookups on the `time` column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: StructType,
        time: str | None = None,
    ):
        self.time = time
        self.table = Table(spark, path, table_schema, sort_by=time)

    def read(self) -> DataFrame:
        return self.table.read()

    def before(self, epoch: int) -> DataFrame:
        """Read the state as of the start of `epoch`, ignoring writes from its earlier attempts."""
        return self.table.read_without(epoch)

    def add(self, df: DataFrame, epoch: int) -> DataFrame:
        """Append rows and return them read back from storage to avoid recomputation."""
        if _is_compaction_due(epoch):
            self.table.compact_loads(before=epoch)
        self.table.append(df, epoch)
        return self.table.read_load(epoch)

    def add_unseen(self, df: DataFrame, epoch: int) -> None:
        """Deduplicate rows and append those not already written by an earlier epoch."""
        columns = self.table.schema.names
        deduped_df = materialize(df.select(columns).distinct())
        existing_df = prefilter_by_keys(
            self.before(epoch), deduped_df, columns, self.time
        )
        self.add(
            lookup(deduped_df, existing_df, columns, "anti", match_nulls=True), epoch
        )


class KeyedChangelog:
    """A changelog of upserts and deletes by key. Reads resolve each key to its latest change."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: StructType,
        values: StructType,
        time: str | None = None,
    ):
        self.key = key.names
        self.table = Table(
            spark, path, schema(key, values, epoch=LONG, live=BOOLEAN), sort_by=time
        )

    def read(self) -> DataFrame:
        return _drop_tombstones(self._last_changes(self.table.read()))

    def before(
        self, epoch: int, key_filter: Change = lambda changes: changes
    ) -> DataFrame:
        """Read the state as of the start of `epoch`, ignoring writes from its earlier attempts.

        `key_filter` prunes keys before the shuffle that finds the latest change per key.
        """
        return _drop_tombstones(
            self._last_changes(key_filter(self.table.read_without(epoch)))
        )

    def upsert(
        self, df: DataFrame, epoch: int, withdrawn: DataFrame | None = None
    ) -> DataFrame:
        """Delete the keys in `withdrawn`, then upsert `df` and return its rows as stored."""
        if _is_compaction_due(epoch):
            self.table.compact_loads(before=epoch, reduce=self._last_changes)
        changes = df.withColumn("live", F.lit(True))
        if withdrawn is not None:
            changes = union_by_name(
                [changes, withdrawn.select(*self.key, F.lit(False).alias("live"))]
            )
        self.table.append(changes.withColumn("epoch", F.lit(epoch)), epoch)
        return _drop_tombstones(self.table.read_load(epoch))

    def _last_changes(self, changes: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(*self.key).orderBy(
            F.desc("epoch"), F.desc("live")
        )
        ranked_df = changes.withColumn("age", F.row_number().over(window_spec))
        return ranked_df.filter("age = 1").drop("age")


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter("live").drop("epoch", "live")

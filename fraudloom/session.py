"""Spark session configuration and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Timestamps are stored in UTC, and joins rely on adaptive query execution (AQE) to handle skew.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied unless already set on the session.
DEFAULT_SETTINGS = {
    # The rows of a hot key compress very well, so a partition is split at twice the median size.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Streaming state can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Tables are small in local mode, so use smaller partition sizes.
_LOCAL_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # A shuffled hash join avoids sorting transactions when every build-side partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
}

# On a cluster, shuffles start with many partitions and AQE coalesces the small ones.
_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_PARTITIONS_PER_CORE = 16
_MIN_CLUSTER_PARTITIONS = 1000

# Narrow rows take 10-30x their compressed size in a sort or hash table, so Spark's default
# partition sizes would need gigabytes per task. Existing session values override these too.
_NARROW_ROW_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    # These rows are mostly digits, which the default codec compresses poorly.
    "spark.sql.parquet.compression.codec": "zstd",
}
_TABLE_BYTES_PER_PARTITION = 3 << 20

# Applied only to sessions that this library creates.
_STARTUP_SETTINGS = {
    "spark.app.name": "fraudloom",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Unlike Spark's default, this type has min/max statistics that let scans skip old rows.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A run plans many stages, and repeats them for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and default settings to an existing session."""
    defaults = dict(DEFAULT_SETTINGS)
    current_conf = spark.conf.getAll
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        defaults |= _LOCAL_SETTINGS | {_PARTITIONS: str(cores)}
    elif _PARTITIONS not in current_conf:
        num_partitions = max(_PARTITIONS_PER_CORE * cores, _MIN_CLUSTER_PARTITIONS)
        defaults[_INITIAL_PARTITIONS] = str(num_partitions)
    for name, value in (defaults | current_conf | REQUIRED_SETTINGS).items():
        if current_conf.get(name) != value:
            spark.conf.set(name, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(_PARTITIONS))


def tune_partition_sizes(spark: SparkSession, table_bytes: int) -> None:
    """Scale the partition count with the size of a narrow table to keep task sizes bounded.

    AQE coalesces small partitions but splits large ones only in joins, so shuffles must start
    with enough partitions. The partition count is never reduced.
    """
    for name, value in _NARROW_ROW_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if (
        min_partitions := table_bytes // _TABLE_BYTES_PER_PARTITION
    ) > shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS, str(min_partitions))


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session with the required settings and any additional ones."""
    builder = SparkSession.builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    return configure(builder.getOrCreate())


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently so straggler tasks don't leave the cluster idle.

    Returns their results in order. If one fails, the others finish before the error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]

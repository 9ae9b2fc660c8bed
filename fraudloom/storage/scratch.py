"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fraudloom.session import is_local
from fraudloom.storage.files import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fraudloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@cache
def _get_application_scope(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope whose scratch files are deleted on exit.

    Jobs that write to a table use this so that long-running streams don't accumulate scratch data.
    """
    scratch_dir = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _current_scope.set(scratch_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        scratch_dir.discard()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared storage path in the current scope, or else the application scope."""
    scope = _current_scope.get()
    return (
        f"{scope.path}/{prefix}-{uuid4().hex}"
        if scope
        else new_application_scratch_path(spark, prefix)
    )


def new_application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared storage path that is cleaned up on application exit."""
    return f"{_get_application_scope(spark, get_checkpoint_dir(spark)).path}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, so it is computed only once.

    Unlike caching, this truncates lineage, allows column pruning and predicate pushdown for each
    reader, and gives the optimizer accurate size statistics for join planning.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


def only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and then delete its intermediate scratch files.

    The job's first argument must be a SparkSession or a DataFrame. If the job uses no scratch
    space, its result is not materialized.
    """

    @wraps(job)
    def wrapper(spark_or_df: SparkSession | DataFrame, *args, **kwargs) -> DataFrame:
        spark = (
            spark_or_df.sparkSession
            if isinstance(spark_or_df, DataFrame)
            else spark_or_df
        )
        path = new_scratch_path(spark, "result")
        with scratch_scope(spark):
            result = job(spark_or_df, *args, **kwargs)
            return (
                _materialize_to_parquet(result, path)
                if _current_scope.get().children()
                else result
            )

    return wrapper


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its partitioning and sort order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

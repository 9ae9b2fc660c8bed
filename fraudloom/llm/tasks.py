"""Helpers for mapping Python functions over partitions in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark's default limit suits short rows. Text processing uses many times the input size in memory.
_MAX_BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_OUTPUT_BATCH_ROWS = 512

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the bytes per Arrow batch sent to Python, unless the session already sets a limit."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)
    return df


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    return limit_arrow_batch_size(df).mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func`, which consumes and yields tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_rows(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def process_partition(batches: Batches) -> Batches:
        for rows in _batch_rows(func(iter_rows(batches))):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return map_batches(df, process_partition, schema)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, estimated_bytes = [], 0
    for row in rows:
        batch.append(row)
        estimated_bytes += sum(
            len(value) for value in row if isinstance(value, (str, bytes))
        )
        if len(batch) == _OUTPUT_BATCH_ROWS or estimated_bytes >= _MAX_BATCH_BYTES:
            yield batch
            batch, estimated_bytes = [], 0
    if batch:
        yield batch

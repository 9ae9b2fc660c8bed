"""Build small DataFrames and bank datasets from Python rows, and compare results as multisets."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudloom import schemas

START = datetime(2024, 2, 27)
OPEN_END = datetime(2999, 12, 31, 23, 59, 59)

BANK_TABLE_SCHEMAS = {
    "card_transactions": schemas.with_batch_date(schemas.TRANSACTIONS.schema),
    "passport_blacklist": schemas.with_batch_date(schemas.BLACKLIST.schema),
    "terminal_snapshots": schemas.with_batch_date(schemas.TERMINALS.schema),
    "card_snapshots": schemas.with_batch_date(schemas.CARDS.schema),
    "account_snapshots": schemas.with_batch_date(schemas.ACCOUNTS.schema),
    "client_snapshots": schemas.with_batch_date(schemas.CLIENTS.schema),
    "prior_client_history": schemas.CLIENTS.history_schema,
    "landing_files": schemas.PACKED_FILE,
    "fraud_reviews": schemas.REVIEW,
    "office_clients": schemas.OFFICE_RECORD,
}


def day(number: int) -> date:
    return START.date() + timedelta(days=number)


def at(seconds: float = 0, days: int = 0) -> datetime:
    return START + timedelta(days=days, seconds=seconds)


def make_arrow_table(
    rows: Iterable[Sequence | Mapping], schema: StructType
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        r if isinstance(r, Mapping) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema, timestamp_utc=False))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_bank(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write every bank table as Parquet. Tables that aren't provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in BANK_TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each bank table."""
    connection = duckdb.connect()
    for name in BANK_TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison.

    Floats are rounded to ten significant digits because floating-point sums depend on order.
    """
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{v:.10g}" if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_matches_sql(actual_df: DataFrame, sql: str, folder: str) -> None:
    cursor = connect_duckdb(folder).execute(sql)
    assert actual_df.columns == [column[0] for column in cursor.description]
    actual = to_multiset(actual_df)
    expected = to_multiset(cursor.fetchall())
    missing = list(expected - actual)
    extra = list(actual - expected)
    assert not missing and not extra, f"missing {missing[:3]}, extra {extra[:3]}"


@contextmanager
def settings_of(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""Synthetic test data: random text and edge-case rows."""

from collections.abc import Iterable, Sequence
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import to_multiset, make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score size row rank kept digest content doc_key count number position block weight target "
    "host failed n_words node root chunks variant ids part message first _partition _block"
).split()


def generate_text(rng: Random, n_words: int, vocab_size: int = 50_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(n_words))


LONG_TEXT = generate_text(Random(0), 120_000)
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", "a"),
    (4, "one", None),
    (5, "Ünï çödé\N{NO-BREAK SPACE}x 😀 İ ΟΔΟΣ\x00\x1c", "é"),
    (6, LONG_TEXT, "b"),
    (7, "said twice in a repeated row", "b"),
    (7, "said twice in a repeated row", "b"),
    (7, "another text under the same id", "B"),
    (None, "a text without an id", "a"),
    (None, "one more text without an id", None),
    (-8, "said twice in a repeated row", "a"),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text[, source]) rows, with conflicting columns."""
    docs = make_df(
        spark, [(*r, None)[:3] for r in rows], "doc_id long, text string, source string"
    )
    return with_conflicting_columns(docs.repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def query_corpus(corpus_dir: str, query: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "labels", "conversations"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection.execute(query)


def assert_matches_sql(result: DataFrame, query: str, corpus_dir: str) -> None:
    expected = query_corpus(corpus_dir, query)
    assert result.columns == [column[0] for column in expected.description]
    assert to_multiset(result) == to_multiset(expected.fetchall())

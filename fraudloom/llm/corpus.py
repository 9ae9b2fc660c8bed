"""Corpus table access, word splitting and document keys shared by all operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.session import configure

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# ASCII whitespace, matching the separators used by `bytes.split`.
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` under `base_path`."""
    return configure(spark).read.parquet(f"{base_path}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{NON_SPACE}+"), 0)


def document_key() -> Column:
    """Build a key that identifies documents despite null or reused IDs. Duplicate rows share it."""
    return F.concat_ws(":", "doc_id", F.xxhash64(text_or_empty())).alias("doc_key")


def fetch_documents(
    docs: DataFrame, keys_df: DataFrame, order: Sequence[str] = ()
) -> DataFrame:
    """Return one full row of `docs` for each row of `keys_df`, joined on `doc_key`.

    Rows with the same ID and text are deduplicated by keeping the minimum. Text is shuffled once,
    and a second time if `order` lists columns of `keys_df` to sort by.
    """
    deduplicated = (
        docs.select(document_key(), F.struct("*").alias("document"))
        .groupBy("doc_key")
        .agg(F.min("document").alias("document"))
    )
    joined = deduplicated.join(keys_df.select("doc_key", *order), "doc_key")
    return (joined.orderBy(*order, "doc_key") if order else joined).select("document.*")

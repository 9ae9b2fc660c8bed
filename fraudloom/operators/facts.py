"""Deduplicate incoming rows and validate their keys before loading a fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.columns import all_of
from fraudloom.operators.joins import lookup
from fraudloom.operators.reach import prefilter_by_keys
from fraudloom.operators.sieve import with_bloom_filter_flag, bloom_filter_rows
from fraudloom.schemas import Fact
from fraudloom.storage.scratch import materialize

_SENTINEL_BATCH_DATE = "0000-01-01"


def filter_new_rows(
    incoming: DataFrame,
    fact: Fact,
    existing: DataFrame | None = None,
    sieve: bool = True,
) -> DataFrame:
    """Return rows whose key appears neither in `existing` nor in an earlier incoming batch.

    Key comparison is null-safe. Duplicates within a key's first batch are all retained. `sieve`
    enables a Bloom filter that lets most rows skip the join, but scans `incoming` twice and always
    broadcasts a bitmap.
    """
    if existing is not None:
        existing = existing.withColumn(
            "batch_date", F.lit(_SENTINEL_BATCH_DATE).cast("date")
        )
    seen_before = F.col("first_seen") < F.col("batch_date")
    resent_keys = find_resent_keys(incoming, fact, existing)
    candidates = (
        bloom_filter_rows(incoming, resent_keys, fact.key) if sieve else incoming
    )
    first_seen_rows = lookup(
        candidates, resent_keys, fact.key, "anti", where=seen_before, match_nulls=True
    )
    if not sieve:
        return first_seen_rows
    flagged = with_bloom_filter_flag(incoming, resent_keys, fact.key, "_in_doubt")
    return flagged.filter("NOT _in_doubt").drop("_in_doubt").union(first_seen_rows)


def find_resent_keys(
    incoming: DataFrame, fact: Fact, existing: DataFrame | None = None
) -> DataFrame:
    """Return keys that appear in multiple batches, with their `first_seen` and `last_seen` dates.

    Only keys are shuffled, and existing keys are prefiltered to those that could match `incoming`.
    As long as few keys are resent, full rows never need to be shuffled.
    """
    keys = incoming.select(*fact.key, "batch_date")
    if existing is not None:
        keys = keys.union(
            prefilter_by_keys(existing, keys, fact.key, fact.time).select(keys.columns)
        )
    return materialize(
        keys.groupBy(*fact.key)
        .agg(
            F.min("batch_date").alias("first_seen"),
            F.max("batch_date").alias("last_seen"),
        )
        .filter(F.col("first_seen") < F.col("last_seen"))
    )


def split_by_key_completeness(df: DataFrame, fact: Fact) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with no null key columns and those with at least one."""
    has_complete_key = all_of(F.col(name).isNotNull() for name in fact.key)
    return df.filter(has_complete_key), df.filter(~has_complete_key)

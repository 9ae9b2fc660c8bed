"""Exact deduplication with a three-stage salted aggregation, to avoid skew from large groups.

1. Each task combines its own duplicates in a map-side partial aggregation.
2. The partial results are aggregated by digest and salt, spreading a large group over many tasks.
3. The per-salt results are aggregated by digest, with at most one row per salt in each group.

The content is part of the grouping key at every stage, so hash collisions never merge different
texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.llm.corpus import SPACE, document_key, fetch_documents, text_or_empty
from fraudloom.operators.joins import lookup
from fraudloom.storage.scratch import materialize

NUM_SALTS = 64

Transform = Callable[[Column], Column]


def without_spaces(text: Column) -> Column:
    return F.regexp_replace(text, f"{SPACE}+", "")


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def find_duplicate_groups(
    docs: DataFrame,
    *,
    normalize: Transform = without_spaces,
    digest: Transform = sha256,
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and digest for each row of `docs` (doc_id, text).

    Texts are duplicates if they are equal after `normalize`, with null treated as empty. Each group
    keeps the longest text in code points, breaking ties by lowest ID, nulls last. Exactly one row
    per group is marked `kept`, even if entire rows are identical. Texts are compared in full, other
    columns are ignored, and empty input returns no rows.
    """
    hashed_docs = _hash_contents(docs, normalize, digest)
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = materialize(
        _aggregate_with_salt(hashed_docs, salts).select(
            "digest",
            F.when(has_collision, F.col("content")).alias("content"),
            F.col("rank.doc_id").alias("keep_id"),
            F.col("rank.doc_key").alias("keep_key"),
            "group_size",
        )
    )
    # If there are no hash collisions, join on the digest alone to avoid shuffling the text again.
    join_keys = (
        ["digest"]
        if groups.dropna(subset="content").isEmpty()
        else ["digest", "content"]
    )
    row_id = F.monotonically_increasing_id().alias("row")
    rows = materialize(
        hashed_docs.select(row_id, "rank.doc_id", "rank.doc_key", *join_keys)
    )
    key_counts = rows.groupBy("doc_key").agg(
        F.min("row").alias("first"), F.count("*").alias("n")
    )
    rows = lookup(rows, materialize(key_counts.filter("n > 1")), ["doc_key"])
    is_kept = F.expr("doc_key = keep_key AND (first IS NULL OR row = first)").alias(
        "kept"
    )
    return lookup(rows, groups, join_keys).select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, *, normalize: Transform = without_spaces, salts: int = NUM_SALTS
) -> DataFrame:
    """Return the full rows that `find_duplicate_groups` marks as `kept`."""
    keys_to_keep = _aggregate_with_salt(
        _hash_contents(docs, normalize, sha256), salts
    ).select("rank.doc_key")
    return fetch_documents(docs, materialize(keys_to_keep))


def _hash_contents(
    docs: DataFrame, normalize: Transform, digest: Transform
) -> DataFrame:
    """Return each row's normalized `content`, `digest` and `rank`. The lowest rank is kept."""
    rank = F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        document_key(),
    )
    normalized_docs = docs.select(
        normalize(text_or_empty()).alias("content"), rank.alias("rank")
    )
    return normalized_docs.withColumn("digest", digest(F.col("content")))


def _aggregate_with_salt(hashed_docs: DataFrame, salts: int) -> DataFrame:
    # Salt by partition ID so that a task shuffles each distinct text only once.
    return (
        hashed_docs.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min("rank").alias("rank"), F.count("*").alias("group_size"))
        .repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("rank").alias("rank"), F.sum("group_size").alias("group_size"))
    )

"""Predefined jobs. Each takes a SparkSession and a corpus directory, and reads tables in full."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudloom.llm import toxicity
from fraudloom.llm.corpus import read_table, text_or_empty
from fraudloom.llm.exact_dedup import find_duplicate_groups
from fraudloom.llm.mixing import MixPlan, cycling_weights, mix_sources
from fraudloom.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from fraudloom.llm.quality import evaluate_quality_by_host
from fraudloom.llm.sharding import assign_shards
from fraudloom.llm.substring_dedup import remove_repeated_passages
from fraudloom.llm.tokenization import LexiconTokenizer, read_vocabulary
from fraudloom.storage.scratch import materialize, only_result

VOCABULARY_FILE = "word_bpe_49k.json"
SHARDS = 24


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    scored_df = train_toxicity_model(docs, read_table(spark, sf_dir, "labels")).scored(
        docs
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out().alias("held_out"), "score", predicted)


@only_result
def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return build_standard_mix(read_table(spark, sf_dir, "documents")).usage()


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return encode_and_decode(read_table(spark, sf_dir, "documents")).drop("ids")


@only_result
def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    groups = find_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents with at least 80% word-bigram Jaccard similarity."""
    docs = read_table(spark, sf_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=2)).drop(
        "doc_key"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that also occur in an earlier document, and report the removed spans."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents"))


@only_result
def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position in 24 row-balanced shards, its stored size and checksum."""
    text = text_or_empty().cast("binary")
    index_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    # Row numbering scans its input twice, so materialize the index to avoid rereading the text.
    sharded_df = assign_shards(materialize(index_df), SHARDS)
    # Adding a shard reassigns all rows, so `grown_shard` does not apply and is always null.
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals and verdict, using `source` as the host."""
    evaluated_df = evaluate_quality_by_host(
        read_table(spark, sf_dir, "documents"), "source"
    )
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    verdict_cols = ["base_failed", "kept", "host", "host_failure_rate", "host_rejected"]
    return evaluated_df.select("doc_id", *signal_cols, *verdict_cols)


def held_out() -> Column:
    """Return a predicate for the deterministic 25% of ids held out for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.train(docs, labels.filter(~held_out()))


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with the corpus's word count, cycling source weights 1, 2, 3 in name order."""
    return mix_sources(docs, cycling_weights(1, 2, 3), budget=1.0, max_epochs=3)


def encode_and_decode(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Return doc_id, n_tokens, ids_sha256, decoded_sha256 and the packed `ids` for each row.

    Defaults to the vocabulary with end-of-word markers in the TOKENIZER_DIR directory.
    """
    path = (
        vocabulary_path
        or f"file:{Path(os.environ['TOKENIZER_DIR'], VOCABULARY_FILE).resolve()}"
    )
    tokenizer = LexiconTokenizer.compile(docs, read_vocabulary(docs.sparkSession, path))
    return tokenizer.round_trip(docs).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )

"""Preprocess raw documents into token ids: filter toxicity, deduplicate, mix sources and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the directory of corpus tables.
All but the last return only the columns of `documents`. Null text is treated as empty, and an
empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fraudloom.llm import queries
from fraudloom.llm.corpus import DOCUMENT_COLUMNS, fetch_documents, read_table
from fraudloom.llm.exact_dedup import drop_exact_duplicates
from fraudloom.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from fraudloom.session import configure
from fraudloom.storage.scratch import materialize, only_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on `labels`. Without labels, keep all rows.

    Classification depends only on the text, so duplicate rows get the same result.
    """
    docs = _load_documents(spark, docs)
    return queries.train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels")
    ).clean(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return drop_exact_duplicates(_load_documents(spark, docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts that share 80% of their five-word shingles and keep each cluster's lowest id.

    Texts without words never match and are always kept.
    """
    return drop_near_duplicates(
        _load_documents(spark, docs), SimilarityConfig(shingle_words=5, percent=80)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents according to the standard mix, emitting each zero to three times.

    Rows are returned in schedule order, so any long run of rows preserves the source proportions.
    Null is treated as a separate source, and texts without words are excluded.
    """
    docs = _load_documents(spark, docs)
    return fetch_documents(
        docs, queries.build_standard_mix(docs).whole_documents(), order=["slot"]
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed token ids and digests of the ids and decoded text per row, keeping duplicates."""
    return queries.encode_and_decode(_load_documents(spark, docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""

    @only_result
    def run_stages(docs: DataFrame) -> DataFrame:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return run_stages(read_table(spark, sf_dir, "documents"))


def _load_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    configure(spark)
    return docs.select([name for name in DOCUMENT_COLUMNS if name in docs.columns])

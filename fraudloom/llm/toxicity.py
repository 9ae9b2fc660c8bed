"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a weight and a latent vector, and each pair of terms in a text contributes the dot
product of their vectors. This captures interactions: an insult and a mention of a group can be
harmless separately but toxic together.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.corpus import text_or_empty
from fraudloom.llm.factorization import FactorizationMachine, SparseRows, TrainingConfig
from fraudloom.llm.tasks import Batches, limit_arrow_batch_size, map_batches
from fraudloom.llm.terms import hash_terms, vectorize_texts
from fraudloom.storage.scratch import materialize, scratch_scope

THRESHOLD = 0.3

# Pseudo-count used to smooth each term's toxic rate towards the base rate.
_PRIOR_TEXTS = 4


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    machine: FactorizationMachine

    def scored(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each row's text is toxic, without a shuffle.

        Replaces `output_col` if it exists. Null or empty text scores the same as text with no
        known terms. The score depends only on the text, which is never truncated, so duplicate
        rows get the same score. Other columns pass through, and empty input returns no rows.
        """
        return limit_arrow_batch_size(docs).withColumn(output_col, self._score())

    def clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        return limit_arrow_batch_size(docs).filter(self._score() < threshold)

    def _score(self) -> Column:
        @F.arrow_udf("double")
        def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(
                    self.machine.predict(
                        vectorize_texts(_decode_texts(texts), self.vocabulary)
                    )
                )

        return predict_toxicity(text_or_empty().cast("binary"))


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 50_000,
    n_informative_terms: int = 8192,
    n_common_terms: int = 256,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on `docs` (doc_id, text) and `labels` (doc_id, toxic as 0 or 1).

    Samples up to `max_rows` labelled documents by id hash and counts their terms on the executors.
    The vocabulary combines the top `n_informative_terms` by information gain with the top
    `n_common_terms` by document frequency, which may be predictive only in pairs. Sampled
    documents are collected to the driver for fitting as vocabulary indices, without their text.

    Rows with a null id or label are ignored. Duplicate ids are deduplicated by taking the maximum
    label and text. If there are no labels, the model scores every text as 0.
    """
    with scratch_scope(docs.sparkSession):
        sampled_labels = materialize(_sample_labels(labels, max_rows))
        examples = materialize(
            docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
        )
        n_texts, n_toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
        if not n_texts:
            zero_model = FactorizationMachine(
                np.array([-np.inf]), np.zeros(0), np.zeros((0, 1))
            )
            return ToxicityModel(np.zeros(0, np.int64), zero_model)
        terms = _select_terms(
            examples, n_texts, n_toxic, n_informative_terms, n_common_terms
        )
        vocabulary = terms["term"].to_numpy()
        features, targets = _collect_examples(examples, vocabulary)

    # Lower the learning rate for terms that are nearly as common in clean texts. Otherwise hundreds
    # of them would absorb weight from the insults and outweigh a single insult in a long text.
    base_rate = n_toxic / n_texts
    toxic_freq = terms["toxic"].to_numpy()
    doc_freq = terms["texts"].to_numpy()
    lr_scale = np.square(
        (toxic_freq + _PRIOR_TEXTS * base_rate) / (doc_freq + _PRIOR_TEXTS) - base_rate
    )
    lr_scale /= max(base_rate, 1 - base_rate) ** 2
    return ToxicityModel(
        vocabulary, FactorizationMachine.fit(features, targets, lr_scale, config)
    )


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample labels by lowest id hash, prefiltering to about `2 * max_rows` before sorting."""
    labels = labels.select("doc_id", "toxic").dropna()
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        labels.filter(sample_key * labels.count() <= 2 * max_rows)
        .groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).cast("long").alias("toxic"))
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )


def _select_terms(
    examples: DataFrame, n_texts: int, n_toxic: int, n_informative: int, n_common: int
) -> pa.Table:
    """Select vocabulary terms, with their total (`texts`) and `toxic` document frequencies."""

    def count_terms(batches: Batches) -> Batches:
        for batch in batches:
            text_indices, hashes = hash_terms(_decode_texts(batch["text"]))
            postings = pa.table({"term": hashes, "text": text_indices})
            postings = postings.group_by(["term", "text"], use_threads=False).aggregate(
                []
            )
            postings = postings.append_column(
                "toxic", batch["toxic"].take(postings["text"])
            )
            counts = postings.group_by("term", use_threads=False)
            counts = counts.aggregate([("toxic", "count"), ("toxic", "sum")])
            yield from counts.rename_columns(["term", "texts", "toxic"]).to_batches()

    counts = materialize(
        map_batches(examples, count_terms, "term long, texts long, toxic long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter("texts > 1")
    )
    doc_freq = F.col("texts")
    toxic_freq = F.col("toxic")
    gain = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        n_toxic - toxic_freq, n_texts - doc_freq
    )
    selected_terms = counts.orderBy(gain.desc(), "term").limit(n_informative)
    selected_terms = selected_terms.union(
        counts.orderBy(doc_freq.desc(), "term").limit(n_common)
    )
    return selected_terms.distinct().toArrow().sort_by("term")


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood at the maximum-likelihood success rate."""
    terms = [
        n * F.log(F.greatest(n, F.lit(1)))
        for n in (successes, trials - successes, trials)
    ]
    return terms[0] + terms[1] - terms[2]


def _collect_examples(
    examples: DataFrame, vocabulary: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    def vectorize(batches: Batches) -> Batches:
        for batch in batches:
            rows = vectorize_texts(_decode_texts(batch["text"]), vocabulary)
            terms = pa.ListArray.from_arrays(
                rows.offsets, rows.features.astype(np.int32)
            )
            yield batch.select(["doc_id", "toxic"]).append_column("terms", terms)

    examples = examples.withColumn("doc_id", F.col("doc_id").cast("string"))
    vectors = map_batches(
        examples, vectorize, "doc_id string, toxic long, terms array<int>"
    )
    vectors = vectors.toArrow().sort_by("doc_id")
    terms = vectors["terms"].combine_chunks()
    return (
        SparseRows(terms.offsets.to_numpy(), terms.values.to_numpy()),
        vectors["toxic"].to_numpy(),
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]

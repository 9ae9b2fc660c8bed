"""Toxicity model accuracy on held-out data. Insults and groups in generated rows are fictional."""

from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudloom.llm import queries, toxicity
from fraudloom.llm.corpus import read_table
from fraudloom.llm.factorization import FactorizationMachine, SparseRows
from fraudloom.llm.terms import hash_terms
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    query_corpus,
)
from tests.support.rows import to_multiset, make_df

LABEL_SCHEMA = "doc_id long, toxic int"


def test_classifies_held_out_documents_accurately(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    labels = dict(query_corpus(folder, "SELECT doc_id, toxic FROM labels").fetchall())
    rows = queries.toxicity_scores(spark, folder).collect()
    assert (
        len(rows)
        == query_corpus(folder, "SELECT count(*) FROM documents").fetchone()[0]
    )
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    clean_scores, toxic_scores = (
        np.array(
            [r.score for r in rows if r.held_out and labels.get(r.doc_id) == label]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.95
    assert (toxic_scores >= 0.3).mean() >= 0.8 and (clean_scores >= 0.3).mean() <= 0.02


def test_held_out_labels_do_not_affect_scores(spark, small_corpus):
    docs, labels = (
        read_table(spark, small_corpus, name) for name in ("documents", "labels")
    )
    flipped = F.when(queries.held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    scores = [
        to_multiset(
            queries.train_toxicity_model(docs, labels_df)
            .scored(docs)
            .select("doc_id", "score")
        )
        for labels_df in (labels, labels.withColumn("toxic", flipped).repartition(5))
    ]
    assert scores[0] == scores[1]


def test_learns_pairwise_feature_interactions(spark):
    # Each insult is toxic for only one group, so every word on its own is toxic half of the time
    # and a linear model cannot fit the labels.
    rng = Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1200)]
    texts = [
        f"{generate_text(rng, 8, 40)} {('grub', 'snark')[insult]} {('blorps', 'zinders')[group]}"
        for insult, group in pairs
    ]
    docs = documents(spark, enumerate(texts))
    labels = make_df(
        spark, [(n, int(a == b)) for n, (a, b) in enumerate(pairs[:900])], LABEL_SCHEMA
    )
    scored = toxicity.train(docs, labels).scored(docs).filter("doc_id >= 900").collect()
    is_correct = [
        (r.score >= 0.5) == (pairs[r.doc_id][0] == pairs[r.doc_id][1]) for r in scored
    ]
    assert np.mean(is_correct) >= 0.97


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark):
    rng = Random(0)
    examples = [
        (100 + n, generate_text(rng, 30, 200) + " grubworm" * (n % 4 == 0))
        for n in range(400)
    ]
    labels = [(n, int("grub" in text)) for n, text in examples]
    labels += [(1, 0), (2, None), (None, 1), (7, 0), (7, 0), (99, 1)]
    model = toxicity.train(
        documents(spark, examples + EDGE_CASE_ROWS),
        make_df(spark, labels, LABEL_SCHEMA),
    )
    docs = documents(spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} “GRUBWORM”!")])
    assert all(0 <= row.score <= 1 for row in model.scored(docs).collect())
    clean_df = model.clean(docs)
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text", "source")) == to_multiset(
        EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_scores_are_zero_without_labels(spark, rows):
    docs = documents(spark, rows)
    model = toxicity.train(docs, make_df(spark, [], LABEL_SCHEMA))
    assert [row.score for row in model.scored(docs).collect()] == [0.0] * len(rows)


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=6)
    factors = rng.normal(size=(6, 3))
    rows = SparseRows(np.array([0, 0, 3, 4, 4]), np.array([0, 2, 5, 1]))
    interactions = (
        factors[0] @ factors[2] + factors[0] @ factors[5] + factors[2] @ factors[5]
    )
    logits = 0.5 + np.array(
        [0, weights[[0, 2, 5]].sum() + interactions / 3, weights[1], 0]
    )
    predicted = FactorizationMachine(np.array([0.5]), weights, factors).predict(rows)
    assert predicted == pytest.approx(1 / (1 + np.exp(-logits)))


def test_term_hash_is_independent_of_position():
    doc_indices, hashes = hash_terms(["Straße, ab", "", "ab «STRASSE»", "ba"])
    terms = [set(hashes[doc_indices == doc_index]) for doc_index in range(4)]
    assert terms[0] == terms[2] and len(terms[0]) == 6
    assert not terms[1] and not terms[3] & terms[0]

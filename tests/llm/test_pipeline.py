"""Pipeline tests on a synthetic corpus with injected duplicates and a synthetic toxic term."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from fraudloom.llm.corpus import DOCUMENT_COLUMNS
from fraudloom.storage.scratch import materialize
from tests.llm.made_up import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from tests.support.rows import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(rows: list[tuple], labels: list[tuple]) -> str:
        docs = make_df(
            spark,
            [(n, text, None, source, None) for n, text, source in rows],
            DOCUMENT_SCHEMA,
        )
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        make_df(spark, labels, "doc_id long, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write


def test_each_stage_processes_previous_stage_output(spark, write_corpus):
    rng = Random(1)
    clean = {n: generate_text(rng, 80, 3000) for n in range(100, 300)}
    toxic = {n: generate_text(rng, 80, 3000) + " grubworm" for n in range(300, 360)}
    duplicates = {
        400: clean[100],
        401: clean[101].replace(" ", "", 1),
        402: clean[102] + " more",
    }
    rows = [(n, text, "ab"[n % 2]) for n, text in (clean | toxic | duplicates).items()]
    labels = [(n, int(n in toxic)) for n in range(100, 350)]
    corpus_dir = write_corpus([*rows, *EDGE_CASE_ROWS], labels)

    docs, ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        docs = materialize(stage(spark, with_conflicting_columns(docs), corpus_dir))
        ids[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())
    assert ids["toxicity"] == Counter(
        [*clean, *duplicates, *(row[0] for row in EDGE_CASE_ROWS)]
    )
    assert ids["toxicity"] - ids["exact_dedup"] == Counter([400, 401, 1, 2, 7, 7])
    assert ids["exact_dedup"] - ids["near_dedup"] == Counter([402])
    assert set(ids["mixing"]) < set(ids["near_dedup"]) and ids["mixing"][5] == 3
    assert ids["bpe"] == ids["mixing"]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("toxicity", [row[0] for row in EDGE_CASE_ROWS]),
        ("exact_dedup", [3, 4, 5, 6, 7, None, None, -8]),
        ("near_dedup", [1, 2, 3, 4, 5, 6, 7, None, None, -8]),
        ("mixing", {4: 3, 5: 3, 6: 1, 7: 5, None: 6, -8: 3}),
        ("bpe", [row[0] for row in EDGE_CASE_ROWS]),
    ],
)
def test_stage_handles_edge_case_rows_in_isolation(spark, write_corpus, name, expected):
    corpus_dir = write_corpus(
        EDGE_CASE_ROWS, [(4, 0), (7, 0), (7, 0), (2, None), (None, 1)]
    )
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert Counter(row.doc_id for row in result.collect()) == Counter(expected)


def test_mixed_output_follows_schedule_order(spark, write_corpus):
    # Each document fills one slot. The source weights are 1, 2 and 3.
    rows = [(n, f"w{n} " * 2048, "abc"[n % 3]) for n in range(600)]
    corpus_dir = write_corpus(rows, [])
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    mixed = corpus_pipeline.mix_sources(spark, docs, corpus_dir)
    sources = [row.source for row in mixed.select("source").collect()]
    assert Counter(sources) == {"a": 100, "b": 200, "c": 300}
    for start in range(len(sources) - 60):
        window_counts = Counter(sources[start : start + 60])
        assert all(
            abs(window_counts[source] - expected) <= 3
            for source, expected in zip("abc", (10, 20, 30))
        )


def test_pipeline_handles_empty_corpus(spark, write_corpus):
    tokens = corpus_pipeline.run(spark, write_corpus([], []))
    assert tokens.isEmpty() and {"doc_id", "n_tokens", "ids"} <= set(tokens.columns)

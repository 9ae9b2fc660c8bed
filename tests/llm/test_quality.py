from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudloom.llm import queries, queries_sql
from fraudloom.llm.quality import fit_beta_prior, extract_host, evaluate_quality_by_host
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    generate_text,
)
from tests.support.rows import to_multiset, make_df

SIGNAL_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
HOST_STATS_SCHEMA = "host_documents long, host_failures long"


def compute_expected_signals(text: str) -> tuple:
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    ngrams = list(zip(*(words[n:] for n in range(8))))
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_sample_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.host_quality(spark, corpus), queries_sql.HOST_QUALITY, corpus
    )


def test_computes_signals_for_edge_case_and_repetitive_texts(spark):
    rng = Random(0)
    texts = [
        "".join(rng.choices(["a ", "#\n", "a \r\n"], k=length)) for length in range(90)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, "x " * 100_000, f"{LONG_TEXT}\n{LONG_TEXT[:9000]}"], 10),
    ]
    result = evaluate_quality_by_host(documents(spark, rows)).select(
        "doc_id", *SIGNAL_COLUMNS
    )
    assert to_multiset(result) == to_multiset(
        (row[0], *compute_expected_signals(row[1] or "")) for row in rows
    )
    assert evaluate_quality_by_host(documents(spark, [])).isEmpty()


def test_rejects_host_only_with_sufficient_evidence(spark):
    rng = Random(0)
    counts_by_host = {f"host {n}": (40 - n % 7, n % 7) for n in range(30)}
    counts_by_host |= {"farm": (100, 500), "unlucky": (1, 2), None: (5, 95)}
    rows = [
        (generate_text(rng, length), host)
        for host, (n_passed, n_failed) in counts_by_host.items()
        for length in [30] * n_passed + [3] * n_failed
    ]
    result = evaluate_quality_by_host(
        documents(spark, [(n, *row) for n, row in enumerate(rows)])
    )
    kept_counts = dict(result.groupBy("host").agg(F.count_if("kept")).collect())
    assert kept_counts == {
        host: n_passed for host, (n_passed, _) in counts_by_host.items()
    } | {"farm": 0}


def test_beta_prior_recovers_true_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 20_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts = make_df(spark, zip(sizes.tolist(), failures.tolist()), HOST_STATS_SCHEMA)
    assert fit_beta_prior(hosts) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize("hosts", [[], [(5, 1)], [(3, 0), (4, 0)], [(1, 0), (1, 1)]])
def test_beta_prior_is_defined_without_measurable_variance(spark, hosts):
    mean, strength = fit_beta_prior(make_df(spark, hosts, HOST_STATS_SCHEMA))
    assert 0 <= mean <= 0.5 and strength == 10_000


def test_extracts_host_from_url(spark):
    urls = make_df(
        spark, zip(["https://WWW.Example.org:80/a", "not a url", None]), "url string"
    )
    assert to_multiset(urls.select(extract_host(urls.url))) == to_multiset(
        zip(["example.org", None, None])
    )

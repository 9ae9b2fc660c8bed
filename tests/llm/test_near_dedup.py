from itertools import combinations
from random import Random

import numpy as np
import pytest

from fraudloom.llm import near_dedup, queries, queries_sql
from fraudloom.llm.minhash import CirculantMinHash, hash_items
from fraudloom.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_sql,
    documents,
    generate_text,
)
from tests.support.rows import to_multiset


def apply_random_edits(
    rng: Random, text: str, n_edits: int, vocab_size: int = 50_000
) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, vocab_size)
    return " ".join(words)


def compute_brute_force_groups(texts: list[str], width: int) -> list[tuple]:
    shingles = [set(zip(*(text.split()[n:] for n in range(width)))) for text in texts]
    groups = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if groups[a] != groups[b] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            min_group, max_group = sorted((groups[a], groups[b]))
            groups = [min_group if group == max_group else group for group in groups]
    return [(n, len(shingles[n]), group, n == group) for n, group in enumerate(groups)]


def test_sample_matches_reference_sql(spark, small_corpus):
    result = queries.near_duplicates(spark, small_corpus)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATES, small_corpus)


@pytest.mark.parametrize("with_leaders", [True, False])
def test_groups_near_similarity_threshold_match_brute_force(
    spark, monkeypatch, with_leaders
):
    if not with_leaders:
        # Force all pairs in buckets with more than two members to come from prefix filtering.
        original_pairs = near_dedup._pairs_with_leaders
        monkeypatch.setattr(
            near_dedup,
            "_pairs_with_leaders",
            lambda df: original_pairs(df.filter("count = 2")),
        )
    rng = Random(0)
    texts = [generate_text(rng, length, 30) for length in (12, 40, 90)]
    for _ in range(500):
        words = apply_random_edits(rng, rng.choice(texts), rng.randrange(5), 30).split()
        texts.append(" ".join(words[: max(5, len(words) - rng.randrange(4))]))
    rng.shuffle(texts)
    result = near_duplicate_groups(
        documents(spark, enumerate(texts)), SimilarityConfig(shingle_words=2)
    )
    assert to_multiset(result.drop("doc_key")) == to_multiset(
        compute_brute_force_groups(texts, 2)
    )


def test_large_group_needs_few_comparisons_per_document(spark, monkeypatch):
    original_confirm = near_dedup._confirm
    pair_counts = []

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    rng = Random(0)
    base_text = generate_text(rng, 200)
    texts = [base_text] * 500 + [
        apply_random_edits(rng, base_text, 2) for _ in range(3000)
    ]
    texts += [f"{base_text} {generate_text(rng, 70)}" for _ in range(500)]
    result = near_duplicate_groups(documents(spark, enumerate(texts))).filter("kept")
    assert sorted(row.doc_id for row in result.collect()) == [0, *range(3500, 4000)]
    assert sum(pair_counts) < 5 * len(texts)


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "ONE\n"),
        (21, LONG_TEXT.upper() + " and more"),
        (22, "ÜNÏ"),
        (23, "ünï"),
        (24, "a b c d e f g h"),
        (25, "a b c d e f g h i"),
        *[(26, "repeated winner")] * 2,
        (None, "repeated  winner"),
    ]
    assert to_multiset(
        near_duplicate_groups(documents(spark, rows)).drop("doc_key")
    ) == to_multiset(
        [
            *[(n, 0, n, True) for n in (1, 2, 3)],
            *[(n, 1, n, True) for n in (4, 5, None, 22, 23, 26)],
            *[(n, 2, n, True) for n in (7, None, -8)],
            *[(20, 1, 4, False), (26, 1, 26, False), (None, 1, 26, False)],
            *[(7, 2, -8, False)] * 2,
            *[(6, 119_996, 6, True), (21, 119_998, 6, False)],
            *[(24, 4, 24, True), (25, 5, 24, False)],
        ]
    )


def test_empty_input_returns_empty_output(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(100, seed=1, universe_bits=8)
    shingles = [bytes([n]) for n in range(5)]
    indices = minhash.scatter[hash_items(shingles) % 256]
    expected = [np.roll(minhash.order, -shift)[indices].min() for shift in range(100)]
    assert minhash.signature(shingles).tolist() == expected


def test_signature_match_rate_approximates_jaccard_similarity():
    minhash = CirculantMinHash(2000, seed=1)
    shingles = [b"%d" % n for n in range(3000)]
    matches = minhash.signature(shingles[:2400]) == minhash.signature(shingles[600:])
    assert matches.mean() == pytest.approx(0.6, abs=0.04)

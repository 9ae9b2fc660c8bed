from collections import defaultdict
from random import Random

import numpy as np

from fraudloom.llm import queries
from fraudloom.llm.chunking import GEAR_TABLE, Chunker, compute_gear_hashes
from fraudloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    query_corpus,
)
from tests.support.rows import to_multiset


def get_word_ngrams(text: str, ngram_size: int) -> list[tuple]:
    words = text.encode().split()
    return list(zip(*(words[n:] for n in range(ngram_size))))


def find_duplicate_word_positions(
    texts: dict[int, str], ngram_size: int
) -> dict[int, set[int]]:
    """Map each document ID to the word positions covered by n-grams also found under a lower ID."""
    first_doc_ids = {}
    duplicate_positions = defaultdict(set)
    for doc_id in sorted(texts):
        for start, ngram in enumerate(get_word_ngrams(texts[doc_id], ngram_size)):
            if first_doc_ids.setdefault(ngram, doc_id) < doc_id:
                duplicate_positions[doc_id].update(range(start, start + ngram_size))
    return duplicate_positions


def test_removes_only_long_duplicate_passages_from_sample(spark, corpus):
    texts = dict(query_corpus(corpus, "SELECT doc_id, text FROM documents").fetchall())
    removable = find_duplicate_word_positions(texts, 20)
    long_duplicates = find_duplicate_word_positions(texts, 50)
    rows = queries.repeated_passages(spark, corpus).collect()
    assert long_duplicates and sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        original = texts[row.doc_id].encode()
        removed = {
            position
            for start, end in row.removed_spans
            for position in range(
                len(original[:start].split()), len(original[:end].split())
            )
        }
        assert removed <= removable[row.doc_id] and len(removed) == row.n_removed_words
        remaining_words = [
            word for n, word in enumerate(original.split()) if n not in removed
        ]
        assert row.text.encode().split() == remaining_words
        assert removed or row.doc_id not in long_duplicates
    assert sum(r.n_removed_words for r in rows) >= 0.9 * sum(
        map(len, long_duplicates.values())
    )


def test_detects_fifty_word_passage_regardless_of_offset_and_whitespace():
    rng, chunker = Random(0), Chunker()
    assert chunker.sure_words == 50
    for _ in range(2000):
        passage = rng.choices("abcdefghij", k=50)
        texts = [
            separator.join(
                [generate_text(rng, rng.randrange(30)), *passage, generate_text(rng, 9)]
            )
            for separator in (" ", "\r\n")
        ]
        chunks_a, chunks_b = (
            {*map(tuple, chunker.chunks(text.encode())[2])} for text in texts
        )
        assert chunks_a & chunks_b


def test_gear_hash_matches_recurrence():
    data = Random(0).randbytes(300)
    expected = []
    state = 0
    for byte in data:
        state = ((state << 1) + int(GEAR_TABLE[byte])) & 0xFFFF
        expected.append(state)
    assert compute_gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_frequent_passage_is_kept_only_at_first_occurrence(spark):
    rng = Random(0)
    passages = ["", generate_text(rng, 80), ""] * 300
    texts = [
        f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
        for passage in passages
    ]
    for row in remove_repeated_passages(documents(spark, enumerate(texts))).collect():
        assert row.has_repeats == (row.doc_id % 3 == 1)
        assert (row.text == texts[row.doc_id]) == (
            row.doc_id == 1 or not row.has_repeats
        )


def test_handles_edge_case_rows(spark):
    text = generate_text(Random(1), 60)
    rows = [*EDGE_CASE_ROWS, (9, LONG_TEXT), (10, text), (10, text), (None, text)]
    result = remove_repeated_passages(documents(spark, rows))
    unchanged = [(*row[:2], 0) for row in [*EDGE_CASE_ROWS, (10, text), (10, text)]]
    assert to_multiset(
        result.select("doc_id", "text", "n_removed_words")
    ) == to_multiset([*unchanged, (9, "", 120_000), (None, "", 60)])
    assert remove_repeated_passages(documents(spark, [])).isEmpty()

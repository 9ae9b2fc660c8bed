from collections import Counter, defaultdict
from random import Random

import pytest

from fraudloom.llm import queries
from fraudloom.llm.corpus import fetch_documents
from fraudloom.llm.mixing import fixed_weights, golden_stride, mix_sources
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text, query_corpus
from tests.support.rows import to_multiset


def compute_expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= newly_capped


def assert_meets_targets(usage: list, rows: list) -> None:
    word_counts = [
        (n, len((text or "").encode().split()), source) for n, text, source in rows
    ]
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in usage
    ) == to_multiset(word_counts)
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size


def test_sample_meets_target_word_counts(spark, corpus):
    rows = query_corpus(corpus, "SELECT doc_id, text, source FROM documents").fetchall()
    assert_meets_targets(queries.source_mix(spark, corpus).collect(), rows)


def test_edge_case_capping_and_redistribution_are_independent_of_partitioning(
    spark, capsys
):
    rows = [*EDGE_CASE_ROWS, (9, "", "wordless")]
    docs = documents(spark, rows)
    mix = queries.build_standard_mix(docs)
    usage = mix.usage().collect()
    assert_meets_targets(usage, rows)
    assert to_multiset(usage) == to_multiset(
        queries.build_standard_mix(docs.repartition(7)).usage()
    )
    copy_counts = Counter(
        row.doc_id for row in fetch_documents(docs, mix.whole_documents()).collect()
    )
    # Source b is large enough to need only one epoch. It contains two of the three rows with ID 7.
    assert copy_counts == {4: 3, 5: 3, 6: 1, 7: 5, None: 6, -8: 3}
    mix.usage().explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan


def test_slots_are_full_and_sources_are_interleaved_by_weight(spark):
    rng = Random(0)
    rows = [
        (n, generate_text(rng, rng.randint(1, 90)), "abcx"[n % 4]) for n in range(800)
    ]
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    mix = mix_sources(documents(spark, rows), fixed_weights(weights), block_words=16)
    slots, word_offsets = defaultdict(list), Counter()
    for piece in mix.pieces.orderBy("slot", "offset").collect():
        assert piece.offset == sum(previous.n_words for previous in slots[piece.slot])
        assert piece.first_word == word_offsets[piece.doc_id, piece.epoch]
        word_offsets[piece.doc_id, piece.epoch] += piece.n_words
        slots[piece.slot].append(piece)
    assert list(slots) == list(range(len(slots)))
    assert sum(
        sum(p.n_words for p in pieces) != 16 for pieces in slots.values()
    ) <= len(weights)
    slot_counts = Counter()
    for slot, pieces in slots.items():
        (source,) = {piece.source for piece in pieces}
        slot_counts[source] += 1
        assert all(
            abs(slot_counts[name] - weight * (slot + 1)) < 5
            for name, weight in weights.items()
        )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["empty", "wordless"])
def test_corpus_without_words_has_zero_usage(spark, rows):
    usage = queries.build_standard_mix(documents(spark, rows)).usage()
    assert usage.collect() == [(1, 0, 0, 0.0, 0, None)] * len(rows)


@pytest.mark.parametrize("points", [1, 2, 6, 210, 1024, 30_030])
def test_golden_stride_visits_every_point(points):
    stride = golden_stride(points)
    assert len({step * stride % points for step in range(points)}) == points

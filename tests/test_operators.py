"""Tests for the generic operators against brute-force Python reference implementations."""

from decimal import Decimal
from itertools import accumulate
from random import Random
from statistics import median_low

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fraudloom.operators.graph import connected_components, find_nearest_sources
from fraudloom.operators.joins import lookup
from fraudloom.operators.medians import compute_lower_medians
from fraudloom.operators.sequences import (
    with_global_row_number,
    replicate_rows,
    with_offset_rows,
    with_running_aggregate,
)
from fraudloom.operators.spans import merge_spans
from tests.support.rows import at, to_multiset, make_df, settings_of

KEYS = ["a", "b", None]
POINTS = st.sets(
    st.tuples(st.sampled_from(KEYS), st.integers(-40, 40)), min_size=30, max_size=90
)
SEQUENCE_KWARGS = {"keys": ["key"], "order": ["n"]}


def group_sorted_by_key(points: set) -> dict:
    return {key: sorted(n for k, n in points if k == key) for key in KEYS}


@given(points=POINTS, width=st.sampled_from([1, 4, 15, 100]))
def test_offset_rows_are_independent_of_block_width(spark, points, width):
    offsets = {"two_back": -2, "back": -1, "ahead": 2}
    df = make_df(spark, points, "key string, n int")
    result_df = with_offset_rows(
        df,
        block=F.floor(df.n / width),
        values=["n"],
        offsets=offsets,
        **SEQUENCE_KWARGS,
    )
    assert to_multiset(
        result_df.select("key", "n", *[f"{name}.n" for name in offsets])
    ) == to_multiset(
        (
            key,
            n,
            *[
                dict(enumerate(values)).get(index + offset)
                for offset in offsets.values()
            ],
        )
        for key, values in group_sorted_by_key(points).items()
        for index, n in enumerate(values)
    )


@given(points=POINTS, width=st.sampled_from([None, 1, 4, 15]), inclusive=st.booleans())
def test_running_sums_are_independent_of_block_width(spark, points, width, inclusive):
    df = make_df(spark, points, "key string, n int")
    block = width and F.floor(df.n / width)
    result_df = with_running_aggregate(
        df, "sum", F.sum, df.n, block=block, inclusive=inclusive, **SEQUENCE_KWARGS
    )
    assert to_multiset(result_df) == to_multiset(
        (key, n, [None, *accumulate(values)][index + inclusive])
        for key, values in group_sorted_by_key(points).items()
        for index, n in enumerate(values)
    )


@given(
    spans=st.lists(st.tuples(st.integers(0, 300), st.integers(0, 20)), min_size=12),
    gap=st.integers(1, 9),
)
def test_merges_spans_within_gap(spark, spans, gap):
    expected = []
    for start, length in sorted(spans):
        if not expected or start > expected[-1][1] + gap:
            expected.append([start, start, 0])
        expected[-1][1:] = max(expected[-1][1], start + length), expected[-1][2] + 1
    rows = [(None, at(start), at(start + length), 1) for start, length in spans]
    rows = make_df(spark, rows, "key string, start timestamp, end timestamp, n int")
    result_df = merge_spans(rows, ["key"], "start", "end", gap, {"n": F.sum})
    assert to_multiset(result_df) == to_multiset(
        (None, at(start), at(end), n) for start, end, n in expected
    )


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    unsorted_df = spark.range(1000).select((F.col("id") * 37 % 1000).alias("n"))
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(unsorted_df, ["n"], "number")
        assert numbered_df.rdd.getNumPartitions() > 1
        assert numbered_df.collect() == [(n + 1, n) for n in range(1000)]


def test_replicate_rows_produces_exact_counts(spark):
    df = make_df(spark, [(-1,), (0,), (1,), (100_000,), (250_001,)], "n long")
    assert to_multiset(replicate_rows(df, df.n).groupBy("n").count()) == to_multiset(
        (n, n) for n in (1, 100_000, 250_001)
    )


def test_medians_are_exact_for_groups_larger_than_quantile_sketch(spark):
    rng = Random(0)
    groups = {
        size: [Decimal(rng.randrange(10**15)) / 100 for _ in range(size)]
        for size in (1, 2, 3, 4, 99, 60_000)
    }
    groups[0] = [Decimal(1)] * 500 + [Decimal(2)] * 500
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = compute_lower_medians(
        make_df(spark, rows, "key int, value decimal(15,2)"), "key", "value"
    )
    assert to_multiset(result_df) == to_multiset(
        (key, len(values), median_low(values)) for key, values in groups.items()
    )


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, [("",), (None,)], "key string")
    lookup_df = make_df(spark, [(None, 1)], "key string, n int")
    assert to_multiset(lookup(df, lookup_df, ["key"])) == to_multiset(
        [("", None), (None, None)]
    )
    assert to_multiset(lookup(df, lookup_df, ["key"], match_nulls=True)) == to_multiset(
        [("", None), (None, 1)]
    )


def make_chain_edges(nodes: list[int]) -> list[tuple]:
    """Build (node, token) edges in which only consecutive nodes share a token."""
    return [(node, f"{a}-{b}") for a, b in zip(nodes, nodes[1:]) for node in (a, b)]


def test_connected_components_handles_long_chain_and_high_degree_token(spark):
    chain_nodes = Random(0).sample(range(200), 200)
    hub_edges = [(node, "crowd") for node in range(1000, 6000)]
    edges_df = make_df(
        spark,
        make_chain_edges(chain_nodes) + hub_edges + [(9999, "alone")],
        "node int, token string",
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in range(1001, 6000)
    ]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected)


def test_finds_nearest_source_and_breaks_ties_by_lowest_id(spark):
    edges = (
        make_chain_edges([9, 1, 2, 3, 7, 4])
        + make_chain_edges([20, 21])
        + [(node, "crowd") for node in (4, 5, 6)]
    )
    sources_df = make_df(spark, [(9,), (7,), (30,)], "node int")
    result_df = find_nearest_sources(
        make_df(spark, [*edges, (30, "alone")], "node int, token string"), sources_df
    )
    assert to_multiset(result_df.select("node", "distance", "source")) == to_multiset(
        [
            (9, 0, 9),
            (7, 0, 7),
            (30, 0, 30),
            (1, 1, 9),
            (3, 1, 7),
            (4, 1, 7),
            (2, 2, 7),
            (5, 2, 7),
            (6, 2, 7),
        ]
    )

import pytest
from pyspark.sql import functions as F

from fraudloom.llm import queries, queries_sql
from fraudloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    sha256,
)
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, assert_matches_sql, documents
from tests.support.rows import to_multiset

ROWS = [
    *EDGE_CASE_ROWS,
    (20, "o ne"),
    (21, "on e"),
    (None, "one "),
    (22, "One"),
    (23, LONG_TEXT + "!"),
    *[(24, "repeated winner")] * 3,
]
EXPECTED = [
    *[(n, 3, 3, n == 3) for n in (1, 2, 3)],
    *[(n, 20, 4, n == 20) for n in (4, 20, 21, None)],
    *[(n, -8, 3, n == -8) for n in (7, 7, -8)],
    *[(n, n, 1, True) for n in (5, 6, 7, None, None, 22, 23)],
    *[(24, 24, 3, kept) for kept in (True, False, False)],
]


def test_sample_matches_reference_sql(spark, corpus):
    result = queries.exact_duplicates(spark, corpus)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATES, corpus)


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda content: F.length(content) % 2],
    ids=["strong", "colliding"],
)
def test_groups_edge_case_rows_by_content_despite_hash_collisions(spark, digest):
    groups = find_duplicate_groups(documents(spark, ROWS), digest=digest, salts=3)
    assert to_multiset(groups.drop("digest")) == to_multiset(EXPECTED)


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        row[:1] for row in EXPECTED if row[-1]
    )


def test_skewed_group_is_counted_across_salts(spark):
    docs = spark.range(90_000, numPartitions=12).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    skewed_group = (
        find_duplicate_groups(docs)
        .filter("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
    )
    assert to_multiset(skewed_group.count()) == to_multiset(
        [(1, 30_000, True, 1), (1, 30_000, False, 29_999)]
    )


def test_empty_input_returns_empty_output(spark):
    assert find_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()

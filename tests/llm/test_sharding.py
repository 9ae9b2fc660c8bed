from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fraudloom.llm import queries
from fraudloom.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.made_up import EDGE_CASE_ROWS, documents, query_corpus
from tests.support.rows import to_multiset


@pytest.mark.parametrize("size", [1, 2, 3, 5, 16, 17, 101, 10_001])
def test_permutation_is_invertible_for_any_size(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    rows = spark.range(size).withColumn("position", permutation.apply(F.col("id")))
    rows = rows.withColumn("back", permutation.invert(F.col("position"))).collect()
    assert (
        sorted(row.position for row in rows)
        == [row.back for row in rows]
        == list(range(size))
    )


def test_permutes_rows_independently_in_large_domain(spark):
    permutation = FeistelPermutation(10**13 + 1, seed=1)
    df = spark.range(10**13 - 99, 10**13 + 1).withColumn(
        "at", permutation.apply(F.col("id"))
    )
    assert (
        df.filter((df.at <= 10**13) & (permutation.invert(df.at) == df.id)).count()
        == 100
    )


def test_order_is_uncorrelated_with_input_and_across_seeds(spark):
    positions = [FeistelPermutation(5000, seed).apply(F.col("id")) for seed in (1, 2)]
    ids, order_a, order_b = np.array(
        spark.range(5000).select("id", *positions).collect()
    ).T
    correlations = np.corrcoef([ids, order_a, order_b, np.roll(order_a, 1)]) - np.eye(4)
    assert np.abs(correlations).max() < 0.05


def test_sample_shards_are_balanced_with_contiguous_slots(spark, corpus):
    texts = query_corpus(
        corpus, "SELECT doc_id, encode(text) FROM documents"
    ).fetchall()
    rows = queries.shuffled_shards(spark, corpus).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (n, len(t) + 8, crc32(t), "rows") for n, t in texts
    )
    assert sorted((r.slot, r.shard) for r in rows) == [
        divmod(n, 24) for n in range(len(rows))
    ]


def test_edge_case_shard_assignment_is_independent_of_partitioning(spark):
    docs = documents(spark, EDGE_CASE_ROWS).withColumn("shard", F.lit("old"))
    sharded = assign_shards(docs, 5)
    assert to_multiset(sharded.drop("shard", "slot")) == to_multiset(docs.drop("shard"))
    assert to_multiset(sharded.select("slot", "shard")) == to_multiset(
        divmod(n, 5) for n in range(len(EDGE_CASE_ROWS))
    )
    assert to_multiset(sharded) == to_multiset(assign_shards(docs.repartition(7), 5))
    assert assign_shards(documents(spark, []), 5).isEmpty()


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(900), 3, order=["id"]), f"{tmp_path}/shards")
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [n for f in files for n in pq.read_table(f)["slot"].to_pylist()] == [
            *range(300)
        ]

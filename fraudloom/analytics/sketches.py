"""Approximate aggregations using mergeable sketches that each task builds independently."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.columns import is_successful
from fraudloom.operators.joins import union_by_name
from fraudloom.storage.scratch import materialize

# 2**13 registers give a standard error of about 1.2%, in at most 8 KiB.
_REGISTER_BITS = 13
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 10_000
_COUNTERS_PER_HEAVY_CARD = 40
# A card is a candidate if its share of a partition reaches this fraction of the heavy-hitter threshold.
_CANDIDATE_SHARE_FACTOR = 1 / 8


def build_card_sketches(transactions: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of the cards per terminal and batch date."""
    # Hash the card number first, because the sketch ignores empty strings.
    card_sketch = F.hll_sketch_agg(F.xxhash64("card_num"), _REGISTER_BITS)
    return (
        transactions.dropna(subset=["card_num", "terminal"])
        .groupBy("terminal", "batch_date")
        .agg(F.count("*").alias("n_rows"), card_sketch.alias("cards"))
    )


def estimate_distinct_cards(sketches: DataFrame) -> DataFrame:
    """Merge `build_card_sketches` output to estimate distinct cards per terminal, per day and overall."""
    grouping_sets = {"terminal": ["terminal"], "day": ["batch_date"], "all": []}
    aggregations = [
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("approx_cards"),
    ]
    return union_by_name(
        sketches.groupBy(*columns).agg(*aggregations).withColumn("level", F.lit(level))
        for level, columns in grouping_sets.items()
    ).select("level", "terminal", "batch_date", "n_rows", "approx_cards")


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate quantiles of successful transaction amounts per batch date and operation type."""
    quantiles = F.percentile_approx(
        "amt", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        transactions.filter(is_successful() & F.isnotnull("amt"))
        .groupBy("batch_date", "oper_type")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                quantiles[position].alias(name)
                for position, name in enumerate(_QUANTILES)
            ],
        )
    )


def find_heavy_hitter_cards(
    transactions: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every card with at least `min_share` of all rows, and none with less than half of that.

    Each input partition builds its own frequent-items sketch. The sketches are never merged; the
    few candidates from each are summed by card. Sketch error and pruned counts are both small
    relative to `min_share`, so the cutoff is set midway between the two bounds.
    """
    candidate_share = _CANDIDATE_SHARE_FACTOR * min_share
    max_candidates = math.ceil(1 / candidate_share)
    n_counters = math.ceil(_COUNTERS_PER_HEAVY_CARD / min_share)
    top_cards = F.call_function(
        "approx_top_k", "card_num", F.lit(max_candidates), F.lit(n_counters)
    )
    partition_summaries = materialize(
        transactions.dropna(subset="card_num")
        .select("card_num", F.spark_partition_id().alias("split"))
        .groupBy("split")
        .agg(top_cards.alias("cards"), F.count("*").alias("n"))
        .withColumn(
            "cards",
            F.filter(
                "cards", lambda card: card["count"] >= candidate_share * F.col("n")
            ),
        )
    )
    return (
        partition_summaries.select(F.inline("cards").alias("card_num", "n"))
        .groupBy("card_num")
        .agg(F.sum("n").alias("approx_rows"))
        .withColumn("total_rows", partition_summaries.agg(F.sum("n")).scalar())
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("total_rows"))
    )

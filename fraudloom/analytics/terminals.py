"""Fraud risk and exposure metrics by terminal and city."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.analytics.verdicts import find_defrauded_cards
from fraudloom.functions.clock import HOUR, follows_within
from fraudloom.functions.columns import is_successful, total
from fraudloom.operators.joins import lookup, union_by_name
from fraudloom.session import shuffle_partitions
from fraudloom.storage.scratch import cached, materialize

_ITERATIONS_PER_WRITE = 2
_EDGES_PER_SALT = 100_000


def rank_terminals_by_risk(
    flagged: DataFrame, per_city: int = 10, min_transactions: int = 20
) -> DataFrame:
    """Return the top terminals in each city, ranked by share of flagged transactions."""
    city_window = Window.partitionBy("terminal_city").orderBy(
        F.desc("flagged_share"), F.desc("n_flagged"), "terminal"
    )
    return (
        flagged.dropna(subset="terminal_city")
        .groupBy("terminal_city", "terminal")
        .agg(
            F.count("*").alias("n_transactions"),
            F.count_if("flagged").alias("n_flagged"),
        )
        .filter(
            (F.col("n_transactions") >= min_transactions) & (F.col("n_flagged") > 0)
        )
        .withColumn("flagged_share", F.col("n_flagged") / F.col("n_transactions"))
        .withColumn("place", F.row_number().over(city_window))
        .filter(F.col("place") <= per_city)
        .select(
            "terminal_city",
            "place",
            "terminal",
            "n_transactions",
            "n_flagged",
            "flagged_share",
        )
    )


def build_exposure_rollup(flagged: DataFrame) -> DataFrame:
    """Roll up total and flagged successful volume by city and terminal type, city, and overall."""
    grouping_sets = {
        "city_type": ["terminal_city", "terminal_type"],
        "city": ["terminal_city"],
        "all": [],
    }
    pre_aggregated = materialize(
        flagged.filter(is_successful())
        .groupBy(*grouping_sets["city_type"], "flagged")
        .agg(F.count("*").alias("n"), F.sum("amt").alias("amt"))
    )
    agg_exprs = [
        F.zeroifnull(F.sum("n")).alias("n_transactions"),
        total("amt").alias("total_amt"),
        F.zeroifnull(F.sum(F.when(F.col("flagged"), F.col("n")))).alias("n_flagged"),
        total(F.when(F.col("flagged"), F.col("amt"))).alias("flagged_amt"),
    ]
    return union_by_name(
        pre_aggregated.groupBy(*columns)
        .agg(*agg_exprs)
        .select(F.lit(level).alias("level"), "*")
        for level, columns in grouping_sets.items()
    )


def find_common_purchase_points(
    transactions: DataFrame,
    reviews: DataFrame,
    lookback_seconds: int = 72 * HOUR,
    min_victims: int = 3,
) -> DataFrame:
    """Find terminals used by several cards shortly before each card's first confirmed fraud."""
    visits = transactions.dropna(subset=["card_num", "terminal"])
    before_fraud = follows_within(
        F.col("trans_date"), F.col("fraud_at"), lookback_seconds
    )
    return (
        lookup(visits, find_defrauded_cards(transactions, reviews), ["card_num"])
        .groupBy("terminal", "card_num")
        .agg(F.bool_or(before_fraud).alias("is_victim"))
        .groupBy("terminal")
        .agg(F.count_if("is_victim").alias("n_victims"), F.count("*").alias("n_cards"))
        .filter(F.col("n_victims") >= min_victims)
        .withColumn("victim_share", F.col("n_victims") / F.col("n_cards"))
    )


def propagate_risk(
    transactions: DataFrame,
    reviews: DataFrame,
    iterations: int = 10,
    restart: float = 0.15,
) -> DataFrame:
    """Propagate risk scores from cards with confirmed fraud across the card-terminal graph.

    Each iteration sets a terminal's score to the mean of its cards' scores, then a card's score to
    the mean of its terminals' scores, blended with its prior at weight `restart`. Edges are
    partitioned once by card and once by terminal, so iterations shuffle only the scores.
    """
    if iterations < 1:
        raise ValueError("risk needs at least one iteration to reach the terminals")
    pairs = transactions.select("card_num", "terminal").dropna().distinct()
    edges = lookup(pairs, find_defrauded_cards(transactions, reviews), ["card_num"])
    prior = F.isnotnull("fraud_at").cast("double").alias("prior")
    edges = materialize(edges.select("card_num", "terminal", prior))

    def propagate_scores(
        scores: DataFrame, salted_edges: DataFrame, src_col: str, dst_col: str
    ) -> DataFrame:
        salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")
        joined = salted_edges.join(
            scores.select(src_col, "score", salt), [src_col, "salt"]
        )
        score = F.avg("score")
        if dst_col == "card_num":
            score = restart * F.max("prior") + (1 - restart) * score
        return joined.groupBy(dst_col).agg(score.alias("score"), _salt_count())

    with _partition_edges(edges, "card_num") as by_card, _partition_edges(
        edges, "terminal"
    ) as by_terminal:
        terminal_scores = edges.groupBy("terminal").agg(
            F.avg("prior").alias("score"), _salt_count()
        )
        for iteration in range(2, iterations + 1):
            card_scores = propagate_scores(
                terminal_scores, by_terminal, "terminal", "card_num"
            )
            terminal_scores = propagate_scores(
                card_scores, by_card, "card_num", "terminal"
            )
            if iteration % _ITERATIONS_PER_WRITE == 0:
                terminal_scores = materialize(terminal_scores)
        card_scores = propagate_scores(
            terminal_scores, by_terminal, "terminal", "card_num"
        )
        nodes = union_by_name(
            df.drop("salts")
            .toDF("node_id", "score")
            .select(F.lit(node_type).alias("node_type"), "*")
            for node_type, df in {
                "card": card_scores,
                "terminal": terminal_scores,
            }.items()
        )
        return materialize(nodes)


def _salt_count() -> Column:
    """Return the number of salt buckets needed for a group of edges."""
    return F.ceil(F.count("*") / _EDGES_PER_SALT).alias("salts")


@contextmanager
def _partition_edges(edges: DataFrame, end: str) -> Iterator[DataFrame]:
    """Cache edges partitioned and sorted by the `end` column and a `salt` for skewed keys."""
    skewed_keys = edges.groupBy(end).agg(_salt_count()).filter("salts > 1")
    salt = F.pmod(F.xxhash64("card_num", "terminal"), F.coalesce("salts", F.lit(1)))
    salted = (
        lookup(edges, materialize(skewed_keys), [end])
        .withColumn("salt", salt)
        .drop("salts")
    )
    repartitioned = salted.repartition(
        shuffle_partitions(edges.sparkSession), end, "salt"
    )
    with cached(repartitioned.sortWithinPartitions(end, "salt")) as cached_edges:
        # Joins can reuse a cached DataFrame's partitioning only after the cache is populated.
        cached_edges.count()
        yield cached_edges

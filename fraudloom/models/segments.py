"""Behavioural segmentation of cards using k-means clustering."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.columns import is_night, is_successful
from fraudloom.session import run_concurrently
from fraudloom.storage.scratch import cached, materialize

BEHAVIOUR_FEATURES = ("mean_log_amt", "cash_share", "night_share")
CASH_OPERATIONS = ("WITHDRAW", "DEPOSIT")


def compute_card_features(
    transactions: DataFrame, min_transactions: int = 5
) -> DataFrame:
    """Compute features for cards with at least `min_transactions` successful, positive amounts."""
    count = F.count("*")
    return (
        transactions.dropna(subset=["card_num", "trans_date"])
        .filter(is_successful() & (F.col("amt") > 0))
        .groupBy("card_num")
        .agg(
            count.alias("n"),
            F.avg(F.log("amt")).alias("mean_log_amt"),
            (F.count_if(F.col("oper_type").isin(*CASH_OPERATIONS)) / count).alias(
                "cash_share"
            ),
            (F.count_if(is_night()) / count).alias("night_share"),
        )
        .filter(F.col("n") >= min_transactions)
        .drop("n")
    )


def train(
    card_features: DataFrame, n_segments: int = 5, n_restarts: int = 3
) -> PipelineModel:
    """Fit a scaler and k-means, keeping the seeded restart with the lowest training cost."""
    scaler_model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(BEHAVIOUR_FEATURES), outputCol="habits"),
            StandardScaler(inputCol="habits", outputCol="features", withMean=True),
        ]
    ).fit(card_features)
    # Only the row solver handles fewer distinct points than clusters.
    estimators = [
        KMeans(k=n_segments, seed=seed, solver="row", predictionCol="segment")
        for seed in range(n_restarts)
    ]
    with cached(scaler_model.transform(card_features).select("features")) as scaled:
        models = run_concurrently(
            card_features.sparkSession,
            [partial(kmeans.fit, scaled) for kmeans in estimators],
        )
    return PipelineModel(
        [
            *scaler_model.stages,
            min(models, key=lambda model: model.summary.trainingCost),
        ]
    )


def segment_cards(transactions: DataFrame, model_path: str) -> DataFrame:
    """Train a clustering model, save it to a new path, and assign each card a `segment`."""
    card_features = materialize(compute_card_features(transactions))
    if card_features.isEmpty():
        return card_features.withColumn("segment", F.lit(0))
    model = train(card_features)
    model.save(model_path)
    return model.transform(card_features).select(*card_features.columns, "segment")

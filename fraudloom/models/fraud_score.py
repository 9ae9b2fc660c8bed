"""Fraud scoring with logistic regression trained on analyst verdicts.

The loss is convex and there is no sampling, so the same data produces the same model regardless of
partitioning. Features are never derived from verdicts.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.analytics.verdicts import FRAUD, with_verdict
from fraudloom.functions.clock import HOUR, time_bucket
from fraudloom.functions.columns import is_night, is_failed
from fraudloom.operators.joins import lookup
from fraudloom.schemas import TRANSACTIONS
from fraudloom.storage.scratch import materialize

_REGULARIZATION = 0.01
_FEATURES = (
    "log_amount",
    "night",
    "withdrawal",
    "cash_machine",
    "declined",
    "unknown_owner",
    "lapsed_papers",
    "above_card_habit",
    "far_above_card_habit",
    "card_activity",
    "city_familiarity",
    "declines_in_hour",
    "cities_in_hour",
)


def extract_base_features(enriched: DataFrame) -> DataFrame:
    """Return the key and row-level features of each transaction with a complete key."""
    event_time = F.col("trans_date")
    return enriched.dropna(subset=list(TRANSACTIONS.key)).select(
        *TRANSACTIONS.key,
        "card_num",
        F.when(F.isnotnull("terminal_city"), F.xxhash64("terminal_city")).alias("city"),
        time_bucket(event_time, HOUR).alias("hour"),
        F.log1p(F.abs("amt")).alias("log_amount"),
        is_night().alias("night"),
        (F.col("oper_type") == "WITHDRAW").alias("withdrawal"),
        (F.col("terminal_type") == "ATM").alias("cash_machine"),
        is_failed().alias("declined"),
        F.isnull("passport_num").alias("unknown_owner"),
        (event_time > F.least("valid_to", "passport_valid_to")).alias("lapsed_papers"),
    )


def with_features(df: DataFrame, base_features: DataFrame) -> DataFrame:
    """Add card usage features aggregated over `base_features`, filling null features with 0.

    Both inputs come from `extract_base_features`.
    """
    aggregates_by_keys = {
        ("card_num",): [
            F.avg("log_amount").alias("usual"),
            F.count("*").alias("n_card"),
        ],
        ("card_num", "city"): [F.count("*").alias("n_city")],
        ("card_num", "hour"): [
            (F.count_if("declined") / (F.count("*") + 1)).alias("declines_in_hour"),
            (F.min("city") != F.max("city")).alias("cities_in_hour"),
        ],
    }
    for keys, aggregates in aggregates_by_keys.items():
        df = lookup(df, base_features.groupBy(*keys).agg(*aggregates), keys)
    deviation = F.col("log_amount") - F.col("usual")
    derived_features = {
        "above_card_habit": deviation,
        "far_above_card_habit": F.greatest(deviation - 1, F.lit(0)),
        "card_activity": F.log("n_card"),
        "city_familiarity": F.coalesce(F.col("n_city") / F.col("n_card"), F.lit(1)),
    }
    numeric_features = {
        name: F.expr(f"zeroifnull(double({name}))") for name in _FEATURES
    }
    return df.withColumns(derived_features).withColumns(numeric_features)


def train(labelled: DataFrame) -> PipelineModel:
    """Fit a classifier for `verdict`. With fewer than two classes, the model always scores 0.5."""
    examples = labelled.withColumn("label", (F.col("verdict") == FRAUD).cast("double"))
    if examples.select("label").distinct().count() < 2:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0.5D AS score FROM __THIS__")]
        )
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LogisticRegression(regParam=_REGULARIZATION),
    ]
    return Pipeline(stages=stages).fit(examples)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add the predicted fraud probability as a `score` column."""
    scored = model.transform(features)
    if "probability" in scored.columns:
        scored = scored.withColumn("score", vector_to_array("probability")[FRAUD])
    return scored.select(*features.columns, "score")


def train_and_score(
    enriched: DataFrame, reviews: DataFrame, cutoff: Column, model_path: str
) -> DataFrame:
    """Train on transactions before `cutoff`, save the model to a new path, and score the rest.

    A transaction with multiple rows gets their maximum score.
    """
    base_features = materialize(
        extract_base_features(enriched).withColumn(
            "is_new", F.col("trans_date") >= cutoff
        )
    )
    new_or_labelled = with_verdict(base_features, reviews).filter(
        F.col("is_new") | F.isnotnull("verdict")
    )
    features = materialize(with_features(new_or_labelled, base_features))
    train(features.filter(~F.col("is_new"))).save(model_path)
    return (
        score(PipelineModel.load(model_path), features.filter("is_new"))
        .groupBy(*TRANSACTIONS.key)
        .agg(F.max("score").alias("score"), F.max("verdict").alias("verdict"))
    )

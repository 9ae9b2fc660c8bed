"""Exact medians for groups of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.operators.joins import lookup

_QUANTILE_ACCURACY = 10_000
_QUANTILE_MARGIN = 3 / _QUANTILE_ACCURACY


def compute_lower_medians(rows: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return `n_values` and `median` per key, using the lower middle value for even counts.

    Avoids sorting or collecting entire groups. A quantile sketch bounds the median to a narrow
    range. A second pass counts the values below that range and each distinct value inside it.
    """
    rows = rows.select(key_col, value_col).dropna()
    median_bounds = rows.groupBy(key_col).agg(
        F.count("*").alias("n_values"),
        F.percentile_approx(
            value_col,
            [0.5 - _QUANTILE_MARGIN, 0.5 + _QUANTILE_MARGIN],
            _QUANTILE_ACCURACY,
        ).alias("bracket"),
    )
    lower_bound = F.col("bracket")[0]
    upper_bound = F.col("bracket")[1]
    cumulative_window = Window.partitionBy(key_col).orderBy(F.asc_nulls_first("median"))
    median_rank = F.ceil(F.col("n_values") / 2)
    return (
        lookup(
            rows,
            median_bounds,
            [key_col],
            "inner",
            where=F.col(value_col) <= upper_bound,
        )
        .groupBy(
            key_col,
            "n_values",
            F.when(F.col(value_col) >= lower_bound, F.col(value_col)).alias("median"),
        )
        .agg(F.count("*").alias("n"))
        .withColumn("reached", F.sum("n").over(cumulative_window))
        .filter(
            median_rank.between(F.col("reached") - F.col("n") + 1, F.col("reached"))
        )
        .select(key_col, "n_values", "median")
    )

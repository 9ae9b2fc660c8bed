"""Per-card outlier detection for unusually high transaction amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.columns import is_successful
from fraudloom.operators.joins import lookup
from fraudloom.operators.medians import compute_lower_medians
from fraudloom.schemas import AMOUNT
from fraudloom.storage.scratch import materialize


def find_amount_outliers(
    transactions: DataFrame, min_history: int = 20, mad_threshold: int = 10
) -> DataFrame:
    """Return distinct successful transactions over `mad_threshold` MADs above their card's median.

    The median and median absolute deviation (MAD) are used because the outliers themselves would
    skew the mean and standard deviation.
    """
    successful = materialize(
        transactions.filter(
            is_successful() & F.isnotnull("card_num") & (F.col("amt") > 0)
        )
        .select("card_num", "trans_id", "trans_date", "amt")
        .distinct()
    )
    card_medians = (
        compute_lower_medians(successful, "card_num", "amt")
        .filter(F.col("n_values") >= min_history)
        .select("card_num", F.col("median").alias("median_amt"))
    )
    deviation = F.col("amt") - F.col("median_amt")
    with_deviation = lookup(successful, card_medians, ["card_num"], "inner")
    with_deviation = materialize(
        with_deviation.withColumn("deviation", F.abs(deviation).cast(AMOUNT))
    )
    card_mads = compute_lower_medians(
        with_deviation, "card_num", "deviation"
    ).withColumnRenamed("median", "mad")
    is_outlier = (F.col("mad") > 0) & (deviation > mad_threshold * F.col("mad"))
    return (
        lookup(with_deviation, card_mads, ["card_num"], "inner", where=is_outlier)
        .withColumn("score", deviation.cast("double") / F.col("mad").cast("double"))
        .drop("deviation", "n_values")
    )

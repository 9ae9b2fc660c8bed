"""Data quality checks that detect a bad delivery before the rules run on it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.functions.columns import total
from fraudloom.operators.joins import union_by_name
from fraudloom.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
    Dimension,
)


def find_key_violations(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Find the keys in each snapshot that are null, have conflicting rows or have exact duplicates."""
    problem = (
        F.when(F.isnull("dim_key"), "null_key")
        .when(F.col("n_distinct") > 1, "conflict")
        .when(F.col("n_rows") > 1, "repeat")
    )
    return (
        snapshots.groupBy("batch_date", *dimension.columns)
        .count()
        .groupBy("batch_date", F.col(dimension.key).alias("dim_key"))
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_distinct"))
        .withColumns({"dimension": F.lit(dimension.name), "problem": problem})
        .select("dimension", "batch_date", "dim_key", "problem", "n_rows", "n_distinct")
        .dropna(subset="problem")
    )


def profile_columns(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null, distinct and most-frequent-value counts per delivery and column.

    Each column is scanned and aggregated separately in its native type, so a task holds only one
    column's values. Materialize `deliveries` first to avoid recomputing it for each column.
    """
    value_counts = union_by_name(
        deliveries.groupBy("batch_date", F.col(name).alias("value"))
        .count()
        .withColumns({"column_name": F.lit(name), "is_filled": F.isnotnull("value")})
        .drop("value")
        for name in columns
    )
    non_null_count = F.when(F.col("is_filled"), F.col("count")).otherwise(0)
    return value_counts.groupBy("batch_date", "column_name").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.col("count") - non_null_count).alias("n_null"),
        F.count_if("is_filled").alias("n_distinct"),
        F.max(non_null_count).alias("top_count"),
    )


def find_orphan_keys(
    transactions: DataFrame, current_dims: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Find foreign key values with no matching dimension row, and count the rows for each."""
    foreign_keys = {
        "transaction_card": (transactions, "card_num", CARDS),
        "transaction_terminal": (transactions, "terminal", TERMINALS),
        "card_account": (current_dims[CARDS], "account", ACCOUNTS),
        "account_client": (current_dims[ACCOUNTS], "client", CLIENTS),
    }
    return union_by_name(
        df.groupBy(F.col(column).alias("missing_key"))
        .agg(F.count("*").alias("n_rows"))
        .join(
            current_dims[target].select(F.col(target.key).alias("missing_key")),
            "missing_key",
            "anti",
        )
        .select(F.lit(name).alias("link"), "missing_key", "n_rows")
        for name, (df, column, target) in foreign_keys.items()
    )


def reconcile_deliveries(transactions: DataFrame) -> DataFrame:
    """Reconcile each delivery's staged rows with those a fact load appends, and count date mismatches."""
    trans_day = F.to_date("trans_date")
    batch_date = F.col("batch_date")
    conditions = {
        "n_staged": F.lit(True),
        "n_appended": F.col("appended"),
        "n_skipped": ~F.col("appended"),
        "n_late": trans_day < batch_date,
        "n_ahead": trans_day > batch_date,
        "n_undated": trans_day.isNull(),
    }
    return (
        transactions.groupBy(*TRANSACTIONS.key, batch_date)
        .agg(F.count("*").alias("n"), F.sum("amt").alias("amt"))
        .withColumn(
            "appended",
            batch_date == F.min(batch_date).over(Window.partitionBy(*TRANSACTIONS.key)),
        )
        .groupBy(batch_date)
        .agg(
            *[
                F.sum(F.when(cond, F.col("n")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ],
            total("amt").alias("amt_staged"),
            total(F.when(F.col("appended"), F.col("amt"))).alias("amt_appended"),
        )
    )


def find_id_conflicts(transactions: DataFrame) -> DataFrame:
    """Find ids with conflicting rows: `corrected` if timestamp and card match, otherwise `reused`."""
    identity = F.struct("trans_date", "card_num")
    conflict_type = F.when(F.min(identity) == F.max(identity), "corrected").otherwise(
        "reused"
    )
    return (
        transactions.dropna(subset="trans_id")
        .groupBy(*TRANSACTIONS.columns)
        .agg(
            F.count("*").alias("n_rows"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
        )
        .groupBy("trans_id")
        .agg(
            conflict_type.alias("kind"),
            F.count("*").alias("n_variants"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
        .filter(F.col("n_variants") > 1)
    )

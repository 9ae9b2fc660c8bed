"""Validate and deduplicate dimension snapshots from sources without key constraints.

Identical rows within a snapshot are deduplicated. Null keys and keys with conflicting rows would
cause join fan-out, so they are excluded and treated as absent from that snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.operators.joins import lookup
from fraudloom.schemas import Dimension
from fraudloom.storage.scratch import materialize


def validate_keys(
    snapshots: DataFrame, dimension: Dimension, snapshot_col: str = "batch_date"
) -> DataFrame:
    """Return one row per key and snapshot, with a rejection `reason` that is null if valid.

    Conflicts are detected by comparing each key's min and max row, which allows partial aggregation.
    """
    attributes = F.struct(*dimension.attributes)
    reason = F.when(F.col(dimension.key).isNull(), "null_key").when(
        F.col("least") != F.col("greatest"), "conflict"
    )
    return (
        snapshots.groupBy(dimension.key, snapshot_col)
        .agg(F.min(attributes).alias("least"), F.max(attributes).alias("greatest"))
        .select(dimension.key, "least.*", snapshot_col, reason.alias("reason"))
    )


def get_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).drop("reason")


def get_invalid_rows(
    snapshots: DataFrame, validated: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the snapshot rows whose keys failed validation, with the rejection reason."""
    join_keys = [dimension.key, "batch_date"]
    invalid_keys = validated.filter(F.col("reason").isNotNull()).select(
        *join_keys, "reason"
    )
    return lookup(
        snapshots, materialize(invalid_keys), join_keys, "inner", match_nulls=True
    )


def clean(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per batch date and valid key."""
    return get_valid_rows(validate_keys(snapshots, dimension))


def clean_and_partition_by_key(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the `clean` rows partitioned by key, so building history needs no further shuffle."""
    return clean(
        snapshots.dropna(subset=dimension.key).repartition(dimension.key), dimension
    )

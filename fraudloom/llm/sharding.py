"""Deterministic shuffling into shards of equal row counts, using only native DataFrame operations.

Row numbers are permuted by a keyed Feistel network (Black and Rogaway, "Ciphers with Arbitrary
Finite Domains", 2002). The mapping from row number to shard and slot is arithmetic and
invertible, so a reader can locate any row without an index.
"""

from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.operators.sequences import with_global_row_number


class FeistelPermutation:
    """A seeded permutation of the integers from 0 to `size - 1`.

    The network's domain size is `size` rounded up to a perfect square. Out-of-range outputs are
    handled by cycle walking: the permutation is reapplied until the value is in range.
    """

    def __init__(self, size: int, seed: int, n_rounds: int = 6):
        self.size = size
        self._seed = seed
        self._side = isqrt(max(size - 1, 0)) + 1
        self._passes = list(range(n_rounds))

    def apply(self, index: Column) -> Column:
        def forward_round(halves: Column, key: Column) -> Column:
            return F.array(
                halves[1], self._wrap(halves[0] + self._scramble(halves[1], key))
            )

        return self._walk(index, self._passes, forward_round)

    def invert(self, position: Column) -> Column:
        def inverse_round(halves: Column, key: Column) -> Column:
            return F.array(
                self._wrap(halves[1] - self._scramble(halves[0], key)), halves[0]
            )

        return self._walk(position, self._passes[::-1], inverse_round)

    def _walk(
        self,
        start: Column,
        keys: list[int],
        round_fn: Callable[[Column, Column], Column],
    ) -> Column:
        def permute(value: Column) -> Column:
            halves = F.array(
                F.call_function("div", value, F.lit(self._side)), self._wrap(value)
            )
            return F.aggregate(
                F.lit(keys), halves, round_fn, lambda h: h[0] * self._side + h[1]
            )

        def cycle_walk(value: Column) -> Column:
            # No out-of-range value is visited twice, so their count bounds the number of steps.
            steps = F.sequence(F.lit(0), F.lit(self._side**2 - self.size))
            in_range_value = F.aggregate(
                steps,
                value,
                lambda acc, _: F.when(acc < self.size, acc).otherwise(permute(acc)),
            )
            return F.when(value < self.size, value).otherwise(in_range_value)

        return F.transform(F.array(permute(start.cast("long"))), cycle_walk)[0]

    def _scramble(self, half: Column, key: Column) -> Column:
        return self._wrap(F.xxhash64(F.lit(self._seed), key, half))

    def _wrap(self, value: Column) -> Column:
        return F.pmod(value, F.lit(self._side))


def assign_shards(
    df: DataFrame, n_shards: int, *, order: Sequence[str] = ("doc_id",), seed: int = 1
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard) columns, replacing any existing ones.

    Shard row counts differ by at most one, and slots are contiguous from 0. Rows are numbered by
    `order`, with nulls first and ties broken by a hash of the full row, so the result is
    independent of input partitioning. Duplicate rows get separate positions. Balancing ignores
    row size, other columns pass through, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    packed_df = df.drop("shard", "slot").select(F.struct("*").alias("row"))
    sort_keys = [*(F.col("row")[name] for name in order), F.xxhash64(F.to_json("row"))]
    packed_df = with_global_row_number(packed_df, sort_keys, "number")
    position = FeistelPermutation(packed_df.count(), seed).apply(F.col("number") - 1)
    return packed_df.withColumn("position", position).select(
        "row.*",
        (F.col("position") % n_shards).cast("int").alias("shard"),
        F.expr(f"position div {n_shards}").alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with a sorted range of slots per file."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)

"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

The mix is a sequence of slots, each holding a block of words from one source. Each source owns an
interval of a circular range. Slots step through that range with a golden-ratio stride and take the
source whose interval contains their position. This keeps the sources close to their target
proportions in every window of the sequence, not just overall.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import gcd, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.llm.corpus import document_key, text_or_empty, split_words
from fraudloom.operators.joins import lookup
from fraudloom.operators.sequences import with_global_row_number, with_running_aggregate
from fraudloom.storage.scratch import materialize

_INVERSE_GOLDEN_RATIO = (sqrt(5) - 1) / 2
# Target rows per range and minimum number of ranges when partitioning a running total.
_ROWS_PER_RANGE = 100_000
_MIN_RANGES = 1024

WeightFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixPlan:
    """A metadata-only mixing plan. No document text has been shuffled yet.

    documents: row, doc_id, doc_key, source and size (in words) for each input row.
    sources: source, weight, source_size and target.
    pieces: the document segments that fill each `slot`. A segment is placed at `offset` and holds
        `n_words` words of a document (`row`, doc_id, doc_key, source, size), starting at
        `first_word`, for the given `epoch`.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, target, total words `taken` and source per input row."""
        words_used = self.pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
        rows = self.documents.join(words_used, "row", "left").fillna({"taken": 0})
        rows = lookup(rows, self.sources, ["source"], match_nulls=True)
        return rows.select("doc_id", "size", "source_size", "target", "taken", "source")

    def whole_documents(self) -> DataFrame:
        """Return one doc_key per use of a document, for readers that need whole documents.

        A document truncated at its source's target is included if at least half of it is used.
        """
        doc_usage = self.pieces.groupBy("row", "epoch", "doc_key", "size")
        doc_usage = doc_usage.agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("slot")
        )
        return doc_usage.filter("2 * taken >= size").select("doc_key", "epoch", "slot")


def fixed_weights(
    weights: dict[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign the given weights to the listed sources and `default` to all others."""
    weight = F.lit(float(default))
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), float(value)).otherwise(
            weight
        )
    return lambda sources: sources.withColumn("weight", weight)


def cycling_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_row_number(sources, [F.asc_nulls_last("source")], "rank")
        weight = F.lit([float(value) for value in weights])[
            (F.col("rank") - 1) % len(weights)
        ]
        return ranked.withColumn("weight", weight).drop("rank")

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 1,
) -> MixPlan:
    """Plan a mix of `docs` (doc_id, text, source) with `budget` times their total word count.

    `weight_fn` adds a `weight` column to a DataFrame of source and source_size. The budget is
    allocated by weight. Each target is capped at `max_epochs` times the source's size, and the
    excess is redistributed to the other sources. Each source is reshuffled every epoch and split
    into blocks of `block_words` words. Only its last block may be shorter, so that it meets its
    target to the nearest word.

    Null is treated as a regular source. Every row counts, including duplicates and rows with a null
    ID. Texts with no words and sources without a positive weight contribute nothing, and empty
    input gives an empty plan. Long texts span multiple blocks. Other columns are ignored.
    """
    word_count = F.size(split_words(text_or_empty())).cast("long").alias("size")
    row_id = F.monotonically_increasing_id().alias("row")
    documents = materialize(
        docs.select(row_id, "doc_id", document_key(), "source", word_count)
    )
    source_sizes = materialize(
        documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = _with_targets(materialize(weight_fn(source_sizes)), budget, max_epochs)

    quotas = sources.select(
        "source", "source_size", F.round("target").cast("long").alias("quota")
    )
    quotas = quotas.filter("quota > 0")
    blocks = _build_shuffled_blocks(documents, quotas, block_words, seed)
    schedule = _build_schedule(quotas, block_words)
    segments = lookup(blocks, schedule, ["source", "block"], "inner", match_nulls=True)
    return MixPlan(documents, sources, segments.drop("block"))


def golden_stride(n_points: int) -> int:
    """Return a stride near 0.618 * `n_points` that visits every position once, modulo `n_points`.

    The golden ratio gives low discrepancy because its continued fraction is all ones. Among nearby
    coprime strides, choose the one with the smallest sum of continued fraction terms, since that
    sum bounds the discrepancy.
    """

    def sum_partial_quotients(stride: int) -> int:
        total, dividend = 0, n_points
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(n_points * _INVERSE_GOLDEN_RATIO)
    candidates = [
        stride
        for stride in range(max(1, ideal - 128), ideal + 129)
        if gcd(stride, n_points) == 1
    ]
    return min(
        candidates,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal)),
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` word counts by water-filling, redistributing the excess of capped sources."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = (F.col("source_size") * max_epochs).cast("double")
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(cap, weight * scale))
        scale = next_scale


def _build_schedule(quotas: DataFrame, block_words: int) -> DataFrame:
    """Assign each `slot` a `source` and a `block` index within that source."""
    intervals = quotas.select(
        "source", (_div(F.col("quota") - 1, block_words) + 1).alias("length")
    )
    n_sources, n_slots = intervals.agg(
        F.count("*"), F.coalesce(F.sum("length"), F.lit(0))
    ).first()
    order = [F.xxhash64("source"), "source"]
    range_id = _hash_range(order[0], n_sources)
    intervals = with_running_aggregate(
        intervals, "end", F.sum, F.col("length"), keys=[], order=order, block=range_id
    )
    start = F.col("end") - F.col("length")
    end = F.col("end")
    point = F.col("point")

    # Bin the points and intervals to turn the range join into an equi-join.
    bin_size = n_slots // max(n_sources, _range_count(n_slots)) + 1
    intervals = intervals.withColumn(
        "cell", F.explode(F.sequence(_div(start, bin_size), _div(end - 1, bin_size)))
    )
    unwrapped_point = F.col("slot").cast("decimal(19,0)") * golden_stride(
        max(n_slots, 1)
    )
    slots = quotas.sparkSession.range(n_slots).toDF("slot")
    slots = slots.withColumn("point", (unwrapped_point % max(n_slots, 1)).cast("long"))
    slots = slots.withColumn("cell", _div(point, bin_size))
    slots = lookup(
        slots, intervals, ["cell"], "inner", where=(start <= point) & (point < end)
    )

    ranked = with_running_aggregate(
        materialize(slots.select("slot", "source")),
        "rank",
        F.sum,
        F.lit(1),
        keys=["source"],
        order=["slot"],
        block=_div(F.col("slot"), n_slots // _range_count(n_slots) + 1),
    )
    return ranked.select("slot", "source", (F.col("rank") - 1).alias("block"))


def _build_shuffled_blocks(
    documents: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs, split into blocks and truncate at the quota."""
    last_epoch = _div(F.col("quota") - 1, F.col("source_size"))
    epoch_docs = materialize(
        lookup(
            documents.filter("size > 0"), quotas, ["source"], "inner", match_nulls=True
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("draw", F.xxhash64("doc_key", "epoch", F.lit(seed)))
    )
    epoch_docs = with_running_aggregate(
        epoch_docs,
        "reached",
        F.sum,
        F.col("size"),
        keys=["source", "epoch"],
        order=["draw", "doc_key", "row"],
        block=_hash_range(F.col("draw"), documents.count()),
    )
    start = F.col("epoch") * F.col("source_size") + F.col("reached") - F.col("size")
    end = F.least(start + F.col("size"), F.col("quota"))
    block_ids = F.sequence(_div(start, block_words), _div(end - 1, block_words))
    block_start = F.col("block") * block_words
    segment_start = F.greatest(start, block_start)
    segment_end = F.least(end, block_start + block_words)
    return (
        epoch_docs.filter(start < end)
        .withColumn("block", F.explode(block_ids))
        .select(
            *documents.columns,
            "epoch",
            "block",
            (segment_start - block_start).alias("offset"),
            (segment_start - start).alias("first_word"),
            (segment_end - segment_start).alias("n_words"),
        )
    )


def _range_count(n_rows: int) -> int:
    return max(_MIN_RANGES, n_rows // _ROWS_PER_RANGE)


def _hash_range(hash_col: Column, n_rows: int) -> Column:
    """Return the leading bits of a hash as an order-preserving range ID."""
    return F.shiftright(hash_col, 64 - (_range_count(n_rows) - 1).bit_length())


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))

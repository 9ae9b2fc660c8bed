"""Unsupervised anomaly detection on each person's sequence of locations, times and amounts.

Each aspect of a transaction is modelled as a separate Markov chain. A person's transition
frequencies are smoothed towards their own state frequencies, which are in turn smoothed towards
the global state frequencies, the only signal available for a new client. Counts are leave-one-out,
so a one-off transition does not inflate its own probability. The model consists entirely of
grouped counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.functions.clock import elapsed_seconds
from fraudloom.operators.joins import lookup
from fraudloom.operators.sequences import balanced_block_id, with_offset_rows
from fraudloom.storage.scratch import materialize

EVENT_KEY = ("passport_num", "trans_id", "trans_date")
EVENT_COLUMNS = (*EVENT_KEY, "amt", "terminal_city")

# Score weights per bit of surprisal in each aspect, and per doubling of the baseline amount.
ASPECT_WEIGHTS = {"place": 1.0, "time_of_day": 0.5, "amount": 0.5, "pace": 0.25}
POINTS_PER_DOUBLING = 2.0
# After ten transactions, a new city combined with 20x any other amount always exceeds this.
THRESHOLD = 11.0

_HOURS_PER_BAND = 4
_AMOUNT_BAND_RATIO = 3.0
_PACE_BAND_RATIO = 10.0
# Pseudocount given to the prior at each smoothing level.
_PRIOR_WEIGHT = 1.0
# Fallback log2 ratio when a person has no other positive amount to use as a baseline.
_NO_BASELINE_LOG2_RATIO = 5.0


def score_transitions(
    transactions: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Score every transaction with a passport, ID and timestamp, whether or not it succeeded.

    A transaction is `unusual` if its `score` exceeds the threshold and no rule has `flagged` it,
    with no cap on how many qualify. A transaction with conflicting rows gets their maximum score.
    """
    transitions = materialize(_build_transitions(transactions))
    scored = _with_score_components(
        transitions, materialize(_compute_transition_surprisal(transitions))
    )
    aspect_scores = [
        weight * F.zeroifnull(f"{aspect}_bits")
        for aspect, weight in ASPECT_WEIGHTS.items()
    ]
    score = F.round(sum(aspect_scores) + POINTS_PER_DOUBLING * F.col("doublings"), 6)
    is_anomaly = (F.col("score") > threshold) & ~F.col("rule_hit")
    return (
        scored.groupBy(*EVENT_KEY)
        .agg(F.max(score).alias("score"), F.bool_or("flagged").alias("rule_hit"))
        .select(*EVENT_KEY, "score", is_anomaly.alias("unusual"), "rule_hit")
    )


def _build_transitions(transactions: DataFrame) -> DataFrame:
    """Deduplicate events and add the source and destination state for each aspect."""
    events = materialize(
        transactions.dropna(subset=EVENT_KEY)
        .groupBy(*EVENT_COLUMNS)
        .agg(F.bool_or("flagged").alias("flagged"))
    )
    value_cols = ["trans_date", "amt", "terminal_city"]
    order_cols = ["trans_date", "trans_id", "amt", "terminal_city"]
    events = with_offset_rows(
        events,
        keys=["passport_num"],
        order=order_cols,
        block=balanced_block_id(events, ["passport_num", *order_cols]),
        values=value_cols,
        offsets={"previous": -1, "earlier": -2},
    )
    from_states = _aspect_states(F.col("previous"), F.col("earlier"))
    to_states = _aspect_states(F.struct(*value_cols), F.col("previous"))
    return events.select(
        *EVENT_COLUMNS,
        "flagged",
        *[
            F.struct(from_states[a].alias("origin"), to_states[a].alias("state")).alias(
                a
            )
            for a in ASPECT_WEIGHTS
        ],
    )


def _aspect_states(event: Column, previous: Column) -> dict[str, Column]:
    gap_seconds = elapsed_seconds(previous["trans_date"], event["trans_date"])
    states = {
        "place": event["terminal_city"],
        "time_of_day": F.floor(F.hour(event["trans_date"]) / _HOURS_PER_BAND),
        "amount": F.floor(F.log(_AMOUNT_BAND_RATIO, event["amt"])),
        "pace": F.floor(F.log(_PACE_BAND_RATIO, gap_seconds + 1)),
    }
    return {aspect: state.cast("string") for aspect, state in states.items()}


def _compute_transition_surprisal(transitions: DataFrame) -> DataFrame:
    """Average transition and destination surprisal into `bits`, skipping null destinations."""
    counts = materialize(
        transitions.unpivot("passport_num", list(ASPECT_WEIGHTS), "aspect", "step")
        .groupBy("passport_num", "aspect", "step.origin", "step.state")
        .agg(F.count("*").alias("n_step"))
    )

    def sum_over(column: str, *keys: str) -> Column:
        # These windows run over aggregated counts, so the number of states bounds their size.
        return F.sum(column).over(Window.partitionBy("aspect", *keys))

    global_counts = counts.groupBy("aspect", "state").agg(
        F.sum("n_step").alias("n_state")
    )
    person_counts = counts.withColumn(
        "n_person", sum_over("n_step", "passport_num")
    ).withColumns(
        {
            "n_origin": sum_over("n_step", "passport_num", "origin"),
            "n_person_state": sum_over("n_step", "passport_num", "state"),
        }
    )
    global_counts = global_counts.withColumn("n_all", sum_over("n_state"))
    joined = lookup(person_counts, global_counts, ["aspect", "state"], "inner")

    def smooth_probability(count_col: str, total_col: str, prior: Column) -> Column:
        return (F.col(count_col) - 1 + _PRIOR_WEIGHT * prior) / (
            F.col(total_col) - 1 + _PRIOR_WEIGHT
        )

    state_prob = smooth_probability(
        "n_person_state", "n_person", F.col("n_state") / F.col("n_all")
    )
    bits = (
        -F.log2(state_prob * smooth_probability("n_step", "n_origin", state_prob)) / 2
    )
    transition = F.struct("origin", "state").alias("step")
    return joined.select("passport_num", "aspect", transition, bits.alias("bits"))


def _with_score_components(transitions: DataFrame, surprisals: DataFrame) -> DataFrame:
    """Add `doublings` and the per-aspect surprisal in bits to each transition.

    Bucketed aspects have low cardinality, so their surprisals fit in one row of maps per person
    and share a single join. Locations have unbounded cardinality and are joined separately.
    """

    def collect_surprisal_map(aspect: str) -> Column:
        entry = F.when(F.col("aspect") == aspect, F.struct("step", "bits"))
        return F.map_from_entries(F.collect_list(entry)).alias(f"{aspect}_bits")

    bucketed_aspects = [a for a in ASPECT_WEIGHTS if a != "place"]
    is_place = F.col("aspect") == "place"
    surprisal_maps = (
        surprisals.filter(~is_place)
        .groupBy("passport_num")
        .agg(*map(collect_surprisal_map, bucketed_aspects))
    )
    person_stats = _aggregate_log_amounts(transitions).join(
        surprisal_maps, "passport_num", "left"
    )
    surprisal_cols = {
        f"{aspect}_bits": F.try_element_at(f"{aspect}_bits", aspect)
        for aspect in bucketed_aspects
    }
    scored = lookup(transitions, person_stats, ["passport_num"])
    scored = scored.withColumns(surprisal_cols | {"doublings": _amount_log2_ratio()})
    place_surprisals = surprisals.filter(is_place).selectExpr(
        "passport_num", "step AS place", "bits AS place_bits"
    )
    return lookup(scored, place_surprisals, ["passport_num", "place"])


def _aggregate_log_amounts(transitions: DataFrame) -> DataFrame:
    """Count and sum the log2 of positive amounts per person, with a leave-one-out event count."""
    log_amount = F.log2("amt")
    return transitions.groupBy("passport_num").agg(
        (F.count("*") - 1).alias("n_others"),
        F.count(log_amount).alias("n_sizes"),
        F.sum(log_amount).alias("all_sizes"),
    )


def _amount_log2_ratio() -> Column:
    """Return log2 of the amount over the geometric mean of the person's other positive amounts.

    The result is floored at zero and shrunk towards zero when there are few other transactions.
    """
    log_amount = F.log2("amt")
    baseline = F.try_divide(F.col("all_sizes") - log_amount, F.col("n_sizes") - 1)
    log_ratio = F.greatest(
        log_amount - F.coalesce(baseline, log_amount - _NO_BASELINE_LOG2_RATIO),
        F.lit(0.0),
    )
    shrinkage_factor = F.col("n_others") / (F.col("n_others") + _PRIOR_WEIGHT)
    return log_ratio * shrinkage_factor

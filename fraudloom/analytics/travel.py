"""Visit pairs and route statistics for city-hop alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    elapsed_seconds,
    follows_within,
    time_bucket,
)
from fraudloom.operators.joins import lookup, union_by_name
from fraudloom.operators.sequences import filter_slots_with_variation
from fraudloom.rules.city_hop import is_visit
from fraudloom.storage.scratch import materialize

_DEPARTURE_KEY = ["passport", "slot", "earlier_city"]
_EARLIER_ALIASES = {"id": "earlier_id", "dt": "earlier_dt", "city": "earlier_city"}
_LATER_ALIASES = {"id": "later_id", "dt": "later_dt", "city": "later_city"}


def find_city_hop_pairs(enriched: DataFrame, limit_seconds: int = HOUR) -> DataFrame:
    """Find all pairs of visits by the same person to different cities within `limit_seconds`.

    The join key includes the departure city, so same-city pairs are never generated and the cost
    scales with the output size.
    """
    visits = _find_candidate_visits(enriched, limit_seconds)
    pairs = lookup(
        _explode_arrivals(visits, limit_seconds),
        visits.withColumnsRenamed(_EARLIER_ALIASES),
        _DEPARTURE_KEY,
        "inner",
        where=follows_within(F.col("earlier_dt"), F.col("later_dt"), limit_seconds),
    )
    gap = elapsed_seconds("earlier_dt", "later_dt").alias("gap_seconds")
    return pairs.select(
        "passport", *_EARLIER_ALIASES.values(), *_LATER_ALIASES.values(), gap
    )


def aggregate_city_hop_routes(
    enriched: DataFrame, limit_seconds: int = HOUR
) -> DataFrame:
    """Compute `find_city_hop_pairs` totals per directed route without enumerating the pairs.

    Arrivals are unioned with the visits to each candidate departure city and ordered by time.
    An arrival's pair count is then the difference of two running counts.
    """
    visits = _find_candidate_visits(enriched, limit_seconds)
    visit_counts = visits.groupBy("passport", "slot", "city", "dt").count()
    departures = visit_counts.withColumnsRenamed(
        {"city": "earlier_city", "count": "n_departed"}
    )
    arrivals = _explode_arrivals(visit_counts, limit_seconds).withColumnRenamed(
        "later_dt", "dt"
    )

    time_window = Window.partitionBy(*_DEPARTURE_KEY).orderBy(F.unix_micros("dt"))
    limit_micros = limit_seconds * MICROS_PER_SECOND
    preceding_frame = time_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = time_window.rangeBetween(
        Window.unboundedPreceding, -limit_micros - 1
    )
    n_departures = F.sum("n_departed")
    n_within_limit = n_departures.over(preceding_frame) - F.zeroifnull(
        n_departures.over(expired_frame)
    )
    last_departure = F.max(F.when(F.isnotnull("n_departed"), F.col("dt"))).over(
        preceding_frame
    )
    return (
        union_by_name([departures, arrivals])
        .withColumn("n_pairs", F.col("count") * n_within_limit)
        .withColumn("gap", elapsed_seconds(last_departure, "dt"))
        .filter(F.col("n_pairs") > 0)
        .groupBy("earlier_city", "later_city")
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            F.count_distinct("passport", "dt").alias("n_arrivals"),
            F.count_distinct("passport").alias("n_passports"),
            F.min("gap").alias("min_gap_seconds"),
        )
    )


def _find_candidate_visits(enriched: DataFrame, limit_seconds: int) -> DataFrame:
    """Return distinct visits that could form a pair, in time buckets of `limit_seconds`."""
    column_aliases = {
        "passport_num": "passport",
        "trans_id": "id",
        "trans_date": "dt",
        "terminal_city": "city",
    }
    visits = materialize(
        enriched.filter(is_visit())
        .select(*column_aliases)
        .withColumnsRenamed(column_aliases)
    )
    bucket = time_bucket("dt", limit_seconds)
    candidates = filter_slots_with_variation(
        visits, ["passport"], bucket, F.col("city")
    )
    return materialize(candidates.distinct()).withColumn("slot", bucket)


def _explode_arrivals(visits: DataFrame, limit_seconds: int) -> DataFrame:
    """Explode each visit into one row per candidate departure city and time bucket."""
    city_time_ranges = visits.groupBy(
        "passport", "slot", F.col("city").alias("earlier_city")
    ).agg(F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    candidate_buckets = F.explode(F.array(F.col("slot") - 1, "slot"))
    later_visits = visits.withColumnsRenamed(_LATER_ALIASES).withColumn(
        "slot", candidate_buckets
    )
    join_condition = (
        (F.col("earlier_city") != F.col("later_city"))
        & (F.col("first_dt") < F.col("later_dt"))
        & (elapsed_seconds("last_dt", "later_dt") <= limit_seconds)
    )
    arrivals = lookup(
        later_visits,
        city_time_ranges,
        ["passport", "slot"],
        "inner",
        where=join_condition,
    )
    return arrivals.drop("first_dt", "last_dt")

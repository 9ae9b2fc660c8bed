"""Client risk indicators: expiring documents, phone or passport changes and shared identifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.functions.clock import DAY, previous_second, seconds_interval
from fraudloom.functions.columns import is_successful, total
from fraudloom.operators.graph import find_nearest_sources, with_component
from fraudloom.operators.joins import lookup
from fraudloom.storage.scratch import materialize

# Sentinel value that clerks enter for a client without a phone.
PLACEHOLDER_PHONE = "+0 000 000-00-00"


def build_expiry_watchlist(
    owners: DataFrame, transactions: DataFrame, as_of: Column, days_ahead: int = 30
) -> DataFrame:
    """List cards whose contract or passport expires soon, with their last successful transaction time."""
    expiry = F.col("expires_at")
    expiry_columns = [
        F.col("valid_to").alias("contract"),
        F.col("passport_valid_to").alias("passport"),
    ]
    last_successes = (
        transactions.filter(is_successful())
        .groupBy("card_num")
        .agg(F.max("trans_date").alias("last_success"))
    )
    return (
        owners.unpivot(
            ["card_num", "fio", "phone"], expiry_columns, "document", "expires_at"
        )
        .filter(
            (expiry >= as_of) & (expiry < as_of + seconds_interval(days_ahead * DAY))
        )
        .join(last_successes, "card_num", "left")
        .select("card_num", "document", "expires_at", "fio", "phone", "last_success")
    )


def find_shared_passports(clients: DataFrame, owners: DataFrame) -> DataFrame:
    """Find passports shared by multiple client records, which the rules treat as one person."""
    identity = F.struct("last_name", "first_name", "patronymic", "date_of_birth")
    card_counts = owners.groupBy("passport_num").agg(F.count("*").alias("n_cards"))
    return (
        clients.dropna(subset="passport_num")
        .groupBy("passport_num")
        .agg(
            F.count("*").alias("n_clients"),
            F.min("client_id").alias("first_client"),
            F.count_distinct(identity).alias("n_identities"),
        )
        .filter(F.col("n_clients") > 1)
        .join(card_counts, "passport_num", "left")
        .fillna({"n_cards": 0})
    )


def compute_spend_after_changes(
    history: DataFrame, transactions: DataFrame, days: int = 2
) -> DataFrame:
    """Compute each client's spend in the days after a phone or passport change.

    The history must track changes to and from null. Its versions start at midnight, so spend is
    pre-aggregated by client and day before the join to the changes.
    """
    client_window = Window.partitionBy("client_id").orderBy("effective_from")
    start = F.col("effective_from")

    def has_changed(column: str) -> Column:
        return ~F.col(column).eqNullSafe(F.lag(column).over(client_window))

    changes = (
        history.select(
            "client_id",
            start.alias("changed_at"),
            has_changed("phone").alias("phone_changed"),
            has_changed("passport_num").alias("passport_changed"),
            (F.lag("effective_to").over(client_window) == previous_second(start)).alias(
                "follows"
            ),
        )
        .filter(F.col("follows") & (F.col("phone_changed") | F.col("passport_changed")))
        .drop("follows")
    )
    daily_spend = (
        transactions.filter(is_successful())
        .groupBy(
            F.col("client").alias("client_id"), F.to_date("trans_date").alias("day")
        )
        .agg(F.count("*").alias("n"), F.sum("amt").alias("amt"))
    )
    first_day = F.to_date("changed_at")
    return (
        changes.withColumn(
            "day", F.explode(F.sequence(first_day, F.date_add(first_day, days - 1)))
        )
        .join(daily_spend, ["client_id", "day"], "left")
        .groupBy(changes.columns)
        .agg(
            F.zeroifnull(F.sum("n")).alias("n_transactions"),
            total("amt").alias("total_amt"),
        )
    )


def find_client_rings(client_records: DataFrame) -> DataFrame:
    """Group clients into connected components linked by shared passports or phones."""
    clients = (
        client_records.select(F.col("client_id").alias("node")).dropna().distinct()
    )
    return with_component(clients, _build_identifier_links(client_records)).toDF(
        "client_id", "ring_id", "ring_size"
    )


def compute_distance_to_blacklist(
    client_records: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Count the hops, via shared passports or phones, from each client to the nearest blacklisted one."""
    links = _build_identifier_links(client_records)
    blacklisted_tokens = blacklist.select(
        _token("passport", F.col("passport_num")).alias("token")
    ).distinct()
    nearest = find_nearest_sources(
        links, lookup(links, blacklisted_tokens, ["token"], "semi")
    )
    return nearest.selectExpr(
        "node AS client_id", "distance", "source AS nearest_listed"
    )


def _token(identifier_type: str, value: Column) -> Column:
    return F.concat(F.lit(f"{identifier_type}:"), value)


def _build_identifier_links(client_records: DataFrame) -> DataFrame:
    """Link each client to all of their past and present passports and non-placeholder phones."""
    tokens = F.array(
        _token("passport", F.col("passport_num")),
        _token("phone", F.nullif(F.col("phone"), F.lit(PLACEHOLDER_PHONE))),
    )
    links = client_records.select(
        F.col("client_id").alias("node"), F.explode(tokens).alias("token")
    )
    return materialize(links.dropna().distinct())

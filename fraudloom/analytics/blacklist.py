"""Passport blacklist screening, retroactive hits and changes between deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudloom.functions.clock import date_array
from fraudloom.functions.columns import null_as_false, is_successful
from fraudloom.operators.batches import batch_dates
from fraudloom.operators.joins import lookup


def screen_transactions(transactions: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Screen every transaction, successful or not, against its owner's distinct blacklist entries."""
    entries = blacklist.select("passport_num", "entry_dt").distinct()
    is_blocked = null_as_false(F.col("trans_date") > F.col("entry_dt")).cast("int")
    return lookup(transactions, entries, ["passport_num"]).select(
        "trans_id",
        "trans_date",
        "passport_num",
        "entry_dt",
        is_blocked.alias("passport_is_blocked"),
    )


def find_retroactive_hits(transactions: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Find successful transactions that only late-arriving blacklist entries would have blocked.

    Only a delivery that lowers a passport's earliest entry date can be the first to block a
    transaction. Such deliveries cover disjoint periods, so a transaction matches at most one.
    """
    entry_dt = F.col("entry_dt")
    trans_date = F.col("trans_date")
    delivery_window = Window.partitionBy("passport_num").orderBy("known_on")
    preceding_window = delivery_window.rowsBetween(Window.unboundedPreceding, -1)
    periods = (
        blacklist.groupBy("passport_num", F.col("batch_date").alias("known_on"))
        .agg(F.min(entry_dt).alias("entry_dt"))
        .withColumn("until", F.min(entry_dt).over(preceding_window))
        .filter(~null_as_false(entry_dt >= F.col("until")))
    )
    in_blocked_period = (entry_dt < trans_date) & ~null_as_false(
        trans_date > F.col("until")
    )
    successes = transactions.filter(is_successful())
    return (
        lookup(successes, periods, ["passport_num"], "inner", where=in_blocked_period)
        .withColumnRenamed("passport_num", "passport")
        .select(
            "trans_id",
            "trans_date",
            "card_num",
            "amt",
            "passport",
            "batch_date",
            "known_on",
        )
        .withColumn("days_late", F.datediff("known_on", "batch_date"))
        .filter(F.col("days_late") > 0)
        .distinct()
    )


def diff_deliveries(blacklist: DataFrame) -> DataFrame:
    """Return the entries added or withdrawn in each delivery relative to the previous one."""
    entry_key = ["passport_num", "entry_dt"]
    delivery_dates = date_array(batch_dates(blacklist))
    delivery_index = F.col("step")
    entry_window = Window.partitionBy(*entry_key).orderBy(delivery_index)
    is_new = ~F.lag(delivery_index).over(entry_window).eqNullSafe(delivery_index - 1)
    is_last = ~F.lead(delivery_index).over(entry_window).eqNullSafe(delivery_index + 1)
    return (
        blacklist.dropna(subset="passport_num")
        .distinct()
        .withColumn(
            "step", F.array_position(delivery_dates, F.col("batch_date")).cast("int")
        )
        .select(
            *entry_key,
            F.when(is_new, F.col("batch_date")).alias("added"),
            F.when(is_last, F.get(delivery_dates, delivery_index)).alias("withdrawn"),
        )
        .unpivot(entry_key, ["added", "withdrawn"], "change_type", "batch_date")
        .dropna(subset="batch_date")
        .select("batch_date", *entry_key, "change_type")
    )

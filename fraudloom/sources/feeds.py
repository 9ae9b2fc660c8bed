"""Parse and validate the three file feeds.

Each parser returns one row per data row, with the feed's columns, `path` and `batch_date`.
Invalid rows also have their raw text in `line` and a rejection `reason`. Columns are mapped by
position regardless of the header, and a malformed row or file never affects another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudloom.functions.columns import any_of
from fraudloom.functions.parsing import parse_amount, parse_serial_time, parse_time
from fraudloom.schemas import (
    BLACKLIST,
    DATE,
    MAX_LENGTHS,
    TERMINALS,
    TEXT,
    TRANSACTIONS,
    Dimension,
    Fact,
    schema,
)
from fraudloom.sources.landing import Landing
from fraudloom.sources.tables import trim_trailing_spaces
from fraudloom.sources.workbook import parse_workbooks

SEPARATOR = ";"
UNREADABLE = "unreadable"
REJECT = schema(path=TEXT, batch_date=DATE, line=TEXT, reason=TEXT)


def read_feed(landing: Landing, feed: Dimension | Fact) -> DataFrame:
    """Parse all of a feed's files in the landing zone."""
    if feed is TRANSACTIONS:
        return parse_transactions(landing.transaction_lines())
    parse = {TERMINALS: parse_terminals, BLACKLIST: parse_blacklist}[feed]
    return parse(parse_workbooks(landing.contents(feed), len(feed.columns)))


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("reason").isNull()).drop("line", "reason")


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid rows, plus one row with a null `line` for each unreadable file."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(REJECT.names)


def split_transactions(lines: DataFrame) -> DataFrame:
    """Split each line into string columns and add `n_fields`. Empty fields become null."""
    col_names = TRANSACTIONS.columns
    split_df = lines.withColumn("fields", F.split("line", SEPARATOR)).select(
        *lines.columns,
        F.size("fields").alias("n_fields"),
        *[
            F.get("fields", position).alias(name)
            for position, name in enumerate(col_names)
        ],
    )
    return trim_trailing_spaces(split_df).replace("", None, subset=col_names)


def parse_transactions(lines: DataFrame) -> DataFrame:
    typed_df = split_transactions(lines).withColumns(
        {
            "date_text": F.col("trans_date"),
            "amount_text": F.col("amt"),
            "trans_date": parse_time(F.col("trans_date")),
            "amt": parse_amount(F.col("amt")),
        }
    )
    reason = (
        F.when(F.col("n_fields") != len(TRANSACTIONS.columns), "field_count")
        .when(F.isnotnull("date_text") & F.isnull("trans_date"), "bad_date")
        .when(F.isnotnull("amount_text") & F.isnull("amt"), "bad_amount")
        .when(_exceeds_max_length(TRANSACTIONS), "too_long")
    )
    return _build_parse_result(typed_df, TRANSACTIONS, F.col("line"), reason)


def parse_terminals(sheets: DataFrame) -> DataFrame:
    typed_df = sheets.withColumns(
        {n: F.get("cells", i) for i, n in enumerate(TERMINALS.columns)}
    )
    reason = F.when(F.isnull("cells"), UNREADABLE).when(
        _exceeds_max_length(TERMINALS), "too_long"
    )
    return _build_parse_result(
        typed_df, TERMINALS, F.array_join("cells", SEPARATOR, ""), reason
    )


def parse_blacklist(sheets: DataFrame) -> DataFrame:
    raw_dt = F.get("cells", 0)
    entry_dt = F.when(F.get("numeric", 0), parse_serial_time(raw_dt)).otherwise(
        parse_time(raw_dt)
    )
    typed_df = sheets.withColumns(
        {"entry_dt": entry_dt, "passport_num": F.get("cells", 1)}
    )
    reason = (
        F.when(F.isnull("cells"), UNREADABLE)
        .when(raw_dt.isNotNull() & F.isnull("entry_dt"), "bad_date")
        .when(_exceeds_max_length(BLACKLIST), "too_long")
    )
    return _build_parse_result(
        typed_df, BLACKLIST, F.array_join("cells", SEPARATOR, ""), reason
    )


def _exceeds_max_length(feed: Dimension | Fact) -> Column:
    return any_of(
        F.length(n) > MAX_LENGTHS[n] for n in feed.columns if n in MAX_LENGTHS
    )


def _build_parse_result(
    typed_df: DataFrame, feed: Dimension | Fact, line: Column, reason: Column
) -> DataFrame:
    # The explode blocks predicate pushdown. Without it, a filter on `reason` would repeat the
    # parsing for every field that it checks, in the task that read the whole file.
    validated_df = typed_df.withColumn("reason", F.explode(F.array(reason)))
    rejected_line = F.when(F.isnotnull("reason"), line).alias("line")
    return validated_df.select(
        *feed.columns, "path", "batch_date", rejected_line, "reason"
    )

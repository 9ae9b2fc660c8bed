from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from fraudloom.functions.parsing import (
    date_in_name,
    parse_amount,
    parse_serial_time,
    parse_time,
)
from tests.support.rows import make_df


def assert_parses(spark, parser, valid: dict, invalid: list):
    expected = valid | dict.fromkeys([*invalid, "", None])
    input_df = make_df(spark, [(text,) for text in expected], "text string")
    assert dict(input_df.select("text", parser(F.col("text"))).collect()) == expected


def test_parses_amounts(spark):
    valid = {
        "1046,40": "1046.40",
        "1046.4": "1046.40",
        "7": "7",
        "0": "0",
        "0,005": "0.01",
        "-0,005": "-0.01",
        "0,004" + "9" * 60: "0",
        "0" * 60 + "12,5": "12.50",
        "9999999999999,994": "9999999999999.99",
    }
    invalid = [
        "9999999999999,995",
        "1" * 14,
        "1,",
        ",5",
        "+1",
        "1e3",
        " 1",
        "1\n",
        "1 000",
        "١",
        "-",
    ]
    assert_parses(
        spark, parse_amount, {k: Decimal(v) for k, v in valid.items()}, invalid
    )


def test_parses_timestamps(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-01-02": datetime(2024, 1, 2),
        "1500-01-01": datetime(1500, 1, 1),
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-2",
        "2024-01-02 24:00:00",
        "2024-01-02 10:00:60",
        "2024-01-02T10:00:00",
        "2024-01-02 10:00",
        "2024-01-02 10:00:00.5",
        "2024-01-02 ",
        "2024-01-02\r",
    ]
    assert_parses(spark, parse_time, valid, invalid)


def test_parses_excel_serial_dates(spark):
    valid = {
        "45292": datetime(2024, 1, 1),
        "45292.5000057": datetime(2024, 1, 1, 12),
        "45292.9999999": datetime(2024, 1, 2),
        "0": datetime(1899, 12, 30),
    }
    assert_parses(
        spark, parse_serial_time, valid, ["3000000", "1e300", "NaN", "Infinity", "soon"]
    )


def test_extracts_dates_from_file_names(spark):
    valid = {
        "transactions_29022024.txt": date(2024, 2, 29),
        "a31122023b01": date(2023, 12, 31),
    }
    invalid = [
        "t_31022024.txt",
        "t_1012024.txt",
        "t_010120245.txt",
        "t_20240102.txt",
        "notes.txt",
    ]
    assert_parses(spark, date_in_name, valid, invalid)

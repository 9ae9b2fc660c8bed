"""Strict parsers for feed strings. Each returns null for invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudloom.functions.clock import DAY
from fraudloom.schemas import AMOUNT

_AMOUNT_PATTERN = r"\A(-?)0*([0-9]{1,13})(?:[,.]([0-9]{1,3})[0-9]*)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)

# Excel serial dates (days since 1899-12-30) for 0001-01-01, 1970-01-01 and 10000-01-01.
_FIRST_SERIAL = -693_593
_UNIX_EPOCH_SERIAL = 25_569
_END_SERIAL = 2_958_466


def parse_amount(text: Column) -> Column:
    """Parse an amount such as `1046,40` or `1046.40`, rounding half away from zero."""
    # Truncate to the three decimals that determine rounding: the cast has limited precision.
    normalized = F.regexp_replace(text, _AMOUNT_PATTERN, "$1$2.$3")
    return F.when(text.rlike(_AMOUNT_PATTERN), normalized.try_cast(AMOUNT))


def parse_time(text: Column) -> Column:
    """Parse a timestamp, accepting only `yyyy-MM-dd HH:mm:ss` or `yyyy-MM-dd` (midnight)."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_serial_time(text: Column) -> Column:
    """Parse a fractional Excel serial date as a timestamp, rounded to the nearest second."""
    seconds = F.round(text.try_cast("double") * DAY)
    in_range = seconds.between(_FIRST_SERIAL * DAY, _END_SERIAL * DAY - 1)
    return F.when(
        in_range, F.timestamp_seconds(seconds.cast("long") - _UNIX_EPOCH_SERIAL * DAY)
    )


def date_in_name(name: Column) -> Column:
    """Parse the first sequence of digits in a file name as a DDMMYYYY date."""
    digits = F.regexp_extract(name, "[0-9]+", 0)
    iso_date = F.regexp_replace(digits, "(..)(..)(....)", "$3-$2-$1")
    return F.when(F.length(digits) == 8, parse_time(iso_date).cast("date"))

"""Lenient parsing of manually entered values. Malformed input becomes null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lower, when

from deskroute.functions.text import strip_whitespace

# Accepted values for a boolean flag, after trimming and lowercasing.
TRUE_VALUES = ("yes", "true", "1")
FALSE_VALUES = ("no", "false", "0")

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_SECONDS_PER_DAY = 86_400


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast only values matching ``pattern``, since Spark's casts also accept padding and many other formats."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_flag(column: str) -> Column:
    """Parse a yes/no column to 1 or 0. Accepts booleans, integers and strings, ignoring case and padding."""
    value = lower(strip_whitespace(col(column).cast("string")))
    return when(value.isin(*FALSE_VALUES), 0).when(value.isin(*TRUE_VALUES), 1)


def parse_timestamp(column: str) -> Column:
    """Parse ``YYYY-MM-DD`` (midnight) or ``YYYY-MM-DD HH:MM:SS`` values as ``timestamp_ntz``."""
    return _cast_if_matches(
        col(column).cast("string"), _TIMESTAMP_PATTERN, "timestamp_ntz"
    )


def parse_integer(text: Column | str) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "long")


def parse_decimal(text: Column | str) -> Column:
    """Parse a number in decimal or scientific notation as a double."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, "double")


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values in a numeric column with null."""
    return when(F.abs(column) < float("inf"), col(column))


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds between NTZ timestamps. Unlike ``timestamp_diff``, ignores DST in the session time zone."""
    return (end - start).cast("long")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return elapsed 24-hour periods, rounded down. Unlike ``datediff``, this does not count date boundaries."""
    return floor(seconds_between(start, end) / _SECONDS_PER_DAY).cast("int")

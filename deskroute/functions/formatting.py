"""Locale-independent display formatting for numbers, names and lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    bround,
    col,
    concat,
    concat_ws,
    format_string,
    initcap,
    lit,
    regexp_extract_all,
    rint,
    signum,
    sort_array,
    transform,
    when,
)

_CASED_LETTERS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"

# Integral doubles in this range are formatted by casting, which is much cheaper than parsing a format string per row.
_PLAIN_NOTATION_RANGE = (1, 10**14)


def no_decimals(number: Column) -> Column:
    """Format a double with no decimal places, rounding half to even (12.5 becomes 12)."""
    rounded = rint(number)
    digits = rounded.try_cast("long").cast("string")
    return when(rounded.between(*_PLAIN_NOTATION_RANGE), digits).otherwise(
        format_string("%.0f", rounded)
    )


def one_decimal(number: Column) -> Column:
    """Format a non-negative double with one decimal place, rounding its exact binary value half to even.

    ``bround`` uses the shortest decimal representation and treats 0.15 as a tie, although that double is slightly
    smaller. Multiplying by 8 and by 2 is exact, so those products recover the rounding error of multiplying by 10.
    """
    tenths = number * 10
    rounding_error = number * 2 - (tenths - number * 8)
    rounded = rint(
        when(tenths % 1 == 0.5, tenths + signum(rounding_error) / 2).otherwise(tenths)
    )
    digits = concat_ws(
        ".",
        *(
            part.try_cast("long").cast("string")
            for part in (rounded / 10, rounded % 10)
        ),
    )
    return when(rounded.between(*_PLAIN_NOTATION_RANGE), digits).otherwise(
        format_string("%.1f", rounded / 10)
    )


def format_percent(ratio: Column | str) -> Column:
    """Format a ratio as a percentage with one decimal, rounding half to even after removing floating-point noise."""
    ratio = col(ratio) if isinstance(ratio, str) else ratio
    return concat(
        bround((ratio * 100).cast("decimal(18,9)"), 1).cast("string"), lit("%")
    )


def title_case(name: Column | str) -> Column:
    """Capitalise each run of cased letters, including those after an apostrophe, hyphen or digit."""
    tokens = regexp_extract_all(
        name, lit(f"[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+"), 0
    )
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def format_sorted_list(values: Column, separator: str = ", ") -> Column:
    """Sort a string array in code-point order and join it with ``separator``."""
    return array_join(sort_array(values), separator)

"""Tests for parsing user-entered values and formatting numbers and names for display."""

import random
from datetime import datetime

from pyspark.sql.functions import col, lit

from deskroute.functions.formatting import (
    no_decimals,
    one_decimal,
    format_percent,
    title_case,
)
from deskroute.functions.values import parse_flag, parse_timestamp, whole_days_between
from tests.support import evaluate_expression


def test_parse_flag_handles_strings_booleans_and_integers(spark):
    string_flags = [" YES", "no", "1", "0", "True\t", "1.0", "maybe", "", None]
    assert evaluate_expression(spark, parse_flag("value"), string_flags) == [
        1,
        0,
        1,
        0,
        1,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, parse_flag("value"), [True, False, None], "boolean"
    ) == [1, 0, None]
    assert evaluate_expression(spark, parse_flag("value"), [1, 0, 2], "int") == [
        1,
        0,
        None,
    ]


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    invalid_values = [
        "tbd",
        "2026-02-30",
        "2026-1-1",
        " 2026-01-01",
        "2026-01-01 24:00:00",
        "0000-01-01",
        None,
    ]
    assert evaluate_expression(spark, parse_timestamp("value"), invalid_values) == [
        None
    ] * len(invalid_values)
    assert evaluate_expression(
        spark, parse_timestamp("value"), ["2026-03-08 02:30:00"]
    ) == [datetime(2026, 3, 8, 2, 30)]


def test_whole_days_between_uses_elapsed_time_not_calendar_days(spark):
    start_time = lit("2026-03-07 23:00:00").cast("timestamp_ntz")
    end_times = [
        "2026-03-08 01:00:00",
        "2026-03-08 23:00:00",
        "2026-03-07 22:00:00",
        "never",
    ]
    assert evaluate_expression(
        spark, whole_days_between(start_time, parse_timestamp("value")), end_times
    ) == [0, 1, -1, None]


def test_rounding_matches_python_float_formatting(spark):
    rng = random.Random(2)
    numbers = (
        [step / 200 for step in range(3000)]
        + [rng.uniform(0, 1e9) for _ in range(200)]
        + [133.25, 1e12]
    )
    for formatter, spec in [(no_decimals, ".0f"), (one_decimal, ".1f")]:
        assert evaluate_expression(
            spark, formatter(col("value")), numbers, "double"
        ) == [format(n, spec) for n in numbers]


def test_percentages_round_ties_to_even(spark):
    ratios = [0.0, 0.7125, 0.7135, 0.92475, 1.0]
    assert evaluate_expression(spark, format_percent("value"), ratios, "double") == [
        "0.0%",
        "71.2%",
        "71.4%",
        "92.5%",
        "100.0%",
    ]


def test_title_case_matches_python_str_title(spark):
    names = ["", "éri d'elm-oak2x", "ASH.BIRCH", "o'o  o", "数ash", "_a_b"]
    assert evaluate_expression(spark, title_case("value"), names) == [
        name.title() for name in names
    ]

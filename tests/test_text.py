"""Tests for tokenization, stemming and term extraction."""

import random

import pytest
from pyspark.sql.functions import col, size, struct

from deskroute.functions import text
from deskroute.functions.stemming import stem
from tests.support import evaluate_expression, get_physical_plan, session_settings

# Examples from Porter's paper, followed by cases for later refinements to the algorithm.
EXPECTED_STEMS = {
    "caresses": "caress",
    "ponies": "poni",
    "cats": "cat",
    "feed": "feed",
    "agreed": "agre",
    "plastered": "plaster",
    "motoring": "motor",
    "sing": "sing",
    "conflated": "conflat",
    "hopping": "hop",
    "falling": "fall",
    "filing": "file",
    "happy": "happi",
    "relational": "relat",
    "conditional": "condit",
    "triplicate": "triplic",
    "hopeful": "hope",
    "goodness": "good",
    "allowance": "allow",
    "adjustment": "adjust",
    "effective": "effect",
    "rate": "rate",
    "controll": "control",
    "dies": "die",
    "dying": "die",
    "skies": "sky",
    "news": "news",
    "proceed": "proceed",
    "additionally": "addit",
    "geology": "geolog",
    "hopefully": "hope",
    "using": "use",
    "delay": "delay",
    "cried": "cri",
}
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


def test_stems_match_published_examples():
    assert {word: stem(word) for word in EXPECTED_STEMS} == EXPECTED_STEMS


def test_stop_word_list_is_complete():
    assert len(set(text.ENGLISH_STOP_WORDS)) == 318


def test_has_text_treats_unicode_whitespace_as_blank(spark):
    blank_values = [None, "", " ", "\t\r\n", NO_BREAK_SPACE, "\N{IDEOGRAPHIC SPACE}"]
    assert not any(evaluate_expression(spark, text.has_text("value"), blank_values))
    assert all(
        evaluate_expression(
            spark, text.has_text("value"), [ZERO_WIDTH_SPACE, "\x1f", " . "]
        )
    )


def test_word_count_splits_on_whitespace_only(spark):
    texts = [
        "",
        " one ",
        f"one{NO_BREAK_SPACE}two\tthree\nfour",
        "one,two",
        f"one{ZERO_WIDTH_SPACE}two",
    ]
    assert evaluate_expression(spark, text.word_count("value"), texts) == [
        0,
        1,
        4,
        1,
        1,
    ]
    assert evaluate_expression(
        spark, text.word_count("value"), ["a\tb\nc\vd\fe\r\n  f\x1fg", None]
    ) == [6, None]


@pytest.mark.parametrize("rows_per_batch", ["1", "10000"])
def test_clean_text(spark, rows_per_batch):
    cases = {
        None: "",
        "the of 123 !!": "",
        "Café2go CRASHES, crashes again": "caf crash crash",
        "systems system": "system",
        "don't re-index": "don index",
    }
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        assert (
            evaluate_expression(spark, text.clean_text("value"), list(cases) * 9)
            == list(cases.values()) * 9
        )


def test_clean_text_matches_stemmed_content_words_without_regexp_in_plan(spark):
    rng = random.Random(6)
    fragments = [
        "the",
        "RUNNING",
        "ies",
        "a",
        "by",
        " ",
        "  ",
        "1",
        "é",
        "İ",
        "\N{KELVIN SIGN}",
        "\N{FIRE}",
        "\0",
        "\n",
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(500)),
    ]
    pairs = evaluate_expression(
        spark,
        struct(text.clean_text("value"), text.extract_content_words("value")),
        texts,
    )
    assert [cleaned for cleaned, _ in pairs] == [
        " ".join(map(stem, words)) for _, words in pairs
    ]
    assert "regexp" not in get_physical_plan(
        spark.range(1).select(text.clean_text(col("id").cast("string")))
    )


def test_clean_text_does_not_truncate_long_input(spark):
    [cleaned] = evaluate_expression(
        spark, text.clean_text("value"), ["the 404 " * 100_000 + "finally crashing"]
    )
    assert cleaned == "final crash"


def test_has_content_word_is_consistent_with_extract_content_words(spark):
    rng = random.Random(3)
    fragments = [
        "the",
        "THE",
        "re",
        "a",
        "n",
        "d",
        "where",
        "by",
        " ",
        " ",
        "1",
        "é",
        "İ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(500)]
    pairs = evaluate_expression(
        spark,
        struct(
            text.has_content_word("value"),
            size(text.extract_content_words("value")) > 0,
        ),
        texts,
    )
    assert {tuple(pair) for pair in pairs} == {(True, True), (False, False)}


def test_bigrams_skip_single_letter_stems(spark):
    terms = evaluate_expression(
        spark,
        text.append_bigrams(text.extract_stems("value")),
        ["", "log", "log i log in"],
    )
    assert terms == [[], ["log"], ["log", "log", "in", "log log", "log in"]]

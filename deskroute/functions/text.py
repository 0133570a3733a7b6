"""Text preprocessing: tokenisation, stemming and term extraction.

Whitespace is defined by the Unicode White_Space property throughout. Spark's ``trim`` only strips the ASCII space.
"""

import re
from collections.abc import Collection
from importlib import resources
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collate,
    concat,
    isnotnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    rlike,
    split,
    substring,
)

from deskroute.functions.stemming import stem_text

MIN_WORD_LENGTH = 3
TITLE_LENGTH = 40

_NON_WHITESPACE = r"\P{IsWhite_Space}"


def _read_word_list(filename: str) -> tuple[str, ...]:
    lines = (
        resources.files(__package__)
        .joinpath(filename)
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return tuple(
        word for line in lines if not line.startswith("#") for word in line.split()
    )


ENGLISH_STOP_WORDS = _read_word_list("english_stop_words.txt")


def has_text(text: Column | str) -> Column:
    """Return false for null, empty or whitespace-only text, and true otherwise."""
    return isnotnull(text) & rlike(text, lit(_NON_WHITESPACE))


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return regexp_extract(text, f"(?s){_NON_WHITESPACE}(.*{_NON_WHITESPACE})?", 0)


def lower_case(text: Column | str) -> Column:
    """Lowercase each code point, regardless of the JVM locale."""
    return collate(lower(collate(text, "UTF8_LCASE")), "UTF8_BINARY")


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(text, lit(f"{_NON_WHITESPACE}+")).cast("long")


def derive_title(description: Column | str) -> Column:
    """Derive a title for an untitled task by truncating its description to ``TITLE_LENGTH`` characters."""
    return substring(description, 1, TITLE_LENGTH)


def tokenize_letters(text: Column | str, min_length: int = 1) -> Column:
    """Lowercase the text and extract maximal runs of a-z as tokens. Null text yields an empty array."""
    return regexp_extract_all(
        lower_case(coalesce(text, lit(""))), lit(f"[a-z]{{{min_length},}}"), 0
    )


def extract_content_words(
    text: Column | str, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Tokenise the text and drop short tokens and stop words, preserving order and duplicates."""
    return F.filter(
        tokenize_letters(text, MIN_WORD_LENGTH), lambda word: ~word.isin(*stop_words)
    )


def _build_alternation_pattern(words: Collection[str]) -> str:
    """Build a regex alternation grouped by first letter, so only words with a matching initial are tried."""
    by_initial = groupby(sorted(words), lambda word: re.escape(word[:1]))
    return "|".join(
        f"{initial}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for initial, group in by_initial
    )


def has_content_word(
    text: Column | str, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Return whether ``extract_content_words`` would find a word. Stops at the first match, so it is a cheap filter."""
    stop_word_pattern = f"(?:{_build_alternation_pattern(stop_words)})(?![a-z])"
    content_word_pattern = (
        f"(?<![a-z])(?=[a-z]{{{MIN_WORD_LENGTH}}})(?!{stop_word_pattern})"
    )
    return isnotnull(text) & lower_case(text).rlike(content_word_pattern)


def clean_text(
    text: Column | str, stop_words: Collection[str] = ENGLISH_STOP_WORDS
) -> Column:
    """Build the classifier input by stemming the content words and joining them with spaces."""
    return stem_text(lower_case(text), MIN_WORD_LENGTH, stop_words)


def extract_stems(cleaned_text: Column | str) -> Column:
    """Split cleaned text into stems, keeping those with at least two characters."""
    return F.filter(split(cleaned_text, " "), lambda stem: length(stem) > 1)


def append_bigrams(stems: Column | str) -> Column:
    """Append the bigrams of a stem array to it, each as two stems joined by a space."""
    # The lookahead captures two stems while the match consumes only one, so bigrams can overlap.
    bigrams = regexp_extract_all(
        array_join(stems, " "), lit("(?=([^ ]++ [^ ]++))[^ ]++ "), 1
    )
    return concat(stems, bigrams)

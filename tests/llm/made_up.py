"""Synthetic documents for the corpus tests."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from deskroute.sources.inputs import create_small_df

_SYLLABLES = "ka ro mi tu sen vor pa ne dru gé öm ña".split()

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "text_key score label row node component kept count words lines line tokens leaf dropped start length ids offset "
    "sequence_id seed position salt owner candidates payload address head first held_out"
).split()

# Null, empty and blank texts, all ASCII whitespace, non-Latin scripts, a duplicate row, and duplicate and null IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "\tTabs\x0band\x0cfeeds\r\nno break  ÉCOLE école 東京 😀 \x00 end \n"),
    (9006, "the same row twice over"),
    (9006, "the same row twice over"),
    (9007, "one id with a first text"),
    (9007, "and with quite another"),
    (None, "a row without any id"),
    (None, None),
    (-5, "a negative id"),
]


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` random synthetic words."""
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text_rows(
    count: int, seed: int = 1, words: tuple[int, int] = (20, 120)
) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return [
        (doc_id, " ".join(generate_words(rng, rng.randint(*words))))
        for doc_id in range(count)
    ]


def generate_long_row(words: int = 60_000) -> tuple[int, str]:
    return 9100, " ".join(generate_words(random.Random(2), words))


def with_conflicting_columns(df):
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra")))


def documents(spark, rows: list[tuple]):
    """Create a multi-partition DataFrame of IDs and texts, with extra columns that collide with internal names."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string").coalesce(3)
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_rows_and_columns_preserved(result_df, expected_rows: list[tuple]) -> None:
    """Assert that a filter's output has exactly the expected IDs and texts and retains all extra columns."""
    assert result_df.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    assert to_multiset(result_df) == to_multiset(
        (*row, *["extra"] * len(COLLIDING_COLUMN_NAMES)) for row in expected_rows
    )

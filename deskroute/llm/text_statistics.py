"""Document-level text statistics, computed per row with built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    inline_outer,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from deskroute.llm.corpus import bind_once, split_words

# Character classes to count, keyed by output column.
_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_stops": "[.!?]",
}
_TRIGRAM_FIELDS = ("first", "second", "third")


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Trigrams are sorted so that duplicates are adjacent."""
    n_trigrams = size(words) - (len(_TRIGRAM_FIELDS) - 1)
    shifted = (
        F.slice(words, offset + 1, n_trigrams).alias(name)
        for offset, name in enumerate(_TRIGRAM_FIELDS)
    )
    sorted_trigrams = sort_array(
        arrays_zip(*shifted, sequence(lit(1), n_trigrams).alias("start"))
    )

    def count_covered_words(trigrams: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            first, second, third = (
                trigrams[index][name] == trigrams[index - 1][name]
                for name in _TRIGRAM_FIELDS
            )
            return first & second & third

        def get_word_positions(index: Column) -> Column:
            return array(
                *(
                    trigrams[index - lag]["start"] + offset
                    for lag in (0, 1)
                    for offset in range(len(_TRIGRAM_FIELDS))
                )
            )

        duplicate_indices = F.filter(
            sequence(lit(1), size(trigrams) - 1), equals_previous
        )
        return size(
            array_distinct(flatten(transform(duplicate_indices, get_word_positions)))
        )

    return when(
        n_trigrams > 1, bind_once(sorted_trigrams, count_covered_words)
    ).otherwise(0)


def compute_text_counts(texts: DataFrame) -> DataFrame:
    """Replace ``text``, which must not be null, with count columns. Words are delimited by ASCII whitespace.

    The counts are ``n_words``, ``n_distinct_words``, ``word_chars`` (code points in words), ``n_repeat_words``,
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (those duplicating an earlier line), ``n_symbols``, ``n_capitals``,
    ``n_digits`` and ``n_stops``.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    counts = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": length(concat_ws("", words)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    } | {
        name: regexp_count(text, lit(pattern))
        for name, pattern in _CHARACTER_CLASSES.items()
    }
    counts_struct = struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    # The inline_outer generator ensures each count is evaluated once, however many downstream predicates reference it.
    tokenized = texts.withColumns(
        {"words": split_words(text), "lines": non_blank_lines}
    )
    return tokenized.select(
        *texts.drop("text").columns, inline_outer(array(counts_struct))
    )


def build_statistic_columns() -> dict[str, Column]:
    """Return named statistic expressions over the output of ``compute_text_counts``. Division by zero yields 0."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "duplicate_line_share": ("n_dup_lines", "n_lines"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "stops_per_word": ("n_stops", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
    }
    ratio_cols = {
        name: coalesce(try_divide(num, denom), lit(0.0))
        for name, (num, denom) in ratios.items()
    }
    return {"n_words": col("n_words").cast("double")} | ratio_cols

"""The Porter stemming algorithm (1980) with its widely used later extensions."""

from collections.abc import Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from deskroute.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Overrides for words that the rules would stem incorrectly.
IRREGULAR_STEMS = {
    "sky": "sky",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "inning": "inning",
    "innings": "inning",
    "outing": "outing",
    "outings": "outing",
    "canning": "canning",
    "cannings": "canning",
    "news": "news",
    "howe": "howe",
    "proceed": "proceed",
    "exceed": "exceed",
    "succeed": "succeed",
}

# Suffix replacements for Porter's steps 2, 3 and 4.
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "fulli": "ful",
}
DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ou ism ate iti ous ive ize".split(),
    "",
)

_STEM_CACHE_SIZE = 200_000

# Maps every byte outside a-z to a space. Safe for UTF-8, where multi-byte characters never contain a-z bytes.
_LETTERS_ONLY = bytes(
    byte if ord("a") <= byte <= ord("z") else ord(" ") for byte in range(256)
)


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to ``v`` and each consonant to ``c``. A y counts as a vowel after a consonant."""
    pattern = []
    for letter in word:
        pattern.append(
            "v"
            if letter in "aeiou" or (letter == "y" and pattern[-1:] == ["c"])
            else "c"
        )
    return "".join(pattern)


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short_syllable(word: str) -> bool:
    """Return whether the word is a single short syllable like "hop" or "us", where a final e is kept or restored."""
    pattern = _consonant_vowel_pattern(word)
    return pattern == "vc" or (
        pattern.count("vc") == 1 and pattern.endswith("cvc") and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, replacements: dict[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix if the remaining stem has a Porter measure of at least ``min_measure``."""
    suffix = max(filter(word.endswith, replacements), key=len, default="")
    base = word.removesuffix(suffix)
    return (
        base + replacements[suffix]
        if suffix and _measure(base) >= min_measure
        else word
    )


def _strip_inflection(word: str) -> str:
    """Remove plural, past-tense and progressive suffixes."""
    word = _replace_suffix(
        word,
        {"sses": "ss", "ies": "ie" if len(word) == 4 else "i", "ss": "ss", "s": ""},
        0,
    )
    if word.endswith("ied"):
        return word[:-1] if len(word) == 4 else word[:-2]
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    base = _replace_suffix(word, {"ed": "", "ing": ""}, 0)
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")) or _is_short_syllable(base):
        return base + "e"
    ends_with_double_consonant = base.endswith(
        base[-1] * 2
    ) and _consonant_vowel_pattern(base).endswith("c")
    return base[:-1] if ends_with_double_consonant and base[-1] not in "lsz" else base


def stem(word: str) -> str:
    """Return the Porter stem of a lowercase word."""
    if word in IRREGULAR_STEMS or len(word) < 3:
        return IRREGULAR_STEMS.get(word, word)
    word = _strip_inflection(word)
    if (
        len(word) > 2
        and word.endswith("y")
        and _consonant_vowel_pattern(word).endswith("cv")
    ):
        word = word[:-1] + "i"
    word = _replace_suffix(word, {"alli": "al"}, 1)
    word = _replace_suffix(
        word, {"ogi": "og"} if word.endswith("logi") else DOUBLE_SUFFIXES, 1
    )
    word = _replace_suffix(word, DERIVED_SUFFIXES, 1)
    word = _replace_suffix(
        word, {"ion": ""} if word.endswith(("sion", "tion")) else RESIDUAL_SUFFIXES, 2
    )
    if word.endswith("e") and not _is_short_syllable(word[:-1]):
        word = _replace_suffix(word, {"e": ""}, 1)
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def _tokenize_letters(texts: pa.Array) -> pa.ListArray:
    _, offsets, data_buffer = texts.buffers()
    letters = pa.py_buffer(bytes(data_buffer or b"").translate(_LETTERS_ONLY))
    cleaned_texts = pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, letters], offset=texts.offset
    )
    return pc.ascii_split_whitespace(cleaned_texts)


def stem_text(
    lowercase_text: Column, min_length: int, stop_words: Collection[str]
) -> Column:
    """Stem the a-z tokens of a text, skipping short tokens and stop words, and join them in order with single spaces.

    Each distinct word is stemmed in Python about once per partition, and Arrow maps the stem to every occurrence.
    Unlike a join with a stem lookup table, this needs no shuffle and is not affected by skew from frequent words.
    """
    stop_word_set = frozenset(stop_words)

    @arrow_udf("string")
    def stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(_STEM_CACHE_SIZE)
        def stem_content_word(word: str) -> str | None:
            return (
                stem(word)
                if len(word) >= min_length and word not in stop_word_set
                else None
            )

        for tokens in map(_tokenize_letters, batches):
            encoded_words = tokens.values.dictionary_encode()
            distinct_words = encoded_words.dictionary.to_numpy(zero_copy_only=False)
            stems = pa.array(map(stem_content_word, distinct_words), pa.string()).take(
                encoded_words.indices
            )
            valid_cumsum = np.append(
                0, np.cumsum(stems.is_valid().to_numpy(zero_copy_only=False))
            )
            yield pc.binary_join(
                pa.ListArray.from_arrays(
                    valid_cumsum[tokens.offsets.to_numpy()], stems.drop_null()
                ),
                " ",
            )

    return stem_batches(coalesce(lowercase_text, lit("")))

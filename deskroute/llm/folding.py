"""Folding the disguises of a word (case, look-alike letters, digits for letters) back to plain spelling."""

import re
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np

# Cyrillic and Greek letters, and the Latin letters they look like.
_HOMOGLYPHS = dict(
    zip("аеорсухіјѕԁкмнтвαβεικνορτυχ", "aeopcyxijsdkmhtbabeikvoptux", strict=True)
)
_CAPITAL_HOMOGLYPHS = dict(zip("ΖΗΜΝΥ", "zhmny", strict=True))

# Digits and signs that stand for letters. Those that may be either i or l all become the digit 1.
I_OR_L = "1"
_LEETSPEAK_TABLE = str.maketrans("0345789@$!|", "oeastbgas" + 2 * I_OR_L)
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!|]+")

_INVISIBLE, _SPACE = 0, ord(" ")
# The two planes that hold the alphabets and the styled mathematical letters. Later characters separate words.
_NUM_CODE_POINTS = 0x20000


def strip_accent(letter: str) -> str:
    """The base letter of an accented Latin letter; any other character as it is."""
    base = unicodedata.normalize("NFD", letter)[0]
    return base if base.isascii() else letter


def _fold_character(character: str) -> int:
    if unicodedata.category(character) in ("Cf", "Mn", "Mc", "Me"):
        return _INVISIBLE
    plain = unicodedata.normalize("NFKC", character)
    plain = plain if len(plain) == 1 else character
    plain = _CAPITAL_HOMOGLYPHS.get(plain, plain).lower()[0]
    return ord(_HOMOGLYPHS.get(plain, plain)) if plain.isalnum() else _SPACE


def _decode_leetspeak(run: re.Match) -> str:
    """Read digits and signs as letters where they touch a word, but leave numbers and closing punctuation."""
    text, signs = run.string, run[0]
    follows = text[run.start() - 1].isalpha()
    precedes = text[run.end()].isalpha()
    if not follows and not precedes:
        return signs
    start = 0 if follows else len(signs) - len(signs.lstrip("@!|"))
    end = len(signs) if precedes else len(signs.rstrip("@$!|"))
    return signs[:start] + signs[start:end].translate(_LEETSPEAK_TABLE) + signs[end:]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class TextNormalizer(NamedTuple):
    """Folds texts through two tables by code point, which travel with the tasks."""

    letters: np.ndarray
    outlines: np.ndarray

    def fold(self, text: str) -> str:
        """The text's words in plain lower case, with one space before, between and after them. Accents stay."""
        text = _LEETSPEAK_PATTERN.sub(
            _decode_leetspeak, f" {unicodedata.normalize('NFC', text)} "
        )
        codes = self.letters.take(_to_code_points(text), mode="clip")
        codes = codes if codes.all() else codes[codes != _INVISIBLE]
        kept = codes != _SPACE
        kept[1:] |= codes[:-1] != _SPACE
        kept[0] = True
        return codes[kept].tobytes().decode("utf-32-le")

    def outline(self, folded: str) -> str:
        """A folded text of the same length without accents and with i, l and 1 alike, in which to search."""
        return self.outlines.take(_to_code_points(folded)).tobytes().decode("utf-32-le")


@cache
def standard_folding() -> TextNormalizer:
    """The tables, built once from Unicode's data."""
    letters = np.array(
        [_fold_character(chr(code)) for code in range(_NUM_CODE_POINTS)], "<u4"
    )
    outlines = np.array(
        [ord(strip_accent(chr(code))) for code in range(_NUM_CODE_POINTS)], "<u4"
    )
    outlines[np.isin(outlines, [ord("l"), ord(I_OR_L)])] = ord("i")
    return TextNormalizer(letters, outlines)

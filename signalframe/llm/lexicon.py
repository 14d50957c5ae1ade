"""Lexicon matching for text that may be obfuscated with homoglyphs, leetspeak or invisible characters."""

import unicodedata
from collections.abc import Iterable, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np

from signalframe.llm.text import build_alphabet, to_code_points

# Maps each Latin letter to the Cyrillic and Greek letters that resemble it in either lowercase or uppercase.
_HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "сς",
    "d": "ԁ",
    "e": "еε",
    "h": "нһ",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Leetspeak substitutions: digits and symbols used in place of letters.
_DIGIT_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
_SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i"}

# The soft hyphen, combining marks left over after NFKC composition, and zero-width characters.
_INVISIBLE_CODE_POINTS = [
    0xAD,
    *range(0x300, 0x370),
    *range(0x200B, 0x2010),
    0x2060,
    0xFEFF,
]

_SPACE, _SIGN, _DIGIT, _LETTER = range(4)


def normalize_texts(texts: Sequence[str]) -> list[str]:
    """Normalize each text to lowercase, deobfuscated words with a single space before, between and after them.

    Digits are decoded as letters only in words that contain letters, and symbols only when more of the word follows.
    This preserves numbers and keeps a trailing exclamation mark as a word boundary.
    """
    code_points, text_offsets = to_code_points(
        [unicodedata.normalize("NFKC", text).lower() for text in texts]
    )
    code_points, text_offsets = _drop_code_points(
        code_points,
        text_offsets,
        np.isin(code_points, _INVISIBLE_CODE_POINTS, kind="table"),
    )
    alphabet = build_alphabet(code_points)
    conditions = (
        np.strings.isalpha(alphabet),
        np.strings.isalnum(alphabet),
        np.isin(alphabet, list(_SYMBOL_SUBSTITUTIONS)),
    )
    char_classes = np.select(conditions, [_LETTER, _DIGIT, _SIGN], _SPACE).astype(
        np.uint8
    )
    base_table = np.where(char_classes > _SIGN, alphabet, " ")
    for letter, glyphs in _HOMOGLYPHS.items():
        base_table[[ord(glyph) for glyph in glyphs if ord(glyph) < len(base_table)]] = (
            letter
        )
    leet_table = base_table.copy()
    leet_table[[*map(ord, _DIGIT_SUBSTITUTIONS | _SYMBOL_SUBSTITUTIONS)]] = [
        *(_DIGIT_SUBSTITUTIONS | _SYMBOL_SUBSTITUTIONS).values()
    ]

    normalized = base_table.view("<u4").take(code_points)
    leet_positions = _find_leetspeak_positions(char_classes.take(code_points))
    normalized[leet_positions] = leet_table.view("<u4")[code_points[leet_positions]]
    is_extra_space = np.append(
        False, (normalized[1:] == ord(" ")) & (normalized[:-1] == ord(" "))
    )
    is_extra_space[text_offsets[:-1]] = False
    normalized, text_offsets = _drop_code_points(
        normalized, text_offsets, is_extra_space
    )
    joined = normalized.tobytes().decode("utf-32-le")
    return [joined[start:stop] for start, stop in pairwise(text_offsets.tolist())]


def _drop_code_points(
    code_points: np.ndarray, text_offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return code_points[~drop_mask], text_offsets - np.searchsorted(
        np.flatnonzero(drop_mask), text_offsets
    )


def _find_leetspeak_positions(char_classes: np.ndarray) -> np.ndarray:
    """Return the positions of digits and symbols used as letters, based on the characters adjacent to each run."""
    positions = np.flatnonzero((char_classes == _SIGN) | (char_classes == _DIGIT))
    is_run_start = np.diff(positions, prepend=-2) > 1
    is_run_end = np.diff(positions, append=len(char_classes) + 2) > 1
    run_ids = np.cumsum(is_run_start) - 1
    after_letter = (char_classes[positions[is_run_start] - 1] == _LETTER)[run_ids]
    before_letter = (char_classes[positions[is_run_end] + 1] == _LETTER)[run_ids]
    is_digit = char_classes[positions] == _DIGIT
    cumulative_digits = np.cumsum(is_digit)
    return positions[
        before_letter
        | (
            after_letter
            & (is_digit | (cumulative_digits < cumulative_digits[is_run_end][run_ids]))
        )
    ]


class TermMatcher:
    """Aho-Corasick matcher that finds terms in normalized text, skipping matches inside an exception phrase.

    Terms and exceptions match whole words, unless a trailing ``*`` makes them a prefix match. The letters i and l are
    treated as equivalent because they share the same leetspeak substitutions.
    """

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()):
        self._automaton = ahocorasick.Automaton()
        for index, phrase in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            pattern = normalize_texts([phrase])[0].replace("l", "i")
            pattern = pattern.rstrip() if phrase.endswith("*") else pattern
            if pattern.strip():
                self._automaton.add_word(pattern, (index, len(pattern)))
        self._automaton.make_automaton()

    def find(self, normalized_text: str) -> list[int]:
        """Return the term index of each match in ``normalized_text``."""
        matches = (
            list(self._automaton.iter(normalized_text.replace("l", "i")))
            if len(self._automaton)
            else []
        )
        term_indices, exception_end = [], -1
        sorted_matches = sorted(
            (end - length, index is not None, end, index)
            for end, (index, length) in matches
        )
        for _, is_term, end, index in sorted_matches:
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                term_indices.append(index)
        return term_indices

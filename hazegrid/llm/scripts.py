"""Vectorized tokenization of texts into single-script words and their character n-grams."""

import unicodedata
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Unicode script ranges, each given by its first code point. Letters in unlisted scripts map to "Other".
SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0700, "Other"),
    (0x0750, "Arabic"),
    (0x0780, "Other"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"),
    (0x0E00, "Thai"),
    (0x0E80, "Lao"),
    (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "Other"),
    (0x1780, "Khmer"),
    (0x1800, "Other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "Other"),
    (0x3000, "Han"),
    (0x3040, "Kana"),
    (0x3100, "Other"),
    (0x3400, "Han"),
    (0xA000, "Other"),
    (0xAC00, "Hangul"),
    (0xD800, "Other"),
    (0xF900, "Han"),
    (0xFB00, "Latin"),
    (0xFB10, "Other"),
    (0xFB50, "Arabic"),
    (0xFF00, "Latin"),
    (0xFF66, "Kana"),
    (0xFFA0, "Other"),
    (0x20000, "Han"),
)

# Script ids are indices into this tuple. Id 0 is reserved for non-letters.
SCRIPTS = ("", *dict.fromkeys(name for _, name in SCRIPT_RANGES))

# Large odd constants for multiplicative hashing, one per trigram position.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)

_COMBINING_MARK = len(SCRIPTS)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts.

    A word is a run of letters in one script, including their combining marks. Positions are code point offsets
    into the concatenated texts, with a space before each text.
    """

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        """Tokenize the texts. ``letters`` holds lowercased code points within words, and 0 elsewhere."""
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        script_table, lowercase_table = _character_tables(code_points)
        scripts = script_table.take(code_points)
        if _COMBINING_MARK in script_table:
            base_positions = np.where(
                scripts == _COMBINING_MARK, 0, np.arange(len(scripts))
            )
            scripts = scripts[np.maximum.accumulate(base_positions)]
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        starts = boundaries[scripts[boundaries] > 0]
        ends = boundaries[scripts[boundaries - 1] > 0]
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(
            lowercase_table.take(code_points) * (scripts > 0),
            starts,
            ends,
            scripts[starts],
            text_starts,
        )

    def first_words(self) -> np.ndarray:
        """Return the word offset of each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    def grams(self, hash_bits: int) -> np.ndarray:
        """Return the unigram and centred trigram hash buckets at each position. Bucket 0 is for non-letters."""
        unigrams = self.letters * _MULTIPLIERS[0]
        trigrams = unigrams + np.uint32(1)
        trigrams[1:] += self.letters[:-1] * _MULTIPLIERS[1]
        trigrams[:-1] += self.letters[1:] * _MULTIPLIERS[2]
        trigrams *= _MULTIPLIERS[0]
        buckets = np.maximum(
            np.stack([unigrams, trigrams]) >> np.uint32(32 - hash_bits), np.uint32(1)
        )
        return buckets * (self.letters > 0)


def _character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build script id and lowercase lookup tables, populated only for the given code points."""
    present = np.zeros(int(code_points.max()) + 1, bool)
    present[code_points] = True
    script_table = np.zeros(len(present), np.uint8)
    lowercase_table = np.zeros(len(present), np.uint32)
    for code_point in np.flatnonzero(present).tolist():
        character = chr(code_point)
        lowercase_table[code_point] = ord(character.lower()[0])
        if character.isalpha():
            _, name = SCRIPT_RANGES[
                bisect_right(SCRIPT_RANGES, code_point, key=lambda entry: entry[0]) - 1
            ]
            script_table[code_point] = SCRIPTS.index(name)
        elif unicodedata.category(character).startswith("M"):
            script_table[code_point] = _COMBINING_MARK
    return script_table, lowercase_table

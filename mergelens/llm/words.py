"""Vectorised character mapping, tokenisation and hashing for batches of text."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from mergelens.llm.batches import lengths_to_offsets

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Kana and the common Han ideographs, which are written without spaces.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


class CharacterTable:
    """A lazy lookup table that applies a character-to-integer function to arrays, caching each character's result."""

    _UNSEEN = 0xFFFFFFFF

    def __init__(self, map_char: Callable[[str], int]):
        self._rule = map_char
        self._table = np.empty(0, np.uint32)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        if (pad_width := int(codes.max(initial=0)) + 1 - len(self._table)) > 0:
            self._table = np.pad(
                self._table, (0, pad_width), constant_values=self._UNSEEN
            )
        mapped = self._table.take(codes)
        if mapped.max(initial=0) < self._UNSEEN:
            return mapped
        for code in np.unique(codes[mapped == self._UNSEEN]).tolist():
            self._table[code] = self._rule(chr(code))
        return self._table.take(codes)


def build_lowercase_table(categories: str) -> CharacterTable:
    """Build a table that lowercases characters in the given major Unicode categories and maps the rest to 0."""
    return CharacterTable(
        lambda char: ord(char.lower()[0])
        * (unicodedata.category(char)[0] in categories)
    )


_WORD_CHARACTERS = build_lowercase_table("LMN")


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides, and return the concatenated code points and per-text offsets."""
    padded = "".join([f" {text} " for text in texts])
    codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    return codes, lengths_to_offsets([len(text) + 2 for text in texts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Permute 64-bit values so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def powers(base: int, count: int) -> np.ndarray:
    """Return ``base`` raised to the powers 1 through ``count``, modulo 2**64."""
    return np.cumprod(np.full(count, base, np.uint64))


class RollingHash:
    """Computes the Karp-Rabin hash of any slice of a sequence in constant time, using prefix sums."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(HASH_BASE, len(values)), out=self._sums[1:])
        self._shifts = powers(pow(HASH_BASE, -1, 2**64), len(values))

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the hash of each slice ``[start, stop)``. Equal slices have the same hash regardless of position."""
        return (self._sums[stops] - self._sums[starts]) * self._shifts[starts]

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of the given length, indexed by start offset."""
        differences = self._sums[length:] - self._sums[:-length]
        return differences * self._shifts[: len(differences)]


class Words(NamedTuple):
    """A tokenised batch of texts. The words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def split_words(texts: Sequence[str]) -> Words:
    """Return the hash of each lowercased word, with its start and stop code point offsets within its text.

    A word is a run of letters, marks and digits, or a single kana or Han ideograph.
    """
    codes, text_offsets = code_points(texts)
    chars = _WORD_CHARACTERS(codes)
    is_word_char = chars != 0
    is_joinable = is_word_char & (
        (chars < _CJK_CODE_POINTS.start) | (chars >= _CJK_CODE_POINTS.stop)
    )
    is_break = ~(is_joinable[:-1] & is_joinable[1:])
    starts = np.flatnonzero(is_word_char[1:] & is_break) + 1
    stops = np.flatnonzero(is_word_char[:-1] & is_break) + 1
    word_offsets = np.searchsorted(starts, text_offsets)
    text_starts = np.repeat(text_offsets[:-1] + 1, np.diff(word_offsets))
    hashes = mix64(RollingHash(chars).between(starts, stops))
    return Words(hashes, word_offsets, starts - text_starts, stops - text_starts)

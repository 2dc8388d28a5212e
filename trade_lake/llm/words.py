"""Vectorised tokenisation of text batches into hashed words.

An alphabet is a lookup table that maps each code point to a normalised code, or to 0 for word delimiters.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from trade_lake.llm.arrays import lengths_to_offsets, concat_ranges, hash_spans

_WHITE_SPACE = b" \t\n\v\f\r"
_IS_IN_WORD = bytes(byte not in _WHITE_SPACE for byte in range(256))


def all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def whitespace_delimited_alphabet() -> np.ndarray:
    """Build an alphabet that splits words on ASCII whitespace and ignores ASCII case."""
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    alphabet[list(_WHITE_SPACE)] = 0
    return alphabet


def find_word_starts(text: bytes) -> np.ndarray:
    """Return the byte offset of each word in a UTF-8 text, as split by `whitespace_delimited_alphabet`."""
    in_word = np.frombuffer((b" " + text).translate(_IS_IN_WORD), bool)
    return np.flatnonzero(in_word[1:] > in_word[:-1])


def alphanumeric_alphabet() -> np.ndarray:
    """Build a case-insensitive alphabet in which words are runs of Unicode letters and digits."""
    characters = all_characters()
    alphabet = np.where(
        np.char.isalnum(characters), characters.view(np.uint32), np.uint32(0)
    )
    uppercase = np.flatnonzero(np.char.isupper(characters) & (alphabet > 0))
    alphabet[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return alphabet


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. Text `i` has the entries from `bounds[i]` to `bounds[i + 1]`.

    `starts` and `ends` index into `characters`, the code points of all texts; text `i` begins at `origins[i]`.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    characters: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], alphabet: np.ndarray) -> Words:
        characters = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        normalised = alphabet.take(characters)
        in_word = normalised != 0
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(
            hash_spans(normalised, starts, ends),
            starts,
            ends,
            starts.searchsorted(offsets),
            characters,
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, widths: int | np.ndarray) -> Windows:
        """Return all word n-grams within each text. `widths` sets n, globally or per text; 0 yields no n-grams."""
        widths = np.broadcast_to(widths, self.counts.shape)
        counts = np.where(widths > 0, np.maximum(self.counts - widths + 1, 0), 0)
        starts = concat_ranges(self.bounds[:-1], counts)
        return Windows(
            hash_spans(self.hashes, starts, starts + np.repeat(widths, counts)),
            starts,
            lengths_to_offsets(counts),
        )


@dataclass(frozen=True)
class Windows:
    """Word n-grams: their hashes, the index of each one's first word, and per-text offsets."""

    hashes: np.ndarray
    firsts: np.ndarray
    bounds: np.ndarray

    def texts_of(self, window_idx: np.ndarray) -> np.ndarray:
        return self.bounds.searchsorted(window_idx, "right") - 1

"""Extract text templates by replacing numbers, names and units with typed slots."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd

from trade_lake.llm.arrays import hash_spans
from trade_lake.llm.words import Words, alphanumeric_alphabet

FIXED, NUMBER, NAME, UNIT = range(4)

# Numbers spelled out in English.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen
"""

# Units of length, weight, volume, time, speed, money and temperature. Each also matches with a plural -s.
UNITS = """
    mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile mg kg milligram gram kilogram kilo ounce oz pound lb ton tonne ml milliliter millilitre liter litre
    cup pint quart gallon second minute hour day week month year mph kph cent dollar euro peso rupee yen degree
"""

# Symbols that are units only after a number.
UNIT_LETTERS = "m g l s h"

# Common English words that are capitalised at the start of a sentence and should not be treated as names.
SENTENCE_OPENERS = """
    a an the this that these those there each every all some no i he she it we you they his her its their if when
    while after before then so and but or as at by for from in of on to with how what which who why where is are was
    were do does did can find calculate compute solve determine suppose given let
"""


class Canonicaliser:
    """Splits texts into alphanumeric words, ignoring case and punctuation, and builds their templates."""

    def __init__(self) -> None:
        self.alphabet = alphanumeric_alphabet()
        kind_by_word = {
            **dict.fromkeys(SENTENCE_OPENERS.split(), FIXED),
            **dict.fromkeys(NUMBER_WORDS.split(), NUMBER),
            **{unit + suffix: UNIT for unit in UNITS.split() for suffix in ("", "s")},
        }
        self.listed_words = pd.Index(self.words(list(kind_by_word)).hashes)
        self.listed_kinds = np.array(list(kind_by_word.values()))
        self.unit_letters = self.words([UNIT_LETTERS]).hashes

    def words(self, texts: list[str]) -> Words:
        return Words.of(texts, self.alphabet)

    def template(self, words: Words) -> tuple[Words, np.ndarray]:
        """Return the template tokens (slots use their kind as the hash) and slot value hashes (0 for non-slots).

        A word starting with a digit is a number, and a capitalised word is a name. Adjacent words of the same
        kind separated by a single character, as in `1,250.50` or `Mary Ann`, are merged into one slot.
        """
        kinds = self._kinds(words)
        continues_slot = np.zeros(len(kinds) + 1, bool)
        continues_slot[1:-1] = (
            (kinds[1:] == kinds[:-1])
            & (kinds[1:] != FIXED)
            & (words.starts[1:] - words.ends[:-1] == 1)
        )
        continues_slot[words.bounds] = False
        boundaries = np.flatnonzero(~continues_slot)
        starts, ends = boundaries[:-1], boundaries[1:]

        hashes = words.hashes[starts]
        value_hashes = np.zeros(len(starts), np.int64)
        slot_idx = np.flatnonzero(kinds[starts])
        hashes[slot_idx] = kinds[starts[slot_idx]]
        value_hashes[slot_idx] = hash_spans(
            words.hashes, starts[slot_idx], ends[slot_idx]
        ).view(np.int64)
        offsets = boundaries.searchsorted(words.bounds)
        tokens = replace(
            words,
            hashes=hashes,
            starts=words.starts[starts],
            ends=words.ends[ends - 1],
            bounds=offsets,
        )
        return tokens, value_hashes

    def _kinds(self, words: Words) -> np.ndarray:
        first_chars = words.characters[words.starts]
        kinds = np.where(self.alphabet[first_chars] != first_chars, NAME, FIXED)
        kinds[np.char.isdigit(first_chars.view("U1"))] = NUMBER
        vocab_idx = self.listed_words.get_indexer(words.hashes)
        kinds[vocab_idx >= 0] = self.listed_kinds[vocab_idx[vocab_idx >= 0]]
        after_number = np.setdiff1d(np.flatnonzero(kinds == NUMBER) + 1, words.bounds)
        kinds[after_number[np.isin(words.hashes[after_number], self.unit_letters)]] = (
            UNIT
        )
        return kinds

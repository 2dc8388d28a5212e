"""Byte-level BPE vocabulary with encoding, decoding, and concatenation of encoded texts."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Sequence
from itertools import chain, count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from trade_lake.llm.arrays import (
    lengths_to_offsets,
    make_list_array,
    concat_ranges,
    find_run_starts,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level pre-tokenizer regex. It splits text into pre-tokens, and merges never cross their boundaries.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A pre-token boundary depends on fewer than this many bytes of context on either side.
PIECE_CONTEXT_BYTES = 32

# Maximum vectorised merge rounds. The rare long pre-token that needs more falls back to a heap-based merge.
VECTORISED_MERGE_ROUNDS = 32

_NO_MERGE = np.iinfo(np.int32).max
_MERGED_TOKEN = -1


class Vocabulary:
    """BPE tokens and merge rules from a tokenizer config in the `tokenizers` library's JSON format.

    Added tokens are recognised in the text. Truncation, padding and post-processing are not applied.
    """

    def __init__(self, description: dict) -> None:
        _validate_byte_level_bpe(description)
        token_to_id = description["model"]["vocab"]
        raw_merges = description["model"]["merges"]
        merges = dict.fromkeys(
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in raw_merges
        )
        self.ranks = {
            token_to_id[left] << 32 | token_to_id[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self.pairs = pd.Index(list(self.ranks), dtype=np.int64)
        self.merged = np.array(
            [token_to_id[left + right] for left, right in merges], np.int64
        )
        self.added = {
            token["content"]: token["id"]
            for token in description.get("added_tokens", [])
        }

        byte_decoder = _build_byte_decoder()
        self.byte_ids = np.array(
            [token_to_id[character] for character in byte_decoder], np.int64
        )
        id_to_bytes = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in token_to_id.items()
            if token not in self.added
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.added.items()
        }
        self.spellings = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )
        self.inside_character = np.array(
            [b"\x80" <= token < b"\xc0" for token in self.spellings.to_pylist()]
        )

        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self.piece_pattern = regex.compile(PRETOKENIZER_PATTERN)
        self.margin = PIECE_CONTEXT_BYTES + max(
            (len(token.encode()) for token in self.added), default=0
        )

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a tokenizer config from `path`, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Give the path of a tokenizer, or set TOKENIZER_DIR.")
        return cls(
            json.loads(
                Path(
                    path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
                ).read_bytes()
            )
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Return the token ids for each text. BPE runs only once per distinct pre-token."""
        pretokenized = [self._pieces(text) for text in texts]
        pretokens = pa.array(
            list(chain.from_iterable(pretokenized)), pa.large_string()
        ).dictionary_encode()
        ids, offsets = self._merge(pretokens.dictionary)
        indices = pretokens.indices.to_numpy()
        lengths = np.diff(offsets)[indices]
        text_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets([len(text_pretokens) for text_pretokens in pretokenized])
        ]
        return make_list_array(
            ids[concat_ranges(offsets[indices], lengths)], text_offsets
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each id list to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        tokens = self.spellings.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        token_lists = make_list_array(
            tokens, lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        )
        texts = pc.binary_join(token_lists, pa.scalar(b"", pa.large_binary()))
        return [text.decode(errors="replace") for text in texts.to_pylist()]

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the token ids of two concatenated texts, given the ids of each.

        A window around the boundary is re-encoded, doubling in size until its first and last `margin` tokens
        are unchanged. The result is exact: pre-tokens depend only on nearby bytes, and a token sequence is the
        encoding of a pre-token if and only if every adjacent pair is the encoding of its own bytes.
        """
        old_ids = np.concatenate([left, right])
        margin = self.margin
        for doublings in count(1):
            start = max(len(left) - (margin << doublings), 0)
            end = min(len(left) + (margin << doublings), len(old_ids))
            while start > 0 and self.inside_character[old_ids[start]]:
                start -= 1
            while end < len(old_ids) and self.inside_character[old_ids[end]]:
                end += 1
            new_ids = (
                self.encode(
                    self.decode(make_list_array(old_ids[start:end], [0, end - start]))
                )
                .flatten()
                .to_numpy()
            )
            left_matches = start == 0 or np.array_equal(
                new_ids[:margin], old_ids[start : start + margin]
            )
            right_matches = end == len(old_ids) or np.array_equal(
                new_ids[-margin:], old_ids[end - margin : end]
            )
            if left_matches and right_matches:
                return np.concatenate([old_ids[:start], new_ids, old_ids[end:]])

    def _pieces(self, text: str) -> list[str]:
        pretokens = []
        for part in self.added_pattern.split(text):
            pretokens += (
                [part]
                if part in self.added
                else self.piece_pattern.findall(part, concurrent=False)
            )
        return pretokens

    def _merge(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the flattened token ids with each pre-token's offsets."""
        pretoken_bytes = pretokens.cast(pa.large_binary()).to_pylist()
        offsets = lengths_to_offsets([len(pretoken) for pretoken in pretoken_bytes])
        ids = self.byte_ids[np.frombuffer(b"".join(pretoken_bytes), np.uint8)]
        for index in pc.indices_nonzero(
            pc.is_in(pretokens, pa.array(self.added, pretokens.type))
        ).to_pylist():
            pretoken_ids = ids[offsets[index] : offsets[index + 1]]
            pretoken_ids[0], pretoken_ids[1:] = (
                self.added[pretoken_bytes[index].decode()],
                _MERGED_TOKEN,
            )
        for positions in self._merge_side_by_side(ids, offsets):
            ids[positions] = self._merge_alone(ids[positions].tolist())
        keep_mask = ids != _MERGED_TOKEN
        return ids[keep_mask].astype(np.int32), lengths_to_offsets(keep_mask)[offsets]

    def _merge_side_by_side(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Run vectorised merge rounds in place and return the token positions of each unfinished pre-token.

        Each round merges all non-overlapping occurrences of every pre-token's lowest-rank pair.
        """
        positions = np.flatnonzero(ids != _MERGED_TOKEN)
        pretoken_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[
            positions
        ]
        ranks, stale = np.empty(len(positions), np.int32), np.ones(len(positions), bool)
        for _ in range(VECTORISED_MERGE_ROUNDS):
            if not len(positions):
                break
            ranks[stale] = _NO_MERGE
            lookup_indices = np.flatnonzero(
                stale[:-1] & (pretoken_indices[:-1] == pretoken_indices[1:])
            )
            pair_ranks = self.pairs.get_indexer(
                ids[positions[lookup_indices]] << 32
                | ids[positions[lookup_indices + 1]]
            )
            ranks[lookup_indices] = np.where(pair_ranks < 0, _NO_MERGE, pair_ranks)

            starts = find_run_starts(pretoken_indices)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts),
                np.diff(starts, append=len(pretoken_indices)),
            )
            active = min_ranks < _NO_MERGE
            pair_starts = _select_non_overlapping(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            ids[positions[pair_starts]], ids[positions[pair_starts + 1]] = (
                self.merged[ranks[pair_starts]],
                _MERGED_TOKEN,
            )
            active[pair_starts + 1] = False
            stale = np.zeros(len(positions), bool)
            stale[pair_starts] = stale[pair_starts - 1] = True
            positions, pretoken_indices, ranks, stale = (
                array[active] for array in (positions, pretoken_indices, ranks, stale)
            )
        return np.split(positions, find_run_starts(pretoken_indices))[1:]

    def _merge_alone(self, ids: list[int]) -> list[int]:
        """Apply BPE merges to a single pre-token using a linked list and a min-heap of candidate pairs."""
        ids = [*ids, _MERGED_TOKEN]
        prev_index = list(range(-1, len(ids)))
        next_index = list(range(1, len(ids) + 1))
        heap = []

        def get_pair_rank(left: int) -> int | None:
            return (
                None
                if ids[left] == _MERGED_TOKEN
                else self.ranks.get(ids[left] << 32 | ids[next_index[left]])
            )

        def push_pairs(positions: Iterable[int]) -> None:
            for position in positions:
                if (rank := get_pair_rank(position)) is not None:
                    heapq.heappush(heap, (rank, position))

        push_pairs(range(len(ids)))
        while heap:
            rank, left = heapq.heappop(heap)
            if rank == get_pair_rank(left):
                right = next_index[left]
                ids[left], ids[right] = int(self.merged[rank]), _MERGED_TOKEN
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_pairs((prev_index[left], left))
        return ids[:-1]


def _select_non_overlapping(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so overlapping pairs merge left to right."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) % 2 == 0]


def _build_byte_decoder() -> dict[str, int]:
    """Map characters to bytes 0-255. Visible Latin-1 bytes keep their code points; the rest use U+0100 onwards."""
    fallback_code_points = count(256)
    return {
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        ): byte
        for byte in range(256)
    }


def _validate_byte_level_bpe(description: dict) -> None:
    model = description["model"]
    pretokenizer = description.get("pre_tokenizer") or {}
    unsupported_options = [
        description.get("normalizer"),
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in description.get("added_tokens", []):
        unsupported_options += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (
        model.get("type") != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported, without a normaliser, prefix space or dropout."
        )

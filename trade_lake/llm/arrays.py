"""NumPy and Arrow helpers for tasks that process many texts concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about 40 bytes per character, so this keeps the working set close to CPU cache size.
TARGET_BATCH_BYTES = 1 << 18

_HASH_BASE = 0x9E3779B97F4A7C15
_SPANS_PER_BATCH = 1 << 13


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TARGET_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about `target_bytes` of `text`. Individual texts are never split."""
    for batch in batches:
        batch_ids = (
            lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // target_bytes
        )
        for start, end in pairwise([*find_run_starts(batch_ids), batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row where any column differs from the previous row."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(np.concatenate([[len(columns[0]) > 0], changes]))


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by 64-bit integer columns, most significant column first.

    Row indices are packed into the low bits of the sort keys, which is several times faster than an indirect sort.
    """
    row_count = len(columns[0])
    order = indices = np.arange(row_count)
    index_bits = row_count.bit_length()
    for column in reversed(columns) if row_count else ():
        values = (column - column.min()).view(np.uint64)
        for shift in range(0, int(values.max()).bit_length(), 64 - index_bits):
            keys = (
                values if order is indices else values[order]
            ) >> shift << index_bits | indices.view(np.uint64)
            keys.sort()
            permutation = keys.view(np.int64) & (1 << index_bits) - 1
            order = permutation if order is indices else order[permutation]
    return order


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def python_values(array: pa.Array) -> list:
    """Convert nested numeric and binary data like `to_pylist`, but column-wise to avoid an Arrow scalar per value."""
    if array.null_count:
        values = iter(python_values(array.drop_null()))
        return [
            next(values) if is_valid else None
            for is_valid in python_values(array.is_valid())
        ]
    if pa.types.is_struct(array.type):
        names = [field.name for field in array.type]
        return [
            dict(zip(names, row)) for row in zip(*map(python_values, array.flatten()))
        ]
    if pa.types.is_list(array.type):
        values, offsets = python_values(array.flatten()), lengths_to_offsets(
            array.value_lengths().to_numpy()
        )
        return [values[start:end] for start, end in pairwise(offsets.tolist())]
    return array.to_numpy(zero_copy_only=False).tolist()


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each `values[start:end]`, in linear total time."""
    powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(powers[:-1] * values, out=prefix_sums[1:])
    inverse_powers = powers[len(values) - starts] * np.uint64(
        pow(_HASH_BASE, -len(values), 1 << 64)
    )
    return splitmix64_finalise(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers
    )


def hash_short_spans(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute the same hashes as `hash_spans` by direct summation, which is faster for a small fixed `width`."""
    weights = [
        np.uint64(pow(_HASH_BASE, offset + 2, 1 << 64)) for offset in range(width)
    ]
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPANS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _SPANS_PER_BATCH)
        hashes[batch_slice] = splitmix64_finalise(
            sum(
                values[offset:][starts[batch_slice]] * weight
                for offset, weight in enumerate(weights)
            )
        )
    return hashes


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))

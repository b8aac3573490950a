"""Ragged arrays (variable-length sequences in one flat NumPy array) and conversions to and from Arrow.

`bounds` always holds the start offset of each sequence, followed by the total length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two finalizer multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)`."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def split_evenly(lengths: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each sequence into one or more near-equal chunks of at most `max_length`.

    Returns each chunk's sequence index and length.
    """
    chunk_counts = np.maximum(-(-lengths // max_length), 1)
    sequence_ids = segment_ids(lengths_to_bounds(chunk_counts))
    return (
        sequence_ids,
        (lengths[sequence_ids] + concat_ranges(0, chunk_counts))
        // chunk_counts[sequence_ids],
    )


def chunk_slices(sizes: np.ndarray, size_limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last element, is below `size_limit`."""
    chunk_starts = np.flatnonzero(
        np.diff(lengths_to_bounds(sizes)[:-1] // size_limit, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def is_new(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def filter_sequences(
    values: np.ndarray, bounds: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter each sequence by `mask`, returning the remaining values and their bounds."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, bounds)


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence, returning the remaining values and their bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = is_new(values)
    is_first[bounds[bounds < len(values)]] = True
    return filter_sequences(values, bounds, is_first)


def ngram_hashes(token_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of `ngram_size` tokens by recursively combining its two, possibly overlapping, halves."""
    if ngram_size == 1:
        return token_hashes
    half_hashes = ngram_hashes(token_hashes, (ngram_size + 1) // 2)
    shift = ngram_size // 2
    return mix64(half_hashes[:-shift] * GOLDEN_RATIO_64 + half_hashes[shift:])


def shingles(
    token_hashes: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each sequence's `ngram_size`-token shingles, in order, with their bounds."""
    counts = np.maximum(np.diff(bounds) - (ngram_size - 1), 0)
    return ngram_hashes(token_hashes, ngram_size)[
        concat_ranges(bounds[:-1], counts)
    ], lengths_to_bounds(counts)


def pad_sequences(
    token_hashes: np.ndarray, bounds: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad non-empty sequences shorter than `ngram_size` so that each yields one shingle."""
    lengths = np.diff(bounds)
    pad_lengths = np.where(lengths > 0, np.maximum(ngram_size - lengths, 0), 0)
    return np.insert(
        token_hashes, np.repeat(bounds[1:], pad_lengths), 0
    ), lengths_to_bounds(lengths + pad_lengths)


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert each sequence to an Arrow list. Spark has no unsigned types, so uint64 is reinterpreted as int64."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert each sequence to an Arrow binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary column to flat values and bounds. Nulls become empty sequences."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize

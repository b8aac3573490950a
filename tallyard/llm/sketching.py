"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, FOCS 2017)."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyard.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    distinct,
    mix64,
    segment_ids,
    pad_sequences,
    shingles,
    to_lists,
)
from tallyard.llm.documents import to_struct_array
from tallyard.llm.words import LOWERCASE_TABLE, WordBatch

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 16


def bands_needed(similarity: float, rows_per_band: int, miss_rate: float) -> int:
    """Return the LSH band count that keeps the false negative rate within `miss_rate` at this Jaccard similarity."""
    if not (0 < similarity <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "a similarity lies above 0 and up to 100%, and a miss rate between 0 and 1"
        )
    collision_prob = similarity**rows_per_band
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def compute_fast_sketches(
    elements: np.ndarray, bounds: np.ndarray, size: int
) -> np.ndarray:
    """Return `size` coordinates per set. Two sets match in each with probability equal to their Jaccard similarity.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from
    the earliest round that fills it. A set is skipped once all its bins are filled, so a large set is
    hashed only once. The last `size` rounds assign all elements to each bin in turn, which
    guarantees that even a single element fills every coordinate.
    """
    sketches = np.full((len(bounds) - 1, size), _EMPTY_BIN)
    seeds = mix64(np.arange(1, 2 * size + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    active_sets = np.arange(len(sketches))
    set_sizes = np.diff(bounds)
    row_offsets = segment_ids(bounds) * size
    for round_index, seed in enumerate(seeds):
        if not len(elements):
            break
        hashes = mix64(elements + seed)
        bins = (
            (hashes % size).view(np.int64) if round_index < size else round_index - size
        )
        values = (hashes >> _ROUND_BITS) | (round_index << (64 - _ROUND_BITS))
        np.minimum.at(sketches.reshape(-1), row_offsets + bins, values)
        has_empty_bin = sketches[active_sets].max(axis=1) == _EMPTY_BIN
        if not has_empty_bin.all():
            element_mask = np.repeat(has_empty_bin, set_sizes)
            active_sets = active_sets[has_empty_bin]
            set_sizes = set_sizes[has_empty_bin]
            elements = elements[element_mask]
            row_offsets = row_offsets[element_mask]
    return sketches


@dataclass(frozen=True)
class Sketcher:
    """Converts texts to word shingle sets and to LSH band keys that bucket similar sets together."""

    shingle_words: int
    bands: int
    rows_per_band: int

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.of(texts, LOWERCASE_TABLE)
        return distinct(
            *shingles(
                *pad_sequences(words.hashes(), words.bounds, self.shingle_words),
                self.shingle_words,
            )
        )

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's full shingle set as 64-bit hashes."""
        return to_lists(*self._sets(texts))

    def summaries(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size, content digest and band keys. An empty set has no band keys."""
        elements, bounds = self._sets(texts)
        set_sizes = np.diff(bounds)
        sketches = compute_fast_sketches(
            elements, bounds, self.bands * self.rows_per_band
        )[set_sizes > 0]
        band_keys = mix64(sketches).reshape(-1, self.rows_per_band).sum(axis=1)
        digests = [
            hashlib.sha256(elements[start:end]).digest()[:16]
            for start, end in pairwise(bounds)
        ]
        return to_struct_array(
            n_shingles=set_sizes,
            digest=digests,
            buckets=to_lists(
                band_keys, lengths_to_bounds((set_sizes > 0) * self.bands)
            ),
        )

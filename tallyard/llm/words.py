"""Split a batch of texts into words and hash them, without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyard.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    from_binary,
    mix64,
    concat_ranges,
    to_binary,
)

SPACE = ord(" ")

# Byte translation tables that map every word separator to a space. Lowercasing only affects A to Z.
VERBATIM_TABLE = re.sub(rb"[\t-\r]", b" ", bytes(range(256)))
LOWERCASE_TABLE = VERBATIM_TABLE.lower()
ALPHANUMERIC_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", LOWERCASE_TABLE)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, indexed from 0 across the whole batch.

    `content` holds their UTF-8 bytes, each word followed by one space. `starts` holds the word
    boundaries as byte offsets into `content`, and `bounds` holds the text boundaries as word indices.
    """

    content: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> WordBatch:
        """Split `texts` into words using one of the translation tables above. A null text has no words."""
        raw_bytes, text_bounds = from_binary(texts)
        content = np.frombuffer(
            np.insert(raw_bytes, text_bounds[1:], SPACE)
            .tobytes()
            .translate(translation_table),
            np.uint8,
        )
        in_word = content != SPACE
        ends = np.flatnonzero(in_word[:-1] > in_word[1:]) + 1
        in_word[ends] = True
        content = content[in_word]
        starts = np.concatenate([[0], np.flatnonzero(content == SPACE) + 1])
        return cls(
            content,
            starts,
            np.searchsorted(ends, text_bounds + np.arange(len(text_bounds))),
        )

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """Length of each word in bytes."""
        return np.diff(self.starts) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over eight-byte blocks."""
        lengths = self.lengths
        block_counts = (lengths + 7) // 8
        block_offsets = 8 * concat_ranges(0, block_counts)
        remaining = np.repeat(lengths, block_counts) - block_offsets
        uint64_view = np.ndarray(
            len(self.content), "<u8", np.pad(self.content, (0, 8)), strides=(1,)
        )
        blocks = (
            uint64_view[np.repeat(self.starts[:-1], block_counts) + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            mix64(mix64(blocks) + remaining.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_bounds(block_counts)[:-1],
        )

    def phrase(self, start: int, end: int) -> np.ndarray:
        """Return the bytes of one or more consecutive words, joined by single spaces."""
        return self.content[self.starts[start] : self.starts[end] - 1]

    def phrases(self, range_starts: np.ndarray, range_ends: np.ndarray) -> pa.Array:
        """Return the `phrase` of each word range as an Arrow string. An empty range gives an empty string."""
        sizes = np.maximum(self.starts[range_ends] - self.starts[range_starts] - 1, 0)
        return to_binary(
            self.content[concat_ranges(self.starts[range_starts], sizes)],
            lengths_to_bounds(sizes),
        ).cast(pa.string())

    def only(self, mask: np.ndarray) -> WordBatch:
        """Return the same texts, filtered to the words where `mask` is true."""
        sizes = np.diff(self.starts)
        return WordBatch(
            self.content[np.repeat(mask, sizes)],
            lengths_to_bounds(sizes[mask]),
            lengths_to_bounds(mask)[self.bounds],
        )

    def texts(self) -> pa.Array:
        """Return each text's words, joined by single spaces."""
        has_words = self.counts > 0
        content = np.delete(self.content, self.starts[self.bounds[1:][has_words]] - 1)
        return to_binary(
            content, self.starts[self.bounds] - lengths_to_bounds(has_words)
        ).cast(pa.string())


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of all texts and the per-text bounds."""
    characters = np.frombuffer(
        from_binary(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return characters, lengths_to_bounds(pc.utf8_length(texts).fill_null(0).to_numpy())

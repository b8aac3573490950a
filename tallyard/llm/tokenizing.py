"""Tokenize whole documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyard.llm.arrays import (
    lengths_to_bounds,
    from_binary,
    segment_ids,
    concat_ranges,
    to_binary,
)
from tallyard.llm.documents import iter_chunks, release_unused_memory, text_chunk_slices
from tallyard.llm.words import SPACE

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each distinct word is encoded once per chunk of this size.
ENCODE_CHUNK_BYTES = 32 << 20

# Bytes that can start a UTF-8 whitespace character or a special token, which also acts as the end of a text.
_MAYBE_WHITESPACE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3, ord("<")]
)

_IS_BREAK, _IS_STOP, _IS_LETTER = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (" \n", ",.;:!?", string.ascii_letters)
)

_WORDS_PER_CALL = 64


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    max_tokens: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Return one row per piece: `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (32-bit little-endian).

    Each text is encoded without adding special tokens, then `end_id` is appended; a null text counts as empty.
    Only documents over `max_tokens` are split, and every piece except the first is full. Each row is
    a document regardless of its id. Empty input returns no rows; other columns are ignored.

    `tokenizer_file` is a `tokenizers` JSON file on the submitting machine. It defaults to
    `DEFAULT_VOCABULARY` in the directory set by the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_tokenize_batches, definition, max_tokens, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Encoder:
    """Tokenizer wrapper that deduplicates words before encoding when this cannot change the token ids.

    A byte-level tokenizer always starts a new token at a space or line feed before a visible character,
    and at punctuation after a letter. Texts are split at these boundaries, and only distinct parts are
    encoded. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_words = _splits_words(json.loads(definition))
        # In a byte-level vocabulary, each character represents one byte.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (slice, token ids, per-text bounds) for each chunk of `texts`."""
        slices = list(text_chunk_slices(texts))
        if not self._splits_words:
            yield from (
                (chunk_slice, *self._each(texts[chunk_slice].fill_null("")))
                for chunk_slice in slices
            )
            return
        words, word_bounds = zip(
            *(_split_into_words(texts[chunk_slice]) for chunk_slice in slices)
        )
        dict_encoded = pa.chunked_array(words).dictionary_encode()
        ids, bounds = self._words(dict_encoded.chunk(0).dictionary)
        for chunk_slice, text_bounds, chunk in zip(
            slices, word_bounds, dict_encoded.chunks, strict=True
        ):
            word_indices = chunk.indices.to_numpy()
            lengths = bounds[word_indices + 1] - bounds[word_indices]
            yield chunk_slice, ids[
                concat_ranges(bounds[word_indices], lengths)
            ], lengths_to_bounds(lengths)[text_bounds]

    def _each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [np.array(encode([text])[0].ids, "<u4") for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_bounds(
            [len(token_ids) for token_ids in ids]
        )

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode multiple words per tokenizer call, then recover word bounds from the tokens' byte lengths."""
        content, bounds = from_binary(words)
        joins_previous = _word_start_mask(content)[bounds[:-1]] & (np.diff(bounds) > 1)
        joins_previous[::_WORDS_PER_CALL] = False
        ids, _ = self._each(
            to_binary(content, bounds[np.append(~joins_previous, True)]).cast(
                pa.string()
            )
        )
        return ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)


def _splits_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_simple_token = [
        re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    ]
    affixes = [
        definition["model"].get(name)
        for name in ("continuing_subword_prefix", "end_of_word_suffix")
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and all(is_simple_token)
        and not any(
            [pre_tokenizer["add_prefix_space"], definition["normalizer"], *affixes]
        )
    )


def _byte_class_mask(class_table: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Compute `class_table[content]` without the cost of upcasting every byte to an index."""
    return np.frombuffer(content.tobytes().translate(class_table.tobytes()), bool)


def _word_start_mask(content: np.ndarray) -> np.ndarray:
    """Flag the offsets, from 0 to the length inclusive, where a space or line feed precedes a visible character."""
    content = np.pad(content, (0, 2))
    return _byte_class_mask(_IS_BREAK, content[:-1]) & ~_byte_class_mask(
        _MAYBE_WHITESPACE, content[1:]
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words, with their leading spaces, and the per-text bounds. An unused empty word is appended."""
    content, bounds = from_binary(texts)
    is_split = _word_start_mask(content)
    is_split[1:-1] |= _byte_class_mask(_IS_LETTER, content[:-1]) & _byte_class_mask(
        _IS_STOP, content[1:]
    )
    # Don't split at a text's last byte, because its lookahead byte belongs to the next text.
    is_split[bounds - 1] = False
    is_split[bounds] = True
    split_points = np.flatnonzero(is_split)
    return to_binary(content, np.append(split_points, len(content))), np.searchsorted(
        split_points, bounds
    )


def _tokenize_batches(
    definition: str, max_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition)
    for docs in iter_chunks(batches, ENCODE_CHUNK_BYTES):
        release_unused_memory()
        for chunk_slice, ids, bounds in encoder.encode(docs["text"]):
            token_counts = np.diff(bounds) + 1
            piece_counts = -(-token_counts // max_tokens)
            doc_indices = segment_ids(lengths_to_bounds(piece_counts))
            piece_indices = concat_ranges(0, piece_counts)
            ends = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
            )
            lengths = np.minimum(ends, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"][chunk_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": to_binary(
                        np.insert(ids, bounds[1:], end_id), lengths_to_bounds(lengths)
                    ),
                }
            )

"""Check the array kernels against plain Python on arbitrary text."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.arrays import distinct, split_evenly, chunk_slices, shingles
from tallyard.llm.words import (
    ALPHANUMERIC_TABLE,
    LOWERCASE_TABLE,
    VERBATIM_TABLE,
    WordBatch,
)

TEXTS = st.lists(
    st.none() | st.text("aAbZ9 \t\n\x0b\x00_.é\xa0漢🙂", max_size=40), max_size=6
)
WORD_PATTERNS = {
    VERBATIM_TABLE: r"[^\x20\x09-\x0D]+",
    LOWERCASE_TABLE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC_TABLE: r"[0-9a-z\x80-\U0010ffff]+",
}


def make_sliced_array(texts):
    return pa.array(["outside the slice", *texts], pa.string())[1:]


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(WORD_PATTERNS)))
def test_tokenization_matches_regex(texts, translation_table):
    normalized = [
        (
            (text or "").encode().lower().decode()
            if translation_table != VERBATIM_TABLE
            else text or ""
        )
        for text in texts
    ]
    expected = [
        re.findall(WORD_PATTERNS[translation_table], text) for text in normalized
    ]
    words = WordBatch.of(make_sliced_array(texts), translation_table)
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.texts().to_pylist() == [" ".join(tokens) for tokens in expected]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, width):
    words = WordBatch.of(make_sliced_array(texts), VERBATIM_TABLE)
    tokenized = [
        re.findall(WORD_PATTERNS[VERBATIM_TABLE], text or "") for text in texts
    ]
    ngrams = [
        tuple(tokens[i : i + width])
        for tokens in tokenized
        for i in range(len(tokens) - width + 1)
    ]
    hashes, bounds = shingles(words.hashes(), words.bounds, width)
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )
    unique_hashes, unique_bounds = distinct(hashes, bounds)
    assert [list(unique_hashes[a:b]) for a, b in pairwise(unique_bounds)] == [
        sorted(set(hashes[a:b])) for a, b in pairwise(bounds)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 50)), st.integers(1, 20))
def test_chunking_and_splitting_are_lossless(sizes, limit):
    sizes = np.array(sizes, np.int64)
    slices = list(chunk_slices(sizes, limit))
    assert [size for chunk in slices for size in sizes[chunk]] == sizes.tolist()
    assert all(sizes[chunk][:-1].sum() < limit for chunk in slices)
    source_indices, lengths = split_evenly(sizes, limit)
    assert (
        np.bincount(source_indices, lengths).tolist() == sizes.tolist()
        and (lengths <= limit).all()
    )

"""Test repeated span removal against brute-force n-gram counting."""

import random
from collections import Counter
from itertools import groupby

import pytest

from tallyard.llm import repeated_spans
from tallyard.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_numbered_rows, random_words
from tests.support import rows


def brute_force_repeated_spans(table, width):
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in table]
    ngram_counts = Counter(
        tuple(words[i : i + width])
        for _, words in tokenized_docs
        for i in range(len(words) - width + 1)
    )
    for doc_id, words in tokenized_docs:
        removal_mask = [False] * len(words)
        for i in range(len(words) - width + 1):
            if ngram_counts[tuple(words[i : i + width])] > 1:
                removal_mask[i : i + width] = [True] * width
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_text = b" ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        ).decode()
        yield doc_id, len(words), sum(removal_mask), [
            {"start": span[0], "end": span[-1] + 1} for span in spans
        ], kept_text


@pytest.mark.parametrize("width", [2, 12, 35])
def test_span_removal_matches_brute_force(spark, as_on_a_cluster, monkeypatch, width):
    monkeypatch.setattr(repeated_spans, "BLOCK_BYTES", 100_000)
    rng = random.Random(width)
    source = random_words("source", 2000)
    excerpts = [
        (rng.randrange(1900), rng.randint(width - 1, width + 30)) for _ in range(60)
    ]
    excerpt_texts = [
        random_words(i, i % 3) + source[i : i + length] + random_words(-i, length % 3)
        for i, length in excerpts
    ]
    low_entropy_texts = [
        rng.choices(["a", "A"], k=rng.randint(0, 60)) for _ in range(100)
    ]
    min_span = random_words("refrain", width)
    short_span = random_words("too short", width - 1)
    boundary_cases = [
        [*min_span, "between", *min_span],
        ["x", *short_span, "y", *short_span],
        short_span,
        short_span,
    ]
    table = [
        *make_numbered_rows(
            [
                *excerpt_texts,
                *low_entropy_texts,
                *boundary_cases,
                *[random_words("copied", 50)] * 100,
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    actual = rows(remove_repeated_spans(documents(spark, table), min_words=width))
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeated_spans(table, width), key=repr
    )


def test_span_matching_ignores_whitespace_differences(spark):
    result_df = remove_repeated_spans(
        documents(spark, [(1, "a b\tc\n\nd e"), (2, " z b c  d")]), min_words=3
    )
    assert sorted(rows(result_df.select("doc_id", "kept_text"))) == [
        (1, "a e"),
        (2, "z"),
    ]


@pytest.mark.parametrize("table", [[], [(1, None)]])
def test_empty_corpus_and_null_text(spark, table):
    assert rows(remove_repeated_spans(documents(spark, table))) == [
        (1, 0, 0, [], "")
    ] * len(table)

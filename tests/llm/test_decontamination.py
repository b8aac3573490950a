"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random
import re

import pytest

from tallyard.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_numbered_rows, random_words
from tests.support import row_multiset, rows

LONG = random_words("long item", 30)
SHORT = random_words("short item", 6)
BENCHMARK_ITEMS = [
    *make_numbered_rows(
        [LONG, SHORT, "Lone", "two-words", "again again again again", " ?! "]
    ),
    (10, " ".join(LONG[15:] + random_words("tail", 5))),
    (10, "second text of an id"),
    (11, None),
    (None, "an item without id"),
]


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(table, min_percent):
    def is_match(item_window, doc_window):
        if min_percent is None:
            return item_window == doc_window
        width = min(len(item_window), 3)
        item_ngrams, doc_ngrams = (
            {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}
            for tokens in (item_window, doc_window)
        )
        return 100 * len(item_ngrams & doc_ngrams) >= min_percent * len(item_ngrams)

    items = [(item_id, tokenize_words(text)) for item_id, text in BENCHMARK_ITEMS]
    item_windows = [
        (item_id, words[i : i + 10])
        for item_id, words in items
        if words
        for i in range(max(len(words) - 9, 1))
    ]
    for doc_id, text in table:
        words, matched_positions, matched_ids = tokenize_words(text), set(), set()
        vocabulary = set(words)
        for item_id, item_window in item_windows:
            if vocabulary.isdisjoint(item_window):
                continue
            for i in range(max(len(words) - len(item_window) + 1, 1)):
                if is_match(item_window, doc_window := words[i : i + len(item_window)]):
                    matched_positions.update(range(i, i + len(doc_window)))
                    matched_ids.add(item_id)
        yield doc_id, len(words), sorted(matched_positions), len(
            matched_positions
        ), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    ("min_percent", "cells"), [(None, 1 << 20), (None, 1), (60, 1 << 20)]
)
def test_contamination_matches_brute_force(spark, as_on_a_cluster, min_percent, cells):
    rng = random.Random(0)
    excerpt_texts = [
        random_words(i, i % 3)
        + LONG[i % 25 : i % 25 + rng.randint(6, 14)]
        + random_words(-i, i % 2)
        for i in range(80)
    ]
    edited_texts = [LONG[:i] + ["changed"] + LONG[i + 1 :] for i in range(0, 30, 4)]
    other_texts = [SHORT, SHORT[:5], SHORT[3:] + SHORT[:5], ", ".join(LONG).upper()]
    other_texts += ["a lone, LONE two words", "An item without ID."]
    table = [
        *make_numbered_rows(
            [
                *excerpt_texts,
                *edited_texts,
                *other_texts,
                "second text of an id",
                "alone",
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    result_df = find_contamination(
        documents(spark, table),
        benchmark(spark, BENCHMARK_ITEMS),
        min_percent=min_percent,
        filter_cells=cells,
    )
    actual = [
        (
            doc_id,
            n_words,
            [i for span in spans for i in range(span["start"], span["end"])],
            n_matched,
            item_ids,
        )
        for doc_id, n_words, spans, n_matched, item_ids in rows(
            result_df.drop("text_key")
        )
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_contamination(table, min_percent), key=repr
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(
        spark,
        [(1, "clean"), (1, "lone"), (None, "clean too"), (None, "so lone"), (2, None)],
    )
    assert row_multiset(
        drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    ) == row_multiset(docs.filter("nvl(text, '') NOT LIKE '%lone'"))


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    result_df = find_contamination(
        documents(spark, [(1, "some words")]), benchmark(spark, [])
    )
    assert rows(result_df.drop("text_key")) == [(1, 2, [], 0, [])]

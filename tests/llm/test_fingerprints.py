"""Test threshold sketches against exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from tallyard.llm.fingerprints import (
    Fingerprinter,
    containment,
    estimate_containment,
    merge_sketches,
    estimate_jaccard,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_numbered_rows, random_words
from tests.support import row_multiset, rows


def shingle_set(text, width=12):
    return {text[i : i + width] for i in range(max(len(text) - width + 1, 1))}


@pytest.mark.parametrize(("scale", "tolerance"), [(1, 1e-12), (32, 0.08)])
def test_estimates_are_accurate_for_very_different_text_lengths(
    spark, scale, tolerance
):
    source_words = random_words("book", 100_000)
    pairs = [
        (source_words[:n_shared] + random_words("own", 2000 - n_shared), reference)
        for n_shared in (0, 700, 2000)
        for reference in (source_words, source_words[:2000])
    ]
    pairs = [(" ".join(query), " ".join(reference)) for query, reference in pairs]
    docs = documents(
        spark,
        make_numbered_rows(query for query, _ in pairs),
        whole=[reference for _, reference in pairs],
    )
    sketches = [
        Fingerprinter(scale=scale).sketch(column) for column in ("text", "whole")
    ]
    for doc_id, containment_score, jaccard in rows(
        docs.select("doc_id", containment(*sketches), estimate_jaccard(*sketches))
    ):
        query, reference = map(shingle_set, pairs[doc_id])
        assert containment_score == pytest.approx(
            len(query & reference) / len(query), abs=tolerance
        )
        assert jaccard == pytest.approx(
            len(query & reference) / len(query | reference), abs=tolerance
        )


def test_sketch_contains_all_hashes_below_threshold(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "ONE\n")])
    fingerprinter = Fingerprinter()
    sketch_columns = [
        Fingerprinter(scale=1).sketch("text"),
        fingerprinter.sketch("text"),
        fingerprinter.scaled_hashes("text"),
    ]
    sketches = rows(
        docs.select("text", *sketch_columns).toDF("text", "full", "sketch", "scaled")
    )
    for text, full_sketch, sketch, scaled_hashes in sketches:
        assert scaled_hashes == [
            value
            for value in full_sketch["hashes"]
            if value < 2**63 // fingerprinter.scale
        ]
        assert (
            sketch["hashes"]
            == full_sketch["hashes"][
                : max(len(scaled_hashes), fingerprinter.min_hashes)
            ]
        )
        assert sketch["hashes"] == [
            value for value in full_sketch["hashes"] if value <= sketch["limit"]
        ]
        assert sketch["fingerprint"] == "".join(
            f"{value:016x}" for value in sketch["hashes"]
        )
        assert bool(sketch["hashes"]) == bool((text or "").strip())
    assert (
        len(
            {
                sketch["fingerprint"]
                for text, _, sketch, _ in sketches
                if text in ("one", "ONE\n")
            }
        )
        == 1
    )


@pytest.mark.parametrize("width", [1, 5, 12])
def test_full_sketch_has_one_hash_per_shingle_regardless_of_adjacent_rows(spark, width):
    table = [*EDGE_CASE_ROWS, *reversed(EDGE_CASE_ROWS)]
    sketch = Fingerprinter(shingle_characters=width, scale=1).sketch("text")
    sketches_df = documents(spark, table).select(
        "text", F.size(sketch["hashes"]), F.md5(sketch["fingerprint"])
    )
    distinct_rows = set(rows(sketches_df))
    assert len(distinct_rows) == len({text for _, text in table})
    for text, size, _ in distinct_rows:
        normalized_text = b" ".join((text or "").encode().lower().split()).decode()
        assert size == len(shingle_set(normalized_text, width) - {""})


def test_jaccard_is_exact_for_short_texts(spark):
    cases = [
        ("yes", "no", 0),
        ("yes", " YES ", 1),
        ("yes", "", 0),
        ("", None, 1),
        ("abcdefghijklmnop", "abcdefghijklmnoz", 4 / 6),
        ("yes", " ".join(random_words("book", 5000)), 0),
    ]
    docs = documents(
        spark,
        make_numbered_rows(case[0] for case in cases),
        other=[case[1] for case in cases],
    )
    sketch = Fingerprinter().sketch
    actual = rows(
        docs.select("doc_id", estimate_jaccard(sketch("text"), sketch("other")))
    )
    assert [jaccard for _, jaccard in sorted(actual)] == [case[2] for case in cases]


def test_document_sketches_merge_into_corpus_sketch(spark, as_on_a_cluster):
    texts = [random_words(seed, 1000) for seed in range(6)]
    corpus = documents(spark, make_numbered_rows(texts[:5]))
    merged_df = merge_sketches(corpus)
    assert row_multiset(merged_df) == row_multiset(
        merge_sketches(corpus, ["doc_id"]).select("hash").distinct()
    )
    queries = documents(
        spark,
        [
            *make_numbered_rows(
                [texts[0], texts[1][:500] + texts[4][:500] + texts[5], texts[5]]
            ),
            (None, None),
        ],
    )
    actual = rows(
        estimate_containment(queries, merged_df)
        .orderBy(F.asc_nulls_last("doc_id"))
        .select("containment")
    )
    assert actual == [(1,), (pytest.approx(0.5, abs=0.08),), (0,), (None,)]


def test_empty_corpus(spark):
    assert (
        estimate_containment(
            documents(spark, []), merge_sketches(documents(spark, []))
        ).count()
        == 0
    )

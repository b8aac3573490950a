"""Test detection of license notices embedded in synthetic text."""

import random
import re

import pytest

from tallyard.llm import licenses
from tallyard.llm.jobs import license_notices
from tallyard.llm.license_templates import TEMPLATES
from tallyard.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_rows,
    random_words,
    stored,
)
from tests.support import to_pandas_df, rows


def test_detects_every_template_at_every_alignment(spark, as_on_a_cluster):
    cases = [
        (name, text, offset)
        for name, texts in TEMPLATES.items()
        for text in texts
        for offset in range(5)
    ]
    table = make_numbered_rows(
        [
            *random_words(text, offset),
            text.upper(),
            *random_words(name, offset % 2 * 20),
        ]
        for name, text, offset in cases
    )
    result_df = scan_licenses(documents(spark, [*table, *EDGE_CASE_ROWS]))
    actual = rows(result_df)
    assert len(actual) == len(table) + len(EDGE_CASE_ROWS)
    assert {doc_id: notices for doc_id, notices in actual if notices} == {
        doc_id: [
            {
                "start": offset,
                "end": offset + len(re.findall(r"\w+", text)),
                "license": name,
                "containment": 1.0,
            }
        ]
        for doc_id, (name, text, offset) in enumerate(cases)
    }


@pytest.mark.parametrize("min_percent", [60, 80])
def test_corrupted_notices_are_matched_by_exact_containment(
    spark, monkeypatch, min_percent
):
    monkeypatch.setattr(licenses, "INDEX_ROWS", 500)
    template_words = random_words("wording", 41)
    rng = random.Random(0)
    copies = [
        [
            word if rng.random() > noise_level / 300 else "other"
            for word in template_words
        ]
        for noise_level in range(100)
    ]
    table = make_numbered_rows(
        random_words(i, i % 7) + copy for i, copy in enumerate(copies)
    )
    templates = {
        "own": [" ".join(template_words)],
        "absent": [" ".join(random_words("absent", 50))],
    }
    actual = rows(
        scan_licenses(documents(spark, table), templates, min_percent=min_percent)
    )
    intact_bigram_counts = [
        sum("other" not in bigram for bigram in zip(copy, copy[1:])) for copy in copies
    ]
    assert {
        doc_id: [notice["containment"] for notice in notices]
        for doc_id, notices in actual
    } == {
        doc_id: [count / 40] * (100 * count >= 40 * min_percent)
        for doc_id, count in enumerate(intact_bigram_counts)
    }


def test_detects_trailing_notices_in_long_documents_with_duplicate_or_null_ids(spark):
    text = " ".join(
        [
            "Under the MIT license.",
            *random_words("filler", 100_000),
            "All rights reserved.",
        ]
    )
    actual = rows(
        scan_licenses(documents(spark, [(1, text), (1, text), (None, text)])).select(
            "notices.start"
        )
    )
    assert actual == [([0, 100_004],)] * 3


def test_empty_corpus_and_invalid_templates(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    for templates in ({}, {"short": ["word"]}):
        with pytest.raises(ValueError):
            scan_licenses(documents(spark, []), templates)


def test_sample_notices_match_license_mentions(spark, sample_dir):
    result_df = to_pandas_df(license_notices(spark, sample_dir)).merge(
        stored(sample_dir)
    )
    patterns = {
        "MIT": "under the MIT License",
        "Apache-2.0": "Apache License, Version 2",
        "CC-BY-NC-4.0": "CC BY-NC 4",
    }
    for name, pattern in patterns.items():
        assert (
            result_df.licenses[result_df.text.str.contains(pattern)]
            .str.contains(name)
            .all()
        )
    assert (
        result_df.text[result_df.n_notices > 0].str.contains("(?i)licen|reserved").all()
    )

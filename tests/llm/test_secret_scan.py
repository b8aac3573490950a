"""Check secret spans against Python's regular expressions. All credentials here are synthetic test data."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tallyard.llm.jobs import secret_findings
from tallyard.llm.secret_scan import (
    redact_secrets,
    samples_from_corpus,
    secret_spans,
    train_randomness_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_numbered_rows, stored
from tests.support import to_pandas_df, rows

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def find_pattern_spans(text):
    spans = [
        {"start": match.start(), "end": match.end(), "kind": kind}
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span["start"])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_randomness_model(
        samples_from_corpus(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )


def test_pattern_spans_and_redaction(spark, model):
    parts = ["token", "Api_Key", "SECRET", "ſecret", " ", ":", "=", "'"]
    parts += ["AKIA", "ABCDEFG", "0123abcd", "🙂", "\n", "zQ7xK9"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(300)]
    texts += [
        "token: secret: abcdefghijklmnop",
        "passwd=elevenchars",
        "passwd=twelve_chars",
    ]
    texts += ["0123456789abcdef " * 50_000, "\ufeff0123456789abcdef\ufeff"]
    scanned_df = documents(spark, [*make_numbered_rows(texts), *EDGE_CASE_ROWS]).select(
        "text",
        secret_spans("text", model).alias("spans"),
        redact_secrets("text", model, marker="\1").alias("redacted"),
    )
    kinds = set()
    for text, spans, redacted in rows(scanned_df):
        assert [
            span for span in spans if span["kind"] != "random"
        ] == find_pattern_spans(text)
        secret_positions = {
            i for span in spans for i in range(span["start"], span["end"])
        }
        masked = "".join(
            "\1" if i in secret_positions else character
            for i, character in enumerate(text or "")
        )
        assert redacted == (text and re.sub("\1+", "\1", masked))
        kinds.update(span["kind"] for span in spans)
    assert kinds == {*PATTERNS, "random"}


def test_randomness_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets
        for _ in range(50)
    ]
    identifiers = [
        "getElementsByClassName",
        "internationalization",
        "MAX_CONNECTION_RETRIES",
        "usr/local/share/applications",
    ]
    identifiers += [
        "read_configuration_file_2",
        "AbstractSingletonProxyFactoryBean",
        "state-of-the-art-results",
    ]
    span_counts = dict(
        rows(
            documents(spark, make_numbered_rows(keys + identifiers)).select(
                "text", F.size(secret_spans("text", model))
            )
        )
    )
    assert sum(span_counts[key] > 0 for key in keys) >= 0.97 * len(keys)
    assert [name for name in identifiers if span_counts[name]] == []


def test_empty_corpus_yields_zero_log_ratios(spark):
    assert not any(
        train_randomness_model(samples_from_corpus(documents(spark, []))).log_ratios
    )


def test_sample_findings_match_patterns_without_false_positives(spark, sample_dir):
    findings_df = secret_findings(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Exchange",
        findings_df._jdf.queryExecution().executedPlan().toString(),
    )
    for row in to_pandas_df(findings_df).merge(stored(sample_dir)).itertuples():
        expected_spans = ",".join(
            "{kind}:{start}:{end}".format(**span)
            for span in find_pattern_spans(row.text)
        )
        assert (row.spans, row.base_sha256) == (
            expected_spans,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert [row.n_assign, row.n_access, row.n_hex] == [
            expected_spans.count(kind) for kind in PATTERNS
        ]

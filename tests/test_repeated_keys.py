"""Tests for the duplicate key audit on tables treated as large."""

import pytest

from tallyard.crosscheck import get_job_sql
from tallyard.operators import sieve
from tallyard.quality.jobs import repeated_keys
from tests.shuffles import (
    LINE_COUNT,
    NAME_BYTES,
    measure_shuffle_bytes,
    make_wide_lines,
)
from tests.support import assert_same_table, query, rows, write_tables

pytestmark = pytest.mark.usefixtures("as_if_large", "as_on_a_cluster")


@pytest.mark.parametrize("words", [1, sieve.WORDS], ids=["overfull", "roomy"])
def test_false_positive_keys_are_not_reported(spark, odd_dir, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    assert_same_table(
        repeated_keys(spark, odd_dir), query(odd_dir, get_job_sql(repeated_keys))
    )


def test_rows_with_unique_keys_are_not_shuffled(spark, tmp_path):
    input_dir = write_tables(tmp_path, {"po_lines": make_wide_lines()})
    duplicates = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: duplicates.extend(rows(repeated_keys(spark, input_dir)))
        )
        < LINE_COUNT * NAME_BYTES / 5
    )
    assert sorted(duplicates) == sorted(
        ("po_lines", f"L{i}", 2, 1, "") for i in range(0, LINE_COUNT, 100)
    )

"""Tests for the orphan key audit on tables treated as large."""

import pytest

from tallyard.crosscheck import get_job_sql
from tallyard.operators import sieve
from tallyard.quality.jobs import dangling_links
from tests.shuffles import measure_max_shuffle_rows
from tests.support import assert_same_table, query, rows, write_tables

pytestmark = pytest.mark.usefixtures("as_if_large", "as_on_a_cluster")


@pytest.mark.parametrize("words", [1, sieve.WORDS], ids=["overfull", "roomy"])
def test_filter_false_positives_are_not_reported_as_near_matches(
    spark, odd_dir, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    assert_same_table(
        dangling_links(spark, odd_dir), query(odd_dir, get_job_sql(dangling_links))
    )


def test_near_match_check_runs_only_on_orphan_keys(spark, tmp_path):
    keys = [f"L{i}" for i in range(2000)]
    receipts = [
        {"receipt_id": key, "po_line_id": key} for key in [*keys, " l7", "gone"]
    ]
    folder = write_tables(
        tmp_path,
        {"po_lines": [{"po_line_id": key} for key in keys], "receipts_qc": receipts},
    )
    orphans_df = dangling_links(spark, folder).drop("link")
    assert measure_max_shuffle_rows(spark, orphans_df.collect) < 20
    assert sorted(rows(orphans_df)) == [(" l7", 1, True), ("gone", 1, False)]

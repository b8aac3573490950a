"""Cross-check corpus jobs that have a SQL equivalent against DuckDB, and test the CLI."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyard.crosscheck import get_job_sql
from tallyard.llm import jobs
from tallyard.llm.__main__ import main
from tests.support import assert_same_table


@pytest.mark.parametrize(
    "job", [jobs.near_duplicates, jobs.repeated_passages, jobs.benchmark_overlaps]
)
def test_job_matches_duckdb(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{sample_dir}/{name}.parquet"))
        expected = connection.sql(get_job_sql(job)).to_arrow_table()
    assert_same_table(job(spark, sample_dir), expected)


def test_cli_saves_job_output(spark, sample_dir, tmp_path):
    main(["document_fingerprints", sample_dir, "--save", str(tmp_path / "out")])
    assert (
        pq.read_table(tmp_path / "out").num_rows
        == pq.read_table(f"{sample_dir}/documents.parquet").num_rows
    )

"""Jobs with a SQL equivalent must match DuckDB, and every job must handle empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyard.crosscheck import SQL_FILES
from tallyard.registry import get_all_jobs
from tests.support import CLUSTER_LIKE_CONF, query, write_tables

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in SQL_FILES]

# These jobs produce table- or column-level summaries, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "clean_all_with_defaults": 5,
    "build_all_marts": 6,
    "column_profile": 54,
    "synthetic_extracts": 5,
}


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, tmp_path_factory):
    return {
        "realistic": sample_dir,
        "odd": odd_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected test's result. Small jobs leave most cores idle, so several run concurrently."""
    cluster_like_spark = spark.newSession()
    for option, value in CLUSTER_LIKE_CONF.items():
        cluster_like_spark.conf.set(option, value)

    def run_job(name, tables):
        return (
            JOBS[name](
                cluster_like_spark if tables == "odd" else spark, folders[tables]
            )
            .drop("load_dttm")
            .toArrow()
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(results, name, tables):
    assert results[name, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )

"""Run independent Spark actions concurrently so that large tables do not block small ones."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run all actions and return their results. On the first failure, cancel the remaining actions and re-raise."""
    if len(actions) <= 1:
        return {name: action() for name, action in actions.items()}
    sc = spark.sparkContext
    job_tag = f"tallyard-{uuid4().hex}"

    def run_with_tag(action: Callable[[], Result]) -> Result:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_with_tag), action)
            for name, action in actions.items()
        }
        try:
            for future in as_completed(futures.values()):
                future.result()
        except BaseException:
            pool.shutdown(wait=False, cancel_futures=True)
            sc.cancelJobsWithTag(job_tag)
            raise
    return {name: future.result() for name, future in futures.items()}

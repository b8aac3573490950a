"""Spark session setup with the recommended settings. The jobs also run in any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on skewed keys are written so that adaptive query execution can split their partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Avoid sorting by the partition column when writing tables with few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Jobs and micro-batches repeat the same stages; these two settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and cluster size come from `spark-submit`."""
    return (
        SparkSession.builder.appName("tallyard")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def parts_unsorted(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent file writers in any session, so writes with few partitions skip the sort."""
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, max(original_value, SETTINGS[config_key], key=int))
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)

"""Shared Spark utilities for the corpus operators.

A document table has an integer `doc_id` and a string `text`. Both are nullable and duplicate rows are
allowed. Other columns, whatever their names, are ignored unless an operator documents otherwise. Texts
are never truncated, so a task needs memory for roughly 50 times the size of its longest text.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.functions.draws import RowRandomGenerator
from tallyard.llm.arrays import chunk_slices
from tallyard.storage.scratch import materialize_with_metrics, release

# Approximate amount of text processed at a time, to bound task memory. A longer document is not split.
CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that empty texts also count toward the chunk limit.
ROW_OVERHEAD_BYTES = 256

# Maximum number of classes a classifier can be trained on.
MAX_LABELS = 1000

# Maximum hash buckets per label. Buckets are sampled whole and together are expected to hold 4x the label's budget.
_SAMPLE_BUCKETS = 256

_STEP_SPARK_CONF = {
    # Without this, shuffle files from completed steps accumulate until the next JVM garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_digest(text: Column | str = "text") -> Column:
    """Return the SHA-256 digest used in place of the text in shuffles. Null is treated as an empty string."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES,
        chunk_bytes,
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their `text` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in text_chunk_slices(batch["text"], chunk_bytes)
    )


def release_unused_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise hold their peak allocation and starve the JVM."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls `kernel` on each chunk of texts. `kernel` must return one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in text_chunk_slices(texts)]
        )
        release_unused_memory()
        return values

    return F.arrow_udf(apply, return_type)


def to_struct_array(**fields: Any) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@contextmanager
def _step_spark_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _STEP_SPARK_CONF}
    try:
        for name, value in _STEP_SPARK_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def store_with_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` like `store`, and also return the values of the named aggregate `metrics`."""
    with _step_spark_conf(df.sparkSession):
        return materialize_with_metrics(df, **metrics)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    return store_with_metrics(df)[0]


def limit_to_budget(df: DataFrame, size: Column, budget: int) -> DataFrame:
    """For each `label`, select buckets in ascending `lot` order while their cumulative size fits in `budget`.

    A single task processes one row for each of a label's buckets, so the bucket count must be bounded.
    """
    bucket_sizes = (
        df.groupBy("label", "lot")
        .agg(F.sum(size).alias("size"))
        .filter(F.col("size") <= budget)
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("label").orderBy("lot"))
    return (
        bucket_sizes.select("label", "lot", cumulative_size.alias("spent"))
        .filter(F.col("spent") <= budget)
        .drop("spent")
    )


def sample_texts(labelled_docs: DataFrame, budget: int) -> DataFrame:
    """Materialize a sample of distinct (`label`, `text`) rows within `budget` bytes, split evenly across labels.

    Texts are sampled whole by their hash, returned as `draw`, so partitioning and duplicates do not affect the result.
    """
    hashed = (
        labelled_docs.select("label", "text")
        .dropna()
        .withColumn("draw", RowRandomGenerator(0, "sample", ("text",)).fraction("draw"))
    )
    size = F.octet_length("text").cast("long") + ROW_OVERHEAD_BYTES
    sizes = store(hashed.select("label", "draw", size.alias("size")).distinct())
    label_totals = sizes.groupBy("label").agg(F.sum("size")).take(MAX_LABELS + 1)
    if len(label_totals) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} labels")
    label_budget = budget // max(len(label_totals), 1)
    fractions = F.create_map(
        *(
            F.lit(value)
            for label, total in label_totals
            for value in (label, min(4 * label_budget / total, 1.0))
        )
    )
    bucket = F.floor(
        F.col("draw")
        / fractions.cast("map<string, double>")[F.col("label")]
        * _SAMPLE_BUCKETS
    )
    selected_buckets = limit_to_budget(
        sizes.withColumn("lot", bucket).filter(F.col("lot") < _SAMPLE_BUCKETS),
        F.col("size"),
        label_budget,
    )
    sample = store(
        hashed.withColumn("lot", bucket)
        .join(F.broadcast(selected_buckets), ["label", "lot"], "semi")
        .distinct()
    )
    release(sizes)
    return sample

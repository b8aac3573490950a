"""Repartitioning and explode helpers that distribute row expansion across tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum number of rows generated from a single chunk of a range.
RANGE_CHUNK_SIZE = 4096

# Rows replicated at most this many times are exploded without a shuffle.
MAX_COPIES_WITHOUT_SHUFFLE = 64

# Bounds on the target row count for a task that generates or formats rows.
MIN_TASK_ROWS, MAX_TASK_ROWS = 10_000, 2_000_000


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks for `row_count` rows: one per core, subject to the rows-per-task bounds."""
    rows_per_task = min(
        max(row_count / spark.sparkContext.defaultParallelism, MIN_TASK_ROWS),
        MAX_TASK_ROWS,
    )
    return max(round(row_count / rows_per_task), 1)


def on_all_cores(stored: DataFrame, key: str) -> DataFrame:
    """Repartition a stored table if it has so few Parquet row groups that most cores would be idle."""
    spark = stored.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if len(stored.inputFiles()) >= num_cores:
        return stored
    nonempty_partitions, row_count = (
        stored.groupBy(F.spark_partition_id())
        .count()
        .agg(F.count("*"), F.sum("count"))
        .first()
    )
    target_partitions = min(task_count(spark, row_count or 0), num_cores)
    return (
        stored.repartition(target_partitions, key)
        if target_partitions > 2 * nonempty_partitions
        else stored
    )


def repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so that AQE does not coalesce partitions based on their pre-explode size."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def explode_range(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode the integers from `first` through `last` into column `name`, distributing long ranges in chunks."""
    chunks = rows.withColumn(
        "_run", F.explode(F.sequence(first, last, F.lit(RANGE_CHUNK_SIZE)))
    )
    chunk_end = F.least(F.col("_run") + (RANGE_CHUNK_SIZE - 1), last)
    return (
        repartition_for_explode(chunks, *chunks.columns)
        .withColumn(name, F.explode(F.sequence("_run", chunk_end)))
        .drop("_run")
    )


def repeat_rows(
    rows: DataFrame,
    count_col: str,
    max_copies: int | None = None,
    *,
    numbered: bool = False,
) -> DataFrame:
    """Replicate each row by the positive count in `count_col`. A small upper bound `max_copies` avoids the shuffle.

    `count_col` is dropped, or replaced with the 1-based copy number if `numbered` is set.
    """
    count = F.col(count_col)
    one = F.lit(1).cast("bigint")
    if max_copies is not None and max_copies <= MAX_COPIES_WITHOUT_SHUFFLE:
        exploded_df = rows.withColumn("_copy", F.explode(F.sequence(one, count))).drop(
            count_col
        )
    else:
        exploded_df = explode_range(rows, one, count, "_copy").drop(count_col)
    return (
        exploded_df.withColumnRenamed("_copy", count_col)
        if numbered
        else exploded_df.drop("_copy")
    )

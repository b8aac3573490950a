"""Exact medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.operators.joins import lookup

# Each histogram bin covers values within about 0.1% of each other.
BINS_PER_LOG_UNIT = 1000


def _find_rank_bin(histogram: DataFrame, key: str, bin_col: str) -> DataFrame:
    """Return the histogram bin containing `rank` for each key, with `rank` made relative to that bin."""
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy(bin_col)
    ) - F.col("count")
    return (
        histogram.withColumn("rank", F.col("rank") - preceding_count)
        .filter("rank BETWEEN 1 AND count")
        .drop("count")
    )


def lower_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return the `value_count` and lower `median` of the positive values for each non-null key.

    A log-scale histogram, with about 40,000 bins for the full range of monetary amounts, locates the
    bin containing the median rank. Only the distinct values in that bin are then sorted.
    """
    binned_df = df.filter(F.isnotnull(key) & (F.col(value_col) > 0)).select(
        key,
        F.col(value_col).alias("median"),
        F.floor(F.log(value_col) * BINS_PER_LOG_UNIT).alias("band"),
    )
    histogram = (
        binned_df.groupBy(key, "band")
        .count()
        .withColumn("value_count", F.sum("count").over(Window.partitionBy(key)))
        .withColumn("rank", F.expr("(value_count + 1) DIV 2"))
    )
    median_bin_df = lookup(
        binned_df, _find_rank_bin(histogram, key, "band"), [key, "band"], "inner"
    )
    value_counts = median_bin_df.groupBy(key, "value_count", "rank", "median").count()
    return _find_rank_bin(value_counts, key, "median").drop("rank")

"""Joins that tolerate key skew on the many side."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of key ranges in a predicate pushed down to a scan.
NUM_KEY_RANGES = 32


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `rows` to `lookup_df` on shared key columns, keeping the plan eligible for AQE skew join handling.

    Spark broadcasts `lookup_df` if it is small enough, and otherwise splits the skewed partitions of
    `rows`. Splitting requires that both sides come directly from a shuffle and that nothing
    downstream reuses the partitioning, which does not hold if `lookup_df` was grouped by the join keys.
    A null-safe comparison partitions differently from the plain keys, which restores both
    conditions. Null keys still do not match unless `match_nulls` is set.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=keys)
    key_aliases = {key: f"_matched_{key}" for key in keys}
    condition = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return rows.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `stored_df` with a null-safe semi join on the single column of `keys_df`.

    `keys_df` is read more than once. Its values are summarised as a few range predicates that Spark pushes
    down to the scan. For files sorted by that column, only the pages that overlap a range are read.
    """
    (key,) = keys_df.columns
    partitions = (
        keys_df.dropna()
        .repartitionByRange(NUM_KEY_RANGES, key)
        .groupBy(F.spark_partition_id())
    )
    range_filters = [
        F.col(key).between(lower, upper)
        for _, lower, upper in partitions.agg(F.min(key), F.max(key)).collect()
    ]
    return lookup(
        stored_df.filter(reduce(or_, range_filters, F.isnull(key))),
        keys_df,
        key,
        "semi",
        match_nulls=True,
    )


def lookup_as_of(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    day: str,
    valid_from: str,
    how: str = "inner",
) -> DataFrame:
    """As-of join each row to its key's version with the latest `valid_from` on or before the row's `day`.

    `versions` must be unique on `key` and `valid_from`. Use a `left` join to keep unmatched rows.
    Versions are forward-filled over the distinct lookup dates, so the sort size per key is
    bounded by the number of dates, regardless of how many rows the key has.
    """
    lookup_dates = rows.select(key, day).dropna().distinct()
    changes = versions.dropna(subset=valid_from).select(
        key,
        F.col(valid_from).alias(day),
        F.struct(*versions.drop(key).columns).alias("_change"),
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(day, F.isnull("_change"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_versions = (
        lookup_dates.unionByName(changes, allowMissingColumns=True)
        .withColumn("_version", F.last("_change", ignorenulls=True).over(fill_window))
        .filter("_change IS NULL AND _version IS NOT NULL")
        .select(key, day, "_version.*")
    )
    return lookup(rows, effective_versions, [key, day], how)

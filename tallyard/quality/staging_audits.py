"""Audits of the raw tables, run before deduplication can mask data quality issues."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.entities import Entity
from tallyard.functions.columns import (
    stable_max_by,
    matching_labels,
    record,
    explode_records,
)
from tallyard.functions.measures import sum_if
from tallyard.operators.joins import lookup
from tallyard.operators.sieve import BloomFilterTable, is_large
from tallyard.storage.scratch import create_local_df


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks for multiple distinct values in a group, counting null as a value."""
    return F.expr(
        f"min({column}) <> max({column}) OR count({column}) NOT IN (0, count(*))"
    )


def find_duplicate_keys(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return each duplicate business key with its row count, distinct row count and differing columns.

    Only the key column is aggregated over the full table. Rows with duplicate keys are filtered within
    their partitions and then grouped by all columns, which spreads a hot key across its distinct rows.
    """
    duplicate_keys = (
        raw_df.groupBy(entity.key).count().filter("count > 1").drop("count")
    )
    if is_large(raw_df):
        candidates, _ = BloomFilterTable(duplicate_keys, entity.key).split(raw_df)
    else:
        candidates = lookup(
            raw_df, duplicate_keys, entity.key, "semi", match_nulls=True
        )
    variants = candidates.groupBy(*entity.columns).count()
    differing_columns = matching_labels(
        {
            column: _has_multiple_values(column)
            for column in entity.columns
            if column != entity.key
        }
    )
    key_stats = variants.groupBy(
        F.lit(entity.name).alias("table_name"), F.col(entity.key).alias("key_value")
    ).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("variant_count"),
        F.array_join(differing_columns, ",").alias("differing_columns"),
    )
    return key_stats.filter("row_count > 1")


def column_profile(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Profile each raw column: null, blank, padded and exact distinct counts, max length and most frequent value.

    Each table is scanned once. To reduce shuffle size, values are pre-aggregated and tagged with
    an integer column index instead of the table and column names.
    """
    spark = next(iter(tables.values())).sparkSession
    table_columns = [
        (entity.name, column) for entity in tables for column in entity.columns
    ]

    def unpivot_table(entity: Entity) -> DataFrame:
        offset = table_columns.index((entity.name, entity.columns[0]))
        exploded = tables[entity].select(
            F.posexplode(F.array(*entity.columns)).alias("column_no", "value")
        )
        return exploded.withColumn("column_no", F.col("column_no") + offset)

    value, trimmed = F.col("value"), F.trim("value")
    frequency = F.when(value.isNotNull(), F.col("count"))
    profiles = (
        reduce(DataFrame.union, map(unpivot_table, tables))
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(value.isNull(), "count").alias("null_count"),
            sum_if(trimmed == "", "count").alias("blank_count"),
            sum_if((trimmed != "") & (trimmed != value), "count").alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            stable_max_by(value, F.coalesce(frequency, F.lit(0))).alias("top_value"),
            F.max(frequency).alias("top_count"),
        )
    )
    indexed_columns = [
        (column_no, *table_column)
        for column_no, table_column in enumerate(table_columns)
    ]
    return (
        create_local_df(
            spark,
            indexed_columns,
            "column_no int, table_name string, column_name string",
        )
        .join(profiles, "column_no", "left")
        .fillna(
            0,
            [
                "row_count",
                "null_count",
                "blank_count",
                "padded_count",
                "distinct_count",
            ],
        )
        .drop("column_no")
    )


def estimate_frequent_values(
    raw_df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values in each of `columns` that occur in at least `min_share` of rows, with estimated counts.

    A single pass builds a fixed-size frequent-items sketch per column. The error is below a quarter of
    `min_share`, so no qualifying value is missed and none below half of `min_share` is reported.
    """
    top_k = F.lit(round(2 / min_share))
    max_items_tracked = F.lit(round(20 / min_share))
    sketches = [
        F.call_function("approx_top_k", F.col(column), top_k, max_items_tracked).alias(
            column
        )
        for column in columns
    ]
    return (
        raw_df.agg(F.count("*").alias("row_count"), *sketches)
        .select(
            "row_count",
            explode_records(
                *(record(column_name=column, items=F.col(column)) for column in columns)
            ),
        )
        .select(
            "row_count",
            "column_name",
            F.inline("items").alias("key_value", "row_estimate"),
        )
        .filter(
            F.isnotnull("key_value")
            & (F.col("row_estimate") >= F.col("row_count") * (0.75 * min_share))
        )
        .drop("row_count")
    )

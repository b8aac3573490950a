"""Deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.entities import Entity
from tallyard.functions.columns import ColumnOrName
from tallyard.operators.sieve import BloomFilterTable, is_large


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key in the given order, with a 1-based row number in `position`.

    Spark applies the limit both before and after the shuffle, so a hot key shuffles at most
    `limit` rows per map task. Null is treated as a regular key value.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_per_key(df, keys, order_by, 1).drop("position")


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(column) for column in columns]


def dedup_order(entity: Entity, columns: Sequence[str]) -> list[Column]:
    """Return the sort order that ranks the record to keep first, using the entity's raw columns in `columns`.

    Versions are compared as strings and sorted descending, nulls first. Ties are broken by the
    columns in ascending order, so the result is deterministic across row orders and task retries.
    """
    version_order = [F.desc_nulls_first(entity.version)] if entity.version else []
    return version_order + ascending_nulls_last(
        [column for column in entity.columns if column in columns]
    )


def deduplicate(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one raw row per business key, comparing values exactly as stored."""
    return first_per_key(raw_df, [entity.key], dedup_order(entity, raw_df.columns))


def deduplicate_stored(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Deduplicate a table that is cheap to rescan. For large tables, only candidate duplicates are sorted."""
    if not is_large(raw_df):
        return deduplicate(raw_df, entity)
    flagged_df = BloomFilterTable.of_repeats(raw_df, entity.key).mark(
        raw_df, "_may_repeat"
    )
    is_candidate = F.col("_may_repeat")
    # The guard prevents predicate pushdown below the Bloom filter, where a later filter would parse discarded rows.
    guarded_cols = {
        column: F.when(~is_candidate, F.col(column))
        for column in raw_df.columns
        if column != entity.key
    }
    unique_df = (
        flagged_df.filter(~is_candidate)
        .withColumns(guarded_cols)
        .select(*raw_df.columns)
    )
    return unique_df.union(
        deduplicate(flagged_df.filter(is_candidate).select(*raw_df.columns), entity)
    )

"""Quarantine rows that would fail strict cleaning, so that the valid rows can still be loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.entities import Entity
from tallyard.functions.parsing import Formats, has_malformed_value, is_malformed
from tallyard.plans.cleaning import parse_columns
from tallyard.storage.warehouse import Layer

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
RELEASED = "released"

# Also accept local date and number formats (31.12.2025 and 1 250,50), with a wider decimal for larger amounts.
LOCAL_FORMATS = Formats(
    dates="yyyy-M-d|dd.MM.yyyy",
    decimal_marks=".,",
    group_marks=" ",
    money_type="decimal(38,6)",
)


def split_malformed(layer: Layer, raw_df: DataFrame, entity: Entity) -> None:
    """Publish each raw row, unchanged, to either the `ACCEPTED` or the `QUARANTINED` table."""
    is_invalid = has_malformed_value(entity)
    with layer.draft() as draft:
        draft.replace_all(
            {
                ACCEPTED: raw_df.filter(~is_invalid),
                QUARANTINED: raw_df.filter(is_invalid),
            }
        )


def find_malformed_values(
    raw_df: DataFrame, entity: Entity, *id_columns: str
) -> DataFrame:
    """Return one row per malformed value, with `id_columns`, `column_name` and `raw_value`."""
    malformed_values = {
        name: F.when(is_malformed(name, entity.kinds[name]), F.col(name))
        for name in entity.typed_columns
    }
    unpivoted = raw_df.withColumns(malformed_values).unpivot(
        id_columns, list(malformed_values), "column_name", "raw_value"
    )
    return unpivoted.dropna(subset="raw_value")


def _malformed_count(entity: Entity, formats: Formats) -> Column:
    return sum(
        is_malformed(name, entity.kinds[name], formats).cast("int")
        for name in entity.typed_columns
    )


def recover_quarantined(
    layer: Layer, quarantined: DataFrame, entity: Entity, formats: Formats
) -> DataFrame:
    """Reparse quarantined rows with more permissive `formats` and publish each to one of two tables.

    Rows that now parse fully go to `RELEASED`, cleaned and typed. The rest stay in `QUARANTINED`, unchanged.
    Return all rows typed, with nulls for unparseable values, plus `malformed_count` and `released`.
    """
    error_count = _malformed_count(entity, formats)
    with layer.draft() as draft:
        tables = draft.replace_all(
            {
                RELEASED: parse_columns(
                    quarantined.filter(error_count == 0), entity, formats
                ),
                QUARANTINED: quarantined.filter(error_count > 0),
            }
        )
    unrecovered = parse_columns(
        tables[QUARANTINED].withColumn("malformed_count", error_count),
        entity,
        formats,
        strict=False,
    )
    outcomes = (
        tables[RELEASED].withColumn("malformed_count", F.lit(0)).union(unrecovered)
    )
    return outcomes.withColumn("released", F.col("malformed_count") == 0)

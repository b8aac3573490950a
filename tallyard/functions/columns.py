"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def record(**fields: Column | str | int | None) -> Column:
    """Build a struct with the given field names. Non-column values are treated as literals."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def explode_records(*records: Column) -> Column:
    """Explode each input row into one row per struct in `records`."""
    return F.inline(F.array(*records))


def switch(column: ColumnOrName, branches: Mapping[str, Column]) -> Column:
    """Return the branch whose key equals `column`, or null. Only the matching branch is evaluated."""
    column = as_column(column)
    return F.coalesce(
        *(F.when(column == key, branch) for key, branch in branches.items())
    )


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return F.array_remove(
        F.array(
            *(F.when(cond, label).otherwise("") for label, cond in conditions.items())
        ),
        "",
    )


def stable_max_by(value: ColumnOrName, score: ColumnOrName) -> Column:
    """Aggregate to the `value` with the highest `score`. Unlike `max_by`, break ties by the smallest value."""
    return F.min(record(rank=-as_column(score), value=as_column(value)))["value"]


def checksum(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent checksum. Checksums are additive across partitions."""
    return F.coalesce(
        F.sum(F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(38,0)")), F.lit(0)
    )

"""Many-to-many joins that salt both sides to distribute large groups across tasks."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.expansion import repartition_for_explode

# Target rows per side in a tile (one pair of salt buckets), giving about 250,000 row pairs per tile.
TILE_ROWS = 512


class JoinSide(NamedTuple):
    """One side of a join: its rows, a column identifying each row within a group, and a group size column."""

    rows: DataFrame
    member: str
    group_size: str

    @property
    def slices(self) -> Column:
        """The number of salt buckets for this side of a row's group."""
        return F.ceil(F.col(self.group_size) / TILE_ROWS)


def tiled_join(left: JoinSide, right: JoinSide, keys: Sequence[str]) -> DataFrame:
    """Inner join on `keys`, salted so that a task processes at most one tile of a group at a time.

    Each row is hashed to one salt bucket on its own side and replicated for every bucket on the
    other side, so both sides must include both group size columns.
    """
    join_keys = [
        *dict.fromkeys([*keys, left.group_size, right.group_size]),
        "_left_slice",
        "_right_slice",
    ]

    def salt_and_replicate(
        side: JoinSide, salt_col: str, other: JoinSide, other_salt_col: str
    ) -> DataFrame:
        salted_df = side.rows.withColumn(
            salt_col, F.pmod(F.xxhash64(side.member), side.slices)
        )
        return repartition_for_explode(
            salted_df.withColumn(
                other_salt_col, F.explode(F.sequence(F.lit(0), other.slices - 1))
            ),
            *join_keys,
        )

    left_tiles = salt_and_replicate(left, "_left_slice", right, "_right_slice")
    right_tiles = salt_and_replicate(right, "_right_slice", left, "_left_slice")
    return left_tiles.join(right_tiles.hint("merge"), join_keys).drop(
        "_left_slice", "_right_slice"
    )

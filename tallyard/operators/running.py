"""Running totals, row numbers and preceding values within groups of any size.

A standard window processes each group, or the whole table if unpartitioned, in a single task. This
module range-partitions the rows into blocks of similar size and evaluates the window per block.
A group that spans blocks is then combined with a one-row aggregate of its preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName
from tallyard.functions.measures import coalesce_zero
from tallyard.operators.joins import lookup
from tallyard.storage.scratch import materialize

BLOCK_COLUMN = "_block"

_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class BlockedWindow:
    """A window partitioned on `by` and sorted by `order`, which must have no ties.

    Input rows need a `BLOCK_COLUMN` that numbers consecutive ranges of the sort order. `cut` creates
    one block per shuffle partition. Rows that already have a row number can derive the block from
    it instead, as long as the block count does not exceed a feasible task count for a job.
    """

    order: Sequence[ColumnOrName]
    by: Sequence[str] = ()

    def cut(self, df: DataFrame) -> DataFrame:
        """Add `BLOCK_COLUMN`. Range boundaries are sampled, so the result is materialized to keep them stable."""
        return materialize(
            df.repartitionByRange(*self.by, *self.order).withColumn(
                BLOCK_COLUMN, F.spark_partition_id()
            )
        )

    def sum_before(self, blocks: DataFrame, /, **values: ColumnOrName) -> DataFrame:
        """Add each named value's sum over the group's preceding rows. Summing 1 gives a 0-based row number."""
        return self._fold(
            blocks,
            values,
            F.sum,
            lambda carry, local: coalesce_zero(carry) + coalesce_zero(local),
        )

    def max_before(self, blocks: DataFrame, /, **values: ColumnOrName) -> DataFrame:
        """Add each named value's maximum over the group's preceding rows, or null for its first row."""
        return self._fold(blocks, values, F.max, F.greatest)

    def _fold(
        self,
        blocks: DataFrame,
        values: Mapping[str, ColumnOrName],
        aggregate: Callable[[ColumnOrName], Column],
        combine: Callable[[str, str], Column],
    ) -> DataFrame:
        block_keys = [BLOCK_COLUMN, *self.by]
        preceding_blocks = (
            Window.partitionBy(*self.by)
            .orderBy(BLOCK_COLUMN)
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        preceding_rows = (
            Window.partitionBy(*block_keys)
            .orderBy(*self.order)
            .rowsBetween(*_PRECEDING_ROWS_FRAME)
        )
        carry_cols = {name: f"_carried_{name}" for name in values}
        carry_df = (
            blocks.groupBy(*block_keys)
            .agg(*(aggregate(value).alias(name) for name, value in values.items()))
            .select(
                *block_keys,
                *(
                    aggregate(name).over(preceding_blocks).alias(carry_cols[name])
                    for name in values
                ),
            )
            .dropna(how="all", subset=list(carry_cols.values()))
        )
        local_df = blocks.withColumns(
            {
                name: aggregate(value).over(preceding_rows)
                for name, value in values.items()
            }
        )
        # Only a block's first group can have preceding blocks, so the broadcast holds at most one row per block.
        return (
            lookup(local_df, F.broadcast(carry_df), block_keys, match_nulls=True)
            .withColumns({name: combine(carry_cols[name], name) for name in values})
            .drop(*carry_cols.values())
        )

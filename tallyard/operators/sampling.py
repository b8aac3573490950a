"""Exact-size and weighted random sampling without a single-partition sort."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName
from tallyard.operators.dedup import first_per_key
from tallyard.operators.expansion import explode_range
from tallyard.operators.running import BlockedWindow
from tallyard.storage.scratch import materialize

# Each pass resolves this many leading bits of the random keys, so it collects at most 4,096 rows.
BITS_PER_PASS = 12


def _random_key_histogram(
    keys_df: DataFrame, shift_bits: int
) -> list[tuple[int, int, int]]:
    """Return the (min, max, count) of the random keys for each bit prefix, in ascending order."""
    buckets = keys_df.groupBy(F.shiftright("ticket", shift_bits)).agg(
        F.min("ticket"), F.max("ticket"), F.count("*")
    )
    return sorted(bucket[1:] for bucket in buckets.collect())


def exact_sample_predicate(
    rows: DataFrame, random_key: Column, size: Callable[[int], int]
) -> Column:
    """Return a predicate that selects a uniform random sample of exactly `size(row count)` rows.

    `random_key` is a random 64-bit integer per row, and the rows with the smallest keys are sampled.
    Histograms over successively longer bit prefixes locate the cutoff key, which takes two passes for
    millions of rows and four for a hundred trillion. Applying the predicate requires no shuffle.
    """
    keys_df = rows.select(random_key.alias("ticket"))
    shift_bits = 64 - BITS_PER_PASS
    buckets = _random_key_histogram(keys_df, shift_bits)
    population = sum(count for _, _, count in buckets)
    remaining = size(population)
    if not 0 <= remaining <= population:
        raise ValueError(f"cannot sample {remaining} of {population} rows")
    while remaining:
        min_key, max_key, count = buckets.pop(0)
        if remaining == count:
            return random_key <= max_key
        if remaining > count:
            remaining -= count
        elif min_key == max_key:
            raise ValueError(
                "rows at the edge of the sample drew the same ticket; are their identities distinct?"
            )
        else:
            shift_bits = max(shift_bits - BITS_PER_PASS, 0)
            buckets = _random_key_histogram(
                keys_df.filter(F.col("ticket").between(min_key, max_key)), shift_bits
            )
    return F.lit(False)


def mark_one_per_group(
    rows: DataFrame, group: str, key: str, random_key: Column, flag_col: str
) -> DataFrame:
    """Add the boolean column `flag_col`, true only for the row with the smallest `random_key` in each group."""
    selected_df = first_per_key(rows, [group], [random_key, key]).select(
        key, F.lit(True).alias(flag_col)
    )
    return rows.join(selected_df, key, "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


class WeightedChoice:
    """Samples rows of `choices` with replacement, with probability proportional to their integer `weight`.

    Each choice covers an interval of the cumulative weight range, which is split into as many equal-width
    buckets as there are choices. A random point in the range is matched to its choice by an equi-join on
    the bucket. All buckets are equally likely, so the join has no hot key even if the weights are skewed.
    """

    def __init__(self, choices: DataFrame, key: str, weight: str):
        window = BlockedWindow(order=[key])
        blocks = window.cut(choices.filter(F.col(weight) > 0))
        num_choices, total_weight = blocks.agg(F.count("*"), F.sum(weight)).first()
        self._length = total_weight or 1
        self._cell_width = self._length // max(num_choices, 1)
        intervals = window.sum_before(blocks, _from=weight).select(
            *choices.drop(weight).columns,
            "_from",
            (F.col("_from") + F.col(weight) - 1).alias("_to"),
        )
        self._cells = materialize(
            explode_range(
                intervals, self._cell_of("_from"), self._cell_of("_to"), "_cell"
            )
        )

    def assign(self, rows: DataFrame, random_key: Column) -> DataFrame:
        """Add the columns of the choice selected by each row's 64-bit `random_key`, or nulls if there is none."""
        point = F.col("_point")
        join_condition = (self._cell_of(point) == F.col("_cell")) & point.between(
            F.col("_from"), F.col("_to")
        )
        return (
            rows.withColumn("_point", F.pmod(random_key, F.lit(self._length)))
            .join(self._cells, join_condition, "left")
            .drop("_point", "_from", "_to", "_cell")
        )

    def _cell_of(self, point: ColumnOrName) -> Column:
        return F.call_function("div", point, F.lit(self._cell_width))

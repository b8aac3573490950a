"""Weighted aggregation of order lines for the marts, avoiding a fan-out join to the contracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.plans.cleaning import flag_line_copies


@dataclass(frozen=True)
class MeasureSpec:
    """Named order-line expressions to aggregate with sum or max."""

    sums: Mapping[str, Column]
    maxima: Mapping[str, Column] = field(default_factory=dict)

    def __or__(self, other: MeasureSpec) -> MeasureSpec:
        return MeasureSpec({**self.sums, **other.sums}, {**self.maxima, **other.maxima})

    def total(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Group `df` by `keys` and aggregate the measures."""
        return df.groupBy(*keys).agg(
            *(F.sum(expr).alias(name) for name, expr in self.sums.items()),
            *(F.max(expr).alias(name) for name, expr in self.maxima.items()),
        )

    def of_subtotals(self) -> MeasureSpec:
        """Return a spec that re-aggregates the same measures from the output of `total`."""
        return MeasureSpec(
            {name: F.col(name) for name in self.sums},
            {name: F.col(name) for name in self.maxima},
        )

    def weighted(self, weight_col: str) -> MeasureSpec:
        """Return a spec with each sum weighted by `weight_col`. Maxima are unaffected."""
        return MeasureSpec(
            {name: expr * F.col(weight_col) for name, expr in self.sums.items()},
            self.maxima,
        )


@dataclass(frozen=True)
class WeightedLines:
    """Cleaned order lines and their aggregation weights.

    If `raw_contracts` is set, each line is weighted by its contract's staged row count. The weight is
    applied to per-contract subtotals. Otherwise each row counts once, as in the cleaned layer.
    """

    rows: DataFrame
    raw_contracts: DataFrame | None = None

    def extended(self, enriched_df: DataFrame) -> WeightedLines:
        """Wrap `enriched_df`, the same lines with additional columns, keeping the current weighting."""
        return WeightedLines(enriched_df, self.raw_contracts)

    def total(self, keys: Sequence[str], measures: MeasureSpec) -> DataFrame:
        """Aggregate `measures` by `keys`, which may include `contract_flag`."""
        if self.raw_contracts is None:
            return measures.total(self.rows, keys)
        per_contract = measures.total(
            self.rows, ["contract_id", *(key for key in keys if key != "contract_flag")]
        )
        flagged = flag_line_copies(per_contract, self.raw_contracts)
        return measures.of_subtotals().weighted("copies").total(flagged, keys)

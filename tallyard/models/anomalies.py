"""Anomaly scoring of order lines for audit.

Each feature is scored by its surprisal, in nats, relative to a typical value in the line's peer group.
The anomaly score is the sum of these, so it can always be broken down into per-feature contributions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import record
from tallyard.functions.measures import coalesce_zero
from tallyard.operators.joins import lookup
from tallyard.reports.compliance import with_coverage_verdict
from tallyard.storage.scratch import materialize


class NumericFeature(NamedTuple):
    """A numeric column compared across lines of the same item, with a lower bound on its log-scale spread."""

    column: str
    least_spread: float


class CategoricalFeature(NamedTuple):
    """A categorical column scored by value frequency within the group defined by the `peers` column."""

    column: str
    peers: str


NUMERIC_FEATURES = {
    "price": NumericFeature("unit_price", 0.1),
    "quantity": NumericFeature("qty_ordered", 0.5),
}
CATEGORICAL_FEATURES = {
    "supplier": CategoricalFeature("supplier_id", peers="item_id"),
    "buyer": CategoricalFeature("buyer", peers="dept_id"),
    "contract": CategoricalFeature("verdict", peers="supplier_id"),
}

# Surprisal assigned to a zero or negative price or quantity.
NON_POSITIVE_SURPRISAL = 6.0

# The heavy tails of Student's t-distribution keep a single outlier from dominating the other features.
DEGREES_OF_FREEDOM = 4

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_ROUNDING_TOLERANCE = 1e-9


def _numeric_surprisal(feature: NumericFeature, quartiles: Column) -> Column:
    scale = F.greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(feature.least_spread)
    )
    z_score = (F.log(feature.column) - quartiles[1]) / scale
    surprisal = F.log1p(z_score * z_score / DEGREES_OF_FREEDOM) * (
        (DEGREES_OF_FREEDOM + 1) / 2
    )
    return F.when(F.col(feature.column) <= 0, NON_POSITIVE_SURPRISAL).otherwise(
        coalesce_zero(surprisal)
    )


def _score_rare_values(
    lines: DataFrame, feature: CategoricalFeature, output_col: str
) -> DataFrame:
    """Return values whose surprisal exceeds their peer group's mean, with the excess in `output_col`."""
    counts = lines.groupBy(*feature).count()
    log_count = F.log("count")
    baselines = counts.groupBy(feature.peers).agg(
        (F.sum(log_count * F.col("count")) / F.sum("count")).alias("typical")
    )
    surprisal = F.col("typical") - log_count
    counts_with_baseline = lookup(counts, baselines, feature.peers, match_nulls=True)
    return counts_with_baseline.filter(surprisal > _ROUNDING_TOLERANCE).select(
        *feature, surprisal.alias(output_col)
    )


def score_anomalies(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each line's feature surprisals, their sum as `anomaly_score`, and the top feature as `main_reason`."""
    passthrough_columns = [
        "po_line_id",
        "supplier_id",
        "item_id",
        "dept_id",
        "buyer",
        "amount",
    ]
    lines = materialize(
        with_coverage_verdict(lines, contracts).select(
            *passthrough_columns, "unit_price", "qty_ordered", "verdict"
        )
    )
    quartiles = lines.groupBy("item_id").agg(
        *(
            F.percentile_approx(F.log(feature.column), [0.25, 0.5, 0.75]).alias(
                f"usual_{name}"
            )
            for name, feature in NUMERIC_FEATURES.items()
        )
    )
    scored = lookup(lines, quartiles, "item_id")
    surprisals = {
        name: _numeric_surprisal(feature, F.col(f"usual_{name}"))
        for name, feature in NUMERIC_FEATURES.items()
    }
    for name, feature in CATEGORICAL_FEATURES.items():
        scored = lookup(
            scored,
            _score_rare_values(lines, feature, f"rare_{name}"),
            feature,
            match_nulls=True,
        )
        surprisals[name] = coalesce_zero(f"rare_{name}")
    contributions = {name: F.col(f"{name}_surprise") for name in surprisals}
    top_feature = F.greatest(
        *(
            record(surprise=contribution, trait=name)
            for name, contribution in contributions.items()
        )
    )
    return (
        scored.select(
            *passthrough_columns,
            *(
                surprisal.alias(f"{name}_surprise")
                for name, surprisal in surprisals.items()
            ),
        )
        .withColumn("anomaly_score", sum(contributions.values()))
        .withColumn(
            "main_reason", F.when(F.col("anomaly_score") > 0, top_feature["trait"])
        )
    )

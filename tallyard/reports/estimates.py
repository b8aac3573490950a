"""Approximate quantiles and distinct counts using fixed-size sketches that merge across tasks and months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.measures import month_start_of

# Maps each estimate's name prefix to the ID column it counts.
DISTINCT_COUNT_COLUMNS = {
    "order": "po_id",
    "supplier": "supplier_id",
    "item": "item_id",
}

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_amount_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate line amount percentiles per category, on and off contract, with relative rank error 1/`accuracy`."""
    quantiles = F.percentile_approx("amount", [p / 100 for p in percentiles], accuracy)
    return (
        lines.dropna(subset="amount")
        .groupBy("category", F.isnotnull("contract_id").alias("has_contract"))
        .agg(
            F.count("*").alias("line_count"),
            *(quantiles[i].alias(f"p{p}_amount") for i, p in enumerate(percentiles)),
        )
    )


def build_monthly_activity_sketches(lines: DataFrame) -> DataFrame:
    """Return the line count and mergeable HLL sketches of `DISTINCT_COUNT_COLUMNS` per department and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketches = [
        F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
        ).alias(f"{name}_sketch")
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    ]
    return (
        lines.dropna(subset=["dept_id", "po_date"])
        .groupBy("dept_id", month_start_of("po_date").alias("order_month"))
        .agg(F.count("*").alias("line_count"), *sketches)
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from the monthly sketches. Rows with a null `order_month` cover all months."""
    merged_sketches = sketches.groupBy("dept_id").agg(
        F.sum("line_count").alias("line_count"),
        *(
            F.hll_union_agg(f"{name}_sketch").alias(f"{name}_sketch")
            for name in DISTINCT_COUNT_COLUMNS
        ),
    )
    return sketches.unionByName(merged_sketches, allowMissingColumns=True).select(
        "dept_id",
        "order_month",
        "line_count",
        *(
            F.hll_sketch_estimate(f"{name}_sketch").alias(f"{name}_estimate")
            for name in DISTINCT_COUNT_COLUMNS
        ),
    )

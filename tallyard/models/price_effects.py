"""Estimate each supplier's relative price level, controlling for item mix.

The model is ln(price) = item effect + supplier effect, fitted by least squares with a ridge penalty
on the supplier effects. Eliminating the item effects leaves a sparse symmetric system, which is solved
by the preconditioned conjugate gradient method. All vectors are columns of a DataFrame with one row per
supplier. The Chronopoulos and Gear (1989) formulation needs only one Spark write per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.measures import coalesce_zero
from tallyard.operators.joins import lookup
from tallyard.storage.scratch import materialize, materialize_with_metrics, release

MAX_ITERATIONS = 1000


def _aggregate_supplier_item_prices(lines: DataFrame) -> DataFrame:
    """Compute line count, share of the item's lines and sum of item-demeaned log prices per supplier and item."""
    supplier_items = (
        lines.dropna(subset=["supplier_id", "item_id"])
        .filter("unit_price > 0")
        .groupBy("supplier_id", "item_id")
        .agg(
            F.count("*").alias("lines"), F.sum(F.log("unit_price")).alias("log_prices")
        )
    )
    item_stats = supplier_items.groupBy("item_id").agg(
        F.sum("lines").alias("item_lines"),
        (F.sum("log_prices") / F.sum("lines")).alias("level"),
    )
    return lookup(supplier_items, item_stats, "item_id").selectExpr(
        "supplier_id",
        "item_id",
        "lines",
        "lines / item_lines AS share",
        "log_prices - lines * level AS premium",
    )


def _with_matvec_product(
    state: DataFrame, supplier_items: DataFrame, penalty: float
) -> DataFrame:
    """Add the preconditioned residual as `guess` and its product with the system matrix as `product`."""
    state = state.withColumn("guess", F.col("residual") / F.col("diagonal"))
    item_shifts = (
        lookup(supplier_items, state.select("supplier_id", "guess"), "supplier_id")
        .groupBy("item_id")
        .agg(F.sum(F.col("share") * F.col("guess")).alias("shift"))
    )
    absorbed_effects = (
        lookup(supplier_items, item_shifts, "item_id")
        .groupBy("supplier_id")
        .agg(F.sum(F.col("lines") * F.col("shift")).alias("absorbed"))
    )
    product = (F.col("line_count") + penalty) * F.col("guess") - F.col("absorbed")
    return (
        absorbed_effects.join(state, "supplier_id")
        .withColumn("product", product)
        .drop("absorbed")
    )


def _conjugate_gradient_step(
    state: DataFrame, beta: float, step_size: float
) -> DataFrame:
    direction = F.col("guess") + F.col("direction") * beta
    direction_matvec = F.col("product") + F.col("response") * beta
    return state.withColumns(
        {
            "direction": direction,
            "response": direction_matvec,
            "effect": F.col("effect") + direction * step_size,
            "residual": F.col("residual") - direction_matvec * step_size,
        }
    )


def estimate_price_effects(
    lines: DataFrame, penalty: float = 10.0, tolerance: float = 0.004
) -> DataFrame:
    """Estimate each supplier's `price_factor`, where 1.1 means 10% more expensive than others for the same items.

    Every effect is within `tolerance` of the exact optimum. The residuals bound this error because
    every row of the matrix is diagonally dominant by a margin of `penalty`.
    """
    supplier_items = materialize(_aggregate_supplier_item_prices(lines))
    state = supplier_items.groupBy("supplier_id").agg(
        F.sum("lines").alias("line_count"),
        (F.sum(F.col("lines") * (1 - F.col("share"))) + penalty).alias("diagonal"),
        F.sum("premium").alias("residual"),
        *(F.lit(0.0).alias(name) for name in ("direction", "response", "effect")),
    )
    prev_norm = None
    step_size = None
    materialized_state = state
    for _ in range(MAX_ITERATIONS):
        state, metrics = materialize_with_metrics(
            _with_matvec_product(state, supplier_items, penalty),
            worst=coalesce_zero(F.max(F.abs("residual"))),
            norm=F.sum(F.col("residual") * F.col("guess")),
            curvature=F.sum(F.col("product") * F.col("guess")),
        )
        release(materialized_state)
        materialized_state = state
        if metrics["worst"] <= tolerance * penalty:
            release(supplier_items)
            return state.select(
                "supplier_id", "line_count", F.exp("effect").alias("price_factor")
            )
        norm = metrics["norm"]
        curvature = metrics["curvature"]
        beta = 0.0
        if prev_norm:
            beta = norm / prev_norm
            curvature -= beta * norm / step_size
        prev_norm, step_size = norm, norm / curvature
        state = _conjugate_gradient_step(state, beta, step_size)
    raise ArithmeticError(
        f"the price effects did not converge in {MAX_ITERATIONS} iterations"
    )

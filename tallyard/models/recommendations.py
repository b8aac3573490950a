"""Recommend reliable suppliers that a department has not ordered from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.entities import SUPPLIER_ACTIVE
from tallyard.functions.measures import coalesce_zero
from tallyard.models.reliability import with_outcomes
from tallyard.operators.dedup import top_per_key
from tallyard.operators.expansion import repartition_for_explode
from tallyard.operators.joins import lookup
from tallyard.storage.scratch import materialize, materialize_with_metrics

# Pseudo-count used to smooth each supplier's reliability toward the global mean.
PRIOR_DELIVERIES = 10

# Weight of the company-wide category mix, blended with each department's own mix to allow for demand drift.
COMPANY_SHARE = 0.5


def _compute_order_shares(
    purchases: DataFrame, group_col: str, subgroup_col: str
) -> DataFrame:
    """Compute each subgroup's `share` of its group's orders, with the group total as `all_orders`."""
    subgroup_totals = (
        purchases.dropna(subset=[group_col, subgroup_col])
        .groupBy(group_col, subgroup_col)
        .agg(F.sum("orders").alias("orders"))
    )
    group_totals = subgroup_totals.groupBy(group_col).agg(
        F.sum("orders").alias("all_orders")
    )
    return (
        lookup(subgroup_totals, group_totals, group_col)
        .withColumn("share", F.col("orders") / F.col("all_orders"))
        .drop("orders")
    )


def _find_reliable_suppliers(
    purchases: DataFrame,
    suppliers: DataFrame,
    baseline_rate: float,
    min_deliveries: int,
) -> DataFrame:
    """Return active suppliers whose on-time, reject-free rate is at least `baseline_rate`, with their `customers`."""
    delivered_count = F.col("delivered")
    flawless_count = F.col("flawless")
    reliability = (flawless_count + PRIOR_DELIVERIES * baseline_rate) / (
        delivered_count + PRIOR_DELIVERIES
    )
    return (
        purchases.groupBy("supplier_id")
        .agg(
            F.sum(delivered_count).alias("delivered"),
            F.sum(flawless_count).alias("flawless"),
            F.collect_set("dept_id").alias("customers"),
        )
        .filter(
            (delivered_count >= min_deliveries)
            & (F.try_divide(flawless_count, delivered_count) >= baseline_rate)
        )
        .join(suppliers.filter(F.col("status") == SUPPLIER_ACTIVE), "supplier_id")
        .select(
            "supplier_id",
            "supplier_name",
            "customers",
            reliability.alias("reliability"),
        )
    )


def recommend_suppliers(
    lines: DataFrame,
    receipts: DataFrame,
    suppliers: DataFrame,
    top_n: int = 10,
    min_deliveries: int = 5,
) -> DataFrame:
    """Return the `top_n` active, reliable suppliers for each department, excluding those it has already used.

    `affinity` is the supplier's share of orders in the categories the department buys, weighted by
    blended department and company demand. `reliability` is the smoothed share of the supplier's deliveries
    that were on time and without rejects. `score` is their product. `demand_covered` is the share
    of the department's orders in categories that the supplier sells.
    """
    purchases, metrics = materialize_with_metrics(
        with_outcomes(lines, receipts)
        .groupBy("dept_id", "supplier_id", "category")
        .agg(
            F.greatest(F.count_distinct("po_id"), F.lit(1)).alias("orders"),
            F.count_if("is_delivered").alias("delivered"),
            F.count_if(
                F.expr("is_delivered AND NOT is_late AND NOT has_rejects")
            ).alias("flawless"),
        ),
        orders=F.sum("orders"),
        average=coalesce_zero(F.try_divide(F.sum("flawless"), F.sum("delivered"))),
    )
    reliable_suppliers = _find_reliable_suppliers(
        purchases, suppliers, metrics["average"], min_deliveries
    )
    supply = lookup(
        _compute_order_shares(purchases, "category", "supplier_id"),
        reliable_suppliers,
        "supplier_id",
        "inner",
    )
    demand = _compute_order_shares(purchases, "dept_id", "category").select(
        "dept_id", "category", F.col("share").alias("demand")
    )
    blended_demand = (
        F.col("demand") * (1 - COMPANY_SHARE)
        + F.col("all_orders") / F.lit(metrics["orders"]) * COMPANY_SHARE
    )
    candidates = (
        # The join fans out each supply row per department, so repartition by supplier first. Materializing demand
        # gives Spark its size for join planning; a supplier's pairs then stay in one partition until ranking.
        lookup(
            repartition_for_explode(supply, "supplier_id"),
            materialize(demand),
            "category",
            "inner",
        )
        .filter(~F.array_contains("customers", F.col("dept_id")))
        .groupBy("dept_id", "supplier_id", "supplier_name", "reliability")
        .agg(
            F.sum("demand").alias("demand_covered"),
            F.sum(blended_demand * F.col("share")).alias("affinity"),
        )
        .withColumn("score", F.col("affinity") * F.col("reliability"))
    )
    # Rank in single precision so that floating-point summation order does not affect tie-breaking.
    top_suppliers = top_per_key(
        candidates,
        ["dept_id"],
        [F.col("score").cast("float").desc(), "supplier_id"],
        top_n,
    )
    return top_suppliers.select(
        "dept_id", "position", *candidates.drop("dept_id").columns
    )

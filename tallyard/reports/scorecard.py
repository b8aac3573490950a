"""Supplier scorecard combining the marts' delay, reject and off-contract metrics in one row per supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.measures import VALUE_TYPE, sum_money, percent, sum_if
from tallyard.plans.marts import line_delay_days, aggregate_line_receipts


def build_supplier_scorecard(
    lines: DataFrame, receipts: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return each supplier's order count, spend, delay and reject rates, off-contract share and rejected value."""
    return (
        lines.join(aggregate_line_receipts(receipts), "po_line_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.count_distinct("po_id").alias("order_count"),
            sum_money("amount").alias("amount_total"),
            F.count("receipt_count").alias("delivered"),
            F.count_if(line_delay_days() > 0).alias("delayed"),
            F.sum("qty_received").alias("received"),
            F.sum("qty_rejected").alias("rejected"),
            sum_if(F.isnull("contract_id"), "amount").alias("off_contract"),
            F.sum(F.col("qty_rejected") * F.col("unit_price"))
            .cast(VALUE_TYPE)
            .alias("rejected_value"),
        )
        .join(suppliers, "supplier_id", "left")
        .select(
            "supplier_id",
            "supplier_name",
            "status",
            "order_count",
            "amount_total",
            percent("delayed", "delivered").alias("delayed_share_pct"),
            percent("rejected", "received").alias("reject_share_pct"),
            percent("off_contract", "amount_total").alias("no_contract_share_pct"),
            "rejected_value",
        )
    )

"""Supplier reject reasons and reject rate alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.measures import month_start_of, percent
from tallyard.operators.dedup import top_per_key
from tallyard.operators.joins import lookup
from tallyard.plans.counting import WeightedLines
from tallyard.plans.marts import supplier_reject_reasons


def get_top_reasons(lines: DataFrame, receipts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each supplier's `top_n` reasons by rejected quantity, with their share of the supplier's total.

    Reasons can be high-cardinality free text, so supplier totals use a separate aggregation instead of a window.
    """
    reasons = supplier_reject_reasons(
        WeightedLines(lines), receipts.filter("qty_rejected > 0")
    )
    supplier_totals = reasons.groupBy("supplier_id").agg(
        F.sum("qty_rejected_total").alias("all_reasons")
    )
    top_reasons = top_per_key(
        reasons, ["supplier_id"], [F.desc("qty_rejected_total"), "reject_reason"], top_n
    )
    return lookup(top_reasons, supplier_totals, "supplier_id", match_nulls=True).select(
        "supplier_id",
        "position",
        "reject_reason",
        "qty_rejected_total",
        percent("qty_rejected_total", "all_reasons").alias("share_pct"),
    )


def find_reject_rate_alerts(
    lines: DataFrame, receipts: DataFrame, sigmas: int = 3, min_receipts: int = 3
) -> DataFrame:
    """Return the months in which a supplier's share of receipts with rejects exceeds its upper control limit.

    The limit comes from a p-chart centered on the supplier's rate over all months. The comparison is
    rearranged to use integer arithmetic, so rounding cannot affect a month exactly at the limit.
    """
    line_counts = (
        receipts.dropna(subset=["receipt_date", "qty_rejected"])
        .groupBy("po_line_id", month_start_of("receipt_date").alias("receipt_month"))
        .agg(
            F.count("*").alias("receipts"),
            F.count_if(F.col("qty_rejected") > 0).alias("rejected"),
        )
    )
    monthly_counts = (
        lines.dropna(subset="supplier_id")
        .join(line_counts, "po_line_id")
        .groupBy("supplier_id", "receipt_month")
        .agg(
            F.sum("receipts").alias("receipt_count"),
            F.sum("rejected").alias("rejected_count"),
        )
    )
    supplier_window = Window.partitionBy("supplier_id")
    supplier_totals = {
        "all_receipts": F.sum("receipt_count").over(supplier_window),
        "all_rejected": F.sum("rejected_count").over(supplier_window),
    }
    receipt_count, rejected_count, all_receipts, all_rejected = (
        F.col(name).cast("decimal(19,0)")
        for name in ("receipt_count", "rejected_count", *supplier_totals)
    )
    deviation = rejected_count * all_receipts - all_rejected * receipt_count
    squared_threshold = (
        receipt_count * all_rejected * (all_receipts - all_rejected) * sigmas**2
    )
    # If the squared deviation overflows the decimal type, it must exceed the threshold.
    exceeds_limit = (deviation > 0) & F.coalesce(
        F.try_multiply(deviation, deviation) > squared_threshold, F.lit(True)
    )
    baseline_rate = F.col("all_rejected") / F.col("all_receipts")
    upper_limit = (
        baseline_rate
        + F.sqrt(baseline_rate * (1 - baseline_rate) / F.col("receipt_count")) * sigmas
    )
    return (
        monthly_counts.withColumns(supplier_totals)
        .filter((receipt_count >= min_receipts) & exceeds_limit)
        .select(
            *monthly_counts.columns,
            baseline_rate.alias("usual_share"),
            upper_limit.alias("upper_limit"),
        )
    )

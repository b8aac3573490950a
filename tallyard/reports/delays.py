"""Delivery delay reports: monthly trends, percentiles and lead time adherence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.measures import (
    mean,
    month_start_of,
    coalesce_zero,
    percent,
    sum_if,
)
from tallyard.plans.marts import line_delay_days, aggregate_line_receipts


def with_delay(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add `last_receipt_date` and `delay_days`, keeping only lines with a promised date and a dated receipt."""
    return (
        lines.join(aggregate_line_receipts(receipts), "po_line_id")
        .dropna(subset=["promised_delivery_date", "last_receipt_date"])
        .withColumn("delay_days", line_delay_days())
    )


def delay_trend(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Compute the delay rate per supplier and promised month, its rolling 3-month rate and month-over-month change."""
    supplier_window = Window.partitionBy("supplier_id").orderBy("month_no")
    rolling_window = supplier_window.rangeBetween(-2, 0)
    previous_month_window = supplier_window.rangeBetween(-1, -1)
    monthly_change = F.col("delayed_share_pct") - F.max("delayed_share_pct").over(
        previous_month_window
    )
    return (
        with_delay(lines.dropna(subset="supplier_id"), receipts)
        .groupBy(
            "supplier_id",
            month_start_of("promised_delivery_date").alias("promise_month"),
        )
        .agg(
            F.count("*").alias("lines_total"),
            F.count_if(F.col("delay_days") > 0).alias("lines_delayed"),
        )
        .withColumn("delayed_share_pct", percent("lines_delayed", "lines_total"))
        .withColumn("month_no", F.year("promise_month") * 12 + F.month("promise_month"))
        .withColumns(
            {
                "rolling_share_pct": percent(
                    F.sum("lines_delayed").over(rolling_window),
                    F.sum("lines_total").over(rolling_window),
                ),
                "change_points": monthly_change.cast("decimal(18,2)"),
            }
        )
        .drop("month_no")
    )


def compute_delay_percentiles(
    lines: DataFrame, receipts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of each supplier's positive delays from a histogram of delay days."""
    supplier_window = Window.partitionBy("supplier_id")
    delay = F.col("delay_days")
    reaches_percentile = {
        p: F.col("up_to") * 100 >= F.col("total") * p for p in percentiles
    }
    return (
        with_delay(lines, receipts)
        .filter(delay > 0)
        .groupBy("supplier_id", delay)
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(supplier_window.orderBy(delay)),
                "total": F.sum("count").over(supplier_window),
            }
        )
        .groupBy("supplier_id")
        .agg(
            F.sum("count").alias("lines_delayed"),
            *(
                F.min(F.when(reaches_percentile[p], delay)).alias(f"p{p}_days")
                for p in percentiles
            ),
            F.max(delay).alias("max_days"),
        )
    )


def compute_lead_time_adherence(
    contracts: DataFrame, lines: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Compare each contract's agreed lead time with its lines' actual lead times, from order to last receipt."""
    agreed_days = F.col("agreed_lead_time_days")
    lead_days = F.col("lead_days")
    histogram = (
        lines.join(aggregate_line_receipts(receipts), "po_line_id")
        .groupBy(
            "contract_id", F.datediff("last_receipt_date", "po_date").alias("lead_days")
        )
        .count()
        .filter(lead_days >= 0)
    )
    return (
        contracts.dropna(subset="contract_id")
        .join(histogram, "contract_id", "left")
        .groupBy("contract_id", "supplier_id", agreed_days)
        .agg(
            coalesce_zero(F.sum("count")).alias("lines_delivered"),
            F.when(
                agreed_days.isNotNull(), sum_if(lead_days > agreed_days, "count")
            ).alias("lines_over"),
            mean(F.sum(lead_days * F.col("count")), F.sum("count")).alias(
                "avg_lead_days"
            ),
        )
    )

"""Spend reconciliation between the source extract and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.entities import LINES
from tallyard.functions.measures import TOTAL_TYPE, month_start_of, sum_if
from tallyard.plans.cleaning import parse_columns
from tallyard.plans.counting import WeightedLines, MeasureSpec


def reconcile_spend(
    raw_lines: DataFrame, lines: DataFrame, weighted_lines: WeightedLines
) -> DataFrame:
    """Reconcile row counts and amounts between staging and the marts, per order month.

    Deduplication removes the `discarded` rows and duplicate contracts add the `multiplied` rows,
    so staged - discarded + multiplied = mart. A discarded row is attributed to its own order
    month. Malformed dates and amounts are treated as null.
    """
    measures = MeasureSpec({"rows": F.lit(1), "amount": F.col("amount")})

    def aggregate_by_month(stage: str, source: WeightedLines) -> DataFrame:
        lines_with_month = source.extended(
            source.rows.withColumn("order_month", month_start_of("po_date"))
        )
        return lines_with_month.total(["order_month"], measures).withColumn(
            "stage", F.lit(stage)
        )

    stage_totals = (
        aggregate_by_month(
            "staged", WeightedLines(parse_columns(raw_lines, LINES, strict=False))
        )
        .union(aggregate_by_month("cleaned", WeightedLines(lines)))
        .union(aggregate_by_month("mart", weighted_lines))
    )
    agg_exprs = []
    for measure, data_type in (("rows", "bigint"), ("amount", TOTAL_TYPE)):
        staged, cleaned, mart = (
            sum_if(F.col("stage") == stage, measure)
            for stage in ("staged", "cleaned", "mart")
        )
        breakdown = {
            "staged": staged,
            "discarded": staged - cleaned,
            "multiplied": mart - cleaned,
            "mart": mart,
        }
        agg_exprs += [
            value.cast(data_type).alias(f"{step}_{measure}")
            for step, value in breakdown.items()
        ]
    return stage_totals.groupBy("order_month").agg(*agg_exprs)

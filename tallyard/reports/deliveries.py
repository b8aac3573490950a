"""Delivery fulfillment and backlog reports for order lines.

Receipts are always pre-aggregated per line, or per line and day, before any join or window, so each
line has at most one row per day regardless of its receipt count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.entities import LINE_OPEN
from tallyard.functions.columns import record, explode_records
from tallyard.functions.measures import (
    TOTAL_TYPE,
    VALUE_TYPE,
    is_not_cancelled,
    coalesce_zero,
    percent,
    sum_if,
)
from tallyard.plans.marts import line_delay_days, aggregate_line_receipts


def _with_receipt_aggregates(
    lines: DataFrame, receipts: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add `aggregates` over each line's daily receipt totals, which include the running sum `received_so_far`."""
    line_window = Window.partitionBy("po_line_id").orderBy(
        F.asc_nulls_last("receipt_date")
    )
    daily_receipts = (
        receipts.groupBy("po_line_id", "receipt_date")
        .agg(
            F.count("*").alias("receipts"),
            F.sum("qty_received").alias("received"),
            F.sum("qty_accepted").alias("accepted"),
            F.sum("qty_rejected").alias("rejected"),
        )
        .withColumn(
            "received_so_far",
            F.sum("received").over(
                line_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    return (
        lines.join(daily_receipts, "po_line_id", "left")
        .groupBy(*lines.columns)
        .agg(*aggregates)
    )


def _completed_date() -> Column:
    is_complete = F.expr("qty_ordered > 0 AND received_so_far >= qty_ordered")
    return F.min(F.when(is_complete, F.col("receipt_date"))).alias("completed_date")


def build_line_facts(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each order line's receipt totals, completion date and delay.

    `delay_days` uses the delay mart's definition and is null for lines without receipts.
    """
    facts = _with_receipt_aggregates(
        lines.select(
            "po_line_id", "supplier_id", "qty_ordered", "promised_delivery_date"
        ),
        receipts,
        coalesce_zero(F.sum("receipts")).alias("receipt_count"),
        coalesce_zero(F.sum("received")).alias("qty_received"),
        coalesce_zero(F.sum("rejected")).alias("qty_rejected"),
        F.min("receipt_date").alias("first_receipt_date"),
        F.max("receipt_date").alias("last_receipt_date"),
        _completed_date(),
    )
    return facts.withColumn("delay_days", line_delay_days()).drop(
        "promised_delivery_date"
    )


def compute_on_time_in_full(
    lines: DataFrame, receipts: DataFrame, as_of: date
) -> DataFrame:
    """Compute on-time in-full (OTIF) metrics per supplier for the lines and orders due by `as_of`.

    A line passes if it was accepted in full by its promised date. Unlike in the delay mart,
    lines without receipts are included and count as failures.
    """
    promised_date = F.col("promised_delivery_date")
    qty_ordered = F.col("qty_ordered")
    due_lines = lines.filter(
        (qty_ordered > 0) & (promised_date <= as_of) & is_not_cancelled()
    )
    return (
        _with_receipt_aggregates(
            due_lines.select(
                "po_line_id", "po_id", "supplier_id", qty_ordered, promised_date
            ),
            receipts,
            sum_if(F.col("receipt_date") <= promised_date, "accepted").alias(
                "accepted_in_time"
            ),
        )
        .groupBy("supplier_id", "po_id")
        .agg(
            F.count("*").alias("due"),
            F.count_if(F.col("accepted_in_time") >= qty_ordered).alias("passed"),
        )
        .groupBy("supplier_id")
        .agg(
            F.sum("due").alias("lines_due"),
            F.sum("passed").alias("lines_passed"),
            F.count("po_id").alias("orders_due"),
            F.count_if(F.expr("po_id IS NOT NULL AND passed = due")).alias(
                "orders_passed"
            ),
        )
        .withColumn("passed_share_pct", percent("lines_passed", "lines_due"))
    )


def overdue_lines(lines: DataFrame, receipts: DataFrame, as_of: date) -> DataFrame:
    """Return open lines that were due before `as_of` and not fully received by that date."""
    return (
        lines.filter(
            (F.col("po_status") == LINE_OPEN)
            & (F.col("promised_delivery_date") < as_of)
        )
        .join(
            aggregate_line_receipts(receipts.filter(F.col("receipt_date") <= as_of)),
            "po_line_id",
            "left",
        )
        .withColumn(
            "qty_outstanding", F.col("qty_ordered") - coalesce_zero("qty_received")
        )
        .filter("qty_outstanding > 0")
        .select(
            "po_line_id",
            "supplier_id",
            "dept_id",
            F.datediff(F.lit(as_of), "promised_delivery_date").alias("days_overdue"),
            "qty_outstanding",
            (F.col("qty_outstanding") * F.col("unit_price"))
            .cast(VALUE_TYPE)
            .alias("value_outstanding"),
        )
    )


def daily_backlog(
    lines: DataFrame, receipts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the open line count, open amount and overdue line count per department and day.

    Each line emits a few dated deltas instead of one row for every day it is open.
    The running sum of the deltas is then forward-filled until the next change.
    """
    if start_date > end_date:
        raise ValueError(
            f"the period from {start_date} to {end_date} ends before it starts"
        )
    ordered_lines = lines.filter(
        F.isnotnull("po_date") & (F.col("qty_ordered") > 0) & is_not_cancelled()
    ).select(
        "po_line_id",
        "dept_id",
        "po_date",
        "qty_ordered",
        coalesce_zero("amount").alias("amount"),
        F.expr(
            "IF(promised_delivery_date < po_date, po_date, promised_delivery_date + 1)"
        ).alias("overdue_from"),
    )

    def get_interval_end(start_col: str) -> Column:
        return F.when(
            F.isnotnull(start_col) & F.isnotnull("completed_date"),
            F.greatest(start_col, "completed_date"),
        )

    deltas = explode_records(
        # A zero delta ensures that every department's date range begins on the start date.
        record(day=F.lit(start_date), open=0, overdue=0),
        record(day=F.col("po_date"), open=1, overdue=0),
        record(day=get_interval_end("po_date"), open=-1, overdue=0),
        record(day=F.col("overdue_from"), open=0, overdue=1),
        record(day=get_interval_end("overdue_from"), open=0, overdue=-1),
    )
    dept_window = Window.partitionBy("dept_id").orderBy("day")
    running_totals = {
        "open_lines": F.sum("open").over(dept_window),
        "open_amount": F.sum("amount").over(dept_window).cast(TOTAL_TYPE),
        "overdue_lines": F.sum("overdue").over(dept_window),
    }
    return (
        _with_receipt_aggregates(ordered_lines, receipts, _completed_date())
        .select("dept_id", "amount", deltas)
        .filter(F.col("day") <= end_date)
        .groupBy("dept_id", F.greatest("day", F.lit(start_date)).alias("day"))
        .agg(
            F.sum("open").alias("open"),
            F.sum(F.col("open") * F.col("amount")).alias("amount"),
            F.sum("overdue").alias("overdue"),
        )
        .withColumns(
            {
                **running_totals,
                "until": F.coalesce(
                    F.lead("day").over(dept_window) - 1, F.lit(end_date)
                ),
            }
        )
        .select(
            "dept_id",
            F.explode(F.sequence("day", "until")).alias("backlog_date"),
            *running_totals,
        )
    )

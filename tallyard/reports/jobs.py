"""Report job entry points. Each reads from `data_dir`, a warehouse or a directory of raw Parquet tables.

Jobs that persist a table write it to the warehouse at `out_dir`, or to scratch space by default.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyard.entities import CONTRACTS, DEPARTMENTS, LINES, RECEIPTS, SUPPLIERS
from tallyard.plans.inputs import open_inputs
from tallyard.reports import (
    compliance,
    delays,
    deliveries,
    estimates,
    prices,
    rejects,
    scorecard,
    spend,
)
from tallyard.storage.warehouse import Layer

# Default reporting period.
PERIOD_START = date(2024, 1, 1)
PERIOD_END = date(2025, 12, 31)


def line_delivery_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a fact table with each order line's receipt totals, completion date and delay."""
    tables = open_inputs(spark, data_dir)
    facts = deliveries.build_line_facts(
        tables.cleaned(LINES, through="promised_delivery_date"),
        tables.cleaned(RECEIPTS, through="qty_rejected"),
    )
    return Layer.at(spark, out_dir, "facts").store("line_delivery_facts", facts)


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each supplier's spend, late delivery rate, reject rate and off-contract share."""
    tables = open_inputs(spark, data_dir)
    return scorecard.build_supplier_scorecard(
        tables.cleaned(LINES, through="promised_delivery_date"),
        tables.cleaned(RECEIPTS, through="qty_rejected"),
        tables.cleaned(SUPPLIERS, through="status"),
    )


def on_time_in_full(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Compute each supplier's on-time in-full (OTIF) metrics at line and order level."""
    tables = open_inputs(spark, data_dir)
    return deliveries.compute_on_time_in_full(
        tables.cleaned(LINES), tables.cleaned(RECEIPTS, through="qty_rejected"), as_of
    )


def overdue_lines(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """List open lines that are past their promised date and not fully received."""
    tables = open_inputs(spark, data_dir)
    return deliveries.overdue_lines(
        tables.cleaned(LINES), tables.cleaned(RECEIPTS, through="qty_received"), as_of
    )


def daily_backlog(
    spark: SparkSession,
    data_dir: str,
    since: date = PERIOD_START,
    as_of: date = PERIOD_END,
) -> DataFrame:
    """Compute the daily count and value of each department's outstanding lines."""
    tables = open_inputs(spark, data_dir)
    receipts = tables.cleaned(RECEIPTS, through="qty_rejected")
    return deliveries.daily_backlog(tables.cleaned(LINES), receipts, since, as_of)


def delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly trend in each supplier's late delivery rate."""
    tables = open_inputs(spark, data_dir)
    return delays.delay_trend(
        tables.cleaned(LINES, through="promised_delivery_date"),
        tables.cleaned(RECEIPTS, through="receipt_date"),
    )


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of each supplier's delays."""
    tables = open_inputs(spark, data_dir)
    return delays.compute_delay_percentiles(
        tables.cleaned(LINES, through="promised_delivery_date"),
        tables.cleaned(RECEIPTS, through="receipt_date"),
    )


def lead_time_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each contract's agreed lead time with its actual lead times."""
    tables = open_inputs(spark, data_dir)
    return delays.compute_lead_time_adherence(
        tables.cleaned(CONTRACTS, through="agreed_lead_time_days"),
        tables.cleaned(LINES, through="contract_id"),
        tables.cleaned(RECEIPTS, through="receipt_date"),
    )


def top_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each supplier's top three reject reasons and their share of its rejected quantity."""
    tables = open_inputs(spark, data_dir)
    return rejects.get_top_reasons(
        tables.cleaned(LINES, through="supplier_id"), tables.cleaned(RECEIPTS)
    )


def reject_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a supplier's reject rate exceeds its own three-sigma control limit."""
    tables = open_inputs(spark, data_dir)
    return rejects.find_reject_rate_alerts(
        tables.cleaned(LINES, through="supplier_id"),
        tables.cleaned(RECEIPTS, through="qty_rejected"),
    )


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by month, plant, department and buyer, with subtotals."""
    tables = open_inputs(spark, data_dir)
    return spend.compute_spend_rollup(
        tables.cleaned(LINES, through="amount"),
        tables.cleaned(DEPARTMENTS, through="plant"),
    )


def spend_changes(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Decompose each category's year-over-year spend change into price, quantity and item mix effects."""
    lines = open_inputs(spark, data_dir).cleaned(LINES, through="amount")
    return spend.decompose_spend_changes(lines, as_of.year - 1, as_of.year)


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign suppliers to ABC classes by cumulative share of spend."""
    return spend.abc_classes(
        open_inputs(spark, data_dir).cleaned(LINES, through="amount")
    )


def supply_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure supplier concentration to identify items that depend on one or a few suppliers."""
    return spend.compute_supply_concentration(
        open_inputs(spark, data_dir).cleaned(LINES, through="amount")
    )


def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail line amounts per category, for setting approval limits."""
    return estimates.estimate_amount_quantiles(
        open_inputs(spark, data_dir).cleaned(LINES, through="amount")
    )


def department_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches per department, and estimate distinct orders, suppliers and items from them."""
    sketches = estimates.build_monthly_activity_sketches(
        open_inputs(spark, data_dir).cleaned(LINES, through="item_id")
    )
    return estimates.estimate_distinct_counts(
        Layer.at(spark, out_dir, "sketches").store("monthly_activity", sketches)
    )


def contract_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each department's spend by whether the referenced contract covered it on the order date."""
    tables = open_inputs(spark, data_dir)
    return compliance.compliance_by_department(
        tables.cleaned(LINES, through="amount"),
        tables.cleaned(CONTRACTS, through="end_date"),
    )


def avoidable_off_contract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find off-contract lines for which a matching contract existed, and suggest that contract."""
    tables = open_inputs(spark, data_dir)
    return compliance.find_avoidable_off_contract_lines(
        tables.cleaned(LINES, through="amount"),
        tables.cleaned(CONTRACTS, through="end_date"),
    )


def contract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each supplier's contracts into continuous coverage periods and report the gaps."""
    return compliance.merge_coverage_periods(
        open_inputs(spark, data_dir).cleaned(CONTRACTS, through="end_date")
    )


def contracts_to_renew(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """List contracts that expire within 90 days and would leave their purchases without coverage."""
    tables = open_inputs(spark, data_dir)
    return compliance.find_contracts_to_renew(
        tables.cleaned(CONTRACTS, through="end_date"), tables.cleaned(LINES), as_of
    )


def blocked_supplier_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order lines placed while their supplier was blocked."""
    tables = open_inputs(spark, data_dir)
    return compliance.find_blocked_supplier_orders(
        tables.cleaned(LINES, through="amount"), tables.raw(SUPPLIERS)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines priced far from their item's median and report the cost impact."""
    return prices.find_price_outliers(
        open_inputs(spark, data_dir).cleaned(LINES, through="unit_price")
    )


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure purchase price inflation per category with a chained monthly index."""
    return prices.compute_category_price_index(
        open_inputs(spark, data_dir).cleaned(LINES, through="unit_price")
    )

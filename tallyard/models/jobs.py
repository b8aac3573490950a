"""Job entry points that run each model on the tables in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyard.entities import CONTRACTS, LINES, RECEIPTS, SUPPLIERS
from tallyard.models import (
    anomalies,
    categories,
    delivery_risk,
    demand,
    price_effects,
    recommendations,
    reliability,
)
from tallyard.plans.inputs import Inputs, open_inputs

# Default cutoffs. Jobs train on data before the cutoff and predict from that date onward.
RISK_CUTOFF = date(2025, 7, 1)
FIRST_FORECAST_WEEK = date(2025, 9, 29)


def _load_lines_with_promised_date(inputs: Inputs) -> DataFrame:
    return inputs.cleaned(LINES, through="promised_delivery_date")


def supplier_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each supplier's relative price level, controlling for item mix."""
    return price_effects.estimate_price_effects(
        open_inputs(spark, data_dir).cleaned(LINES, through="unit_price")
    )


def unreliable_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score supplier unreliability, accounting for small sample sizes."""
    inputs = open_inputs(spark, data_dir)
    return reliability.score_supplier_unreliability(
        _load_lines_with_promised_date(inputs),
        inputs.cleaned(RECEIPTS, through="receipt_date"),
    )


def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suppliers into four segments by late deliveries, rejects and off-contract purchases."""
    inputs = open_inputs(spark, data_dir)
    return reliability.cluster_suppliers(
        _load_lines_with_promised_date(inputs),
        inputs.cleaned(RECEIPTS, through="qty_rejected"),
    )


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = RISK_CUTOFF
) -> DataFrame:
    """Predict at order time how likely each line is to arrive after its promised date."""
    inputs = open_inputs(spark, data_dir)
    receipts = inputs.cleaned(RECEIPTS, through="receipt_date")
    return delivery_risk.late_delivery_risk(
        _load_lines_with_promised_date(inputs), receipts, cutoff
    )


def lead_times(
    spark: SparkSession, data_dir: str, cutoff: date = RISK_CUTOFF
) -> DataFrame:
    """Predict the lead time in days for each new order line."""
    inputs = open_inputs(spark, data_dir)
    return delivery_risk.lead_times(
        _load_lines_with_promised_date(inputs),
        inputs.cleaned(RECEIPTS, through="receipt_date"),
        cutoff,
    )


def reject_risk(
    spark: SparkSession, data_dir: str, cutoff: date = RISK_CUTOFF
) -> DataFrame:
    """Predict the reject probability of incoming deliveries to help prioritize inspections."""
    inputs = open_inputs(spark, data_dir)
    return delivery_risk.reject_risk(
        _load_lines_with_promised_date(inputs),
        inputs.cleaned(RECEIPTS, through="qty_rejected"),
        cutoff,
    )


def category_demand(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Forecast the next quarter's weekly number of order lines in each category."""
    return demand.forecast_category_demand(
        open_inputs(spark, data_dir).cleaned(LINES, through="category"), cutoff
    )


def missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing spend categories from item names and units of measure."""
    return categories.impute_categories(
        open_inputs(spark, data_dir).cleaned(LINES, through="uom")
    )


def alternative_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to ten reliable suppliers that each department has not used, in the categories it buys."""
    inputs = open_inputs(spark, data_dir)
    return recommendations.recommend_suppliers(
        _load_lines_with_promised_date(inputs),
        inputs.cleaned(RECEIPTS, through="qty_rejected"),
        inputs.cleaned(SUPPLIERS, through="status"),
    )


def purchase_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order line for anomalies in price, quantity, buyer, supplier and contract coverage."""
    inputs = open_inputs(spark, data_dir)
    return anomalies.score_anomalies(
        inputs.cleaned(LINES, through="amount"),
        inputs.cleaned(CONTRACTS, through="end_date"),
    )

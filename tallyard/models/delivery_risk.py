"""Predict late deliveries, lead times and rejects from the data available at a cutoff date.

Outcomes on or after the cutoff are removed up front to prevent target leakage. `po_status` is
also excluded because it would leak a line's final outcome.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.models.regression import predict_outcome
from tallyard.operators.joins import lookup
from tallyard.plans.marts import aggregate_line_receipts

# Lines due shortly before the cutoff are right-censored: some late deliveries have not arrived yet. A dedicated
# feature absorbs this bias. It decays with this time constant and is zero for the lines being scored.
SETTLING_DAYS = 7


def _purchase_features(quantity_col: str, date_col: str) -> dict[str, Column]:
    angle = F.dayofyear(date_col) * (math.tau / 365.25)
    return {
        "is_off_contract": F.isnull("contract_id").cast("double"),
        "log_quantity": F.log(F.greatest(quantity_col, F.lit(1))),
        "season_cos": F.cos(angle),
        "season_sin": F.sin(angle),
    }


def _line_features() -> dict[str, Column]:
    deadline_tightness = F.exp(F.greatest("promised_days", F.lit(0)) / -7)
    censoring = F.when(F.isnull("outcome"), 0.0).otherwise(
        F.exp(F.greatest("days_due", F.lit(0)) / -SETTLING_DAYS)
    )
    return {
        **_purchase_features("qty_ordered", "promised_delivery_date"),
        "tightness": deadline_tightness,
        "unsettled": censoring,
    }


def _label_lines_as_of(
    lines: DataFrame, receipts: DataFrame, cutoff: date, outcome: Column
) -> DataFrame:
    """Return lines ordered and received before `cutoff` with labels, and lines ordered on or after it without.

    The `outcome` label expression can reference `promised_days` and `slip_days`, the number of days
    from the promised delivery date to the last receipt.
    """
    is_before_cutoff = F.col("po_date") < cutoff
    return (
        lines.dropna(subset=["po_line_id", "po_date", "promised_delivery_date"])
        .join(
            aggregate_line_receipts(receipts.filter(F.col("receipt_date") < cutoff)),
            "po_line_id",
            "left",
        )
        .withColumns(
            {
                "promised_days": F.datediff("promised_delivery_date", "po_date"),
                "slip_days": F.datediff("last_receipt_date", "promised_delivery_date"),
                "age_days": F.datediff(F.lit(cutoff), "po_date"),
                "days_due": F.datediff(F.lit(cutoff), "promised_delivery_date"),
            }
        )
        .withColumn("outcome", F.when(is_before_cutoff, outcome))
        .filter(F.isnotnull("outcome") | ~is_before_cutoff)
    )


def late_delivery_risk(
    lines: DataFrame, receipts: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the probability of a late final delivery for each line ordered on or after `cutoff`."""
    dataset = _label_lines_as_of(lines, receipts, cutoff, F.col("slip_days") > 0)
    predictions = predict_outcome(
        dataset, _line_features(), ["po_line_id", "supplier_id"], "binomial"
    )
    return predictions.withColumnRenamed("prediction", "late_probability")


def lead_times(
    lines: DataFrame, receipts: DataFrame, cutoff: date, robust_days: float = 30.0
) -> DataFrame:
    """Return the promised and predicted lead time in days for each line ordered on or after `cutoff`.

    Sample weights come from a pseudo-Huber loss centered on the promised date. This caps the influence
    of outliers, such as an extreme delay or a mistyped year, at about that of a `robust_days` delay.
    """
    promised_days = F.col("promised_days")
    slip_days = F.col("slip_days")
    dataset = _label_lines_as_of(lines, receipts, cutoff, slip_days)
    weight = 1 / F.hypot(slip_days / robust_days, F.lit(1))
    predictions = predict_outcome(
        dataset, _line_features(), ["po_line_id", "promised_days"], "gaussian", weight
    )
    predicted_days = F.greatest(promised_days + F.col("prediction"), F.lit(0.0))
    return predictions.select(
        "po_line_id", promised_days, predicted_days.alias("predicted_days")
    )


def reject_risk(lines: DataFrame, receipts: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability of inspection rejects for each delivery received on or after `cutoff`."""
    receipt_date = F.col("receipt_date")
    receipt_outcomes = (
        receipts.dropna(subset=["receipt_id", "receipt_date"])
        .withColumn("outcome", F.when(receipt_date < cutoff, F.col("qty_rejected") > 0))
        .filter(F.isnotnull("outcome") | (receipt_date >= cutoff))
        .select("receipt_id", "po_line_id", receipt_date, "qty_received", "outcome")
        .withColumn("age_days", F.datediff(F.lit(cutoff), receipt_date))
    )
    is_late = F.when(receipt_date > F.col("promised_delivery_date"), 1.0).otherwise(0.0)
    features = {
        **_purchase_features("qty_received", "receipt_date"),
        "is_late": is_late,
    }
    dataset = lookup(receipt_outcomes, lines, "po_line_id", "inner")
    predictions = predict_outcome(
        dataset, features, ["receipt_id", "supplier_id"], "binomial"
    )
    return predictions.withColumnRenamed("prediction", "reject_probability")

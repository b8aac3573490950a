"""Synthetic deliveries and their inspection results."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.sampling import exact_sample_predicate
from tallyard.synthetic import vocabulary as words
from tallyard.synthetic.parties import by_reliability
from tallyard.synthetic.scenario import Scenario

# (min, max) ranges: days early for on-time lines, days late by supplier reliability, days by which
# the first lot of a split delivery precedes the second, and that lot's share of the quantity.
EARLY_DAYS = (0, 3)
RELIABLE_LATE_DAYS = (1, 7)
UNRELIABLE_LATE_DAYS = (5, 25)
FIRST_LOT_DAYS = (1, 7)
FIRST_LOT_SHARE = (0.3, 0.7)

# Defect rate ranges mapped to their sampling weights.
RELIABLE_DEFECT_RATE_WEIGHTS = {(0.0, 0.01): 85, (0.01, 0.03): 13, (0.03, 0.06): 2}
UNRELIABLE_DEFECT_RATE_WEIGHTS = {(0.0, 0.02): 55, (0.02, 0.07): 35, (0.07, 0.15): 10}


def with_lots(
    lines: DataFrame, get_split_count: Callable[[int], int], scenario: Scenario
) -> DataFrame:
    """Add `lots`: 2 for a random sample of exactly `get_split_count(number of lines)` lines, and 1 for the rest."""
    is_split = exact_sample_predicate(
        lines, scenario.draws("delivery", "po_line_id").ticket("split"), get_split_count
    )
    return lines.withColumn("lots", F.when(is_split, 2).otherwise(1))


def receipts(lines: DataFrame, scenario: Scenario) -> DataFrame:
    """Explode lines into one row per lot, with `lot_no`, `receipt_date` and `qty_received`.

    `lines` must include `lots`, `is_late` and `is_unreliable`. Lot quantities sum to the ordered
    quantity, and receipt dates are at least one day after the order date.
    """
    rng = scenario.draws("delivery", "po_line_id")
    late_days = by_reliability(
        rng.integer("late", *UNRELIABLE_LATE_DAYS),
        rng.integer("late", *RELIABLE_LATE_DAYS),
    )
    offset_days = F.when(F.col("is_late"), late_days).otherwise(
        -rng.integer("early", *EARLY_DAYS)
    )
    is_advance_lot = F.col("lot_no") < F.col("lots")
    advance_days = F.when(
        is_advance_lot, rng.integer("sooner", *FIRST_LOT_DAYS)
    ).otherwise(0)
    arrival_date = F.date_add("promised_delivery_date", offset_days - advance_days)
    ordered_qty = F.col("qty_ordered")
    advance_qty = F.greatest(
        (ordered_qty * rng.uniform("share", *FIRST_LOT_SHARE)).cast("int"), F.lit(1)
    )
    return lines.withColumn(
        "lot_no", F.explode(F.sequence(F.lit(1), "lots"))
    ).withColumns(
        {
            "receipt_date": F.greatest(arrival_date, F.date_add("po_date", 1)),
            "qty_received": F.when(is_advance_lot, advance_qty).otherwise(
                ordered_qty - advance_qty * (F.col("lots") - 1)
            ),
        }
    )


def with_inspection(receipts_df: DataFrame, scenario: Scenario) -> DataFrame:
    """Split `qty_received` into accepted and rejected quantities, with higher defect rates where `is_unreliable`."""
    rng = scenario.draws("inspection", "receipt_id")

    def sample_defect_rate(range_weights: Mapping[tuple[float, float], int]) -> Column:
        return rng.mixture(
            "band",
            [rng.uniform("rate", *bounds) for bounds in range_weights],
            list(range_weights.values()),
        )

    received = F.col("qty_received")
    rejected = F.col("qty_rejected")
    defect_rate = by_reliability(
        sample_defect_rate(UNRELIABLE_DEFECT_RATE_WEIGHTS),
        sample_defect_rate(RELIABLE_DEFECT_RATE_WEIGHTS),
    )
    return receipts_df.withColumn(
        "qty_rejected", F.rint(received * defect_rate).cast("int")
    ).select(
        *receipts_df.columns,
        (received - rejected).alias("qty_accepted"),
        rejected,
        F.when(rejected > 0, rng.one_of("reason", words.REJECT_REASONS)).alias(
            "reject_reason"
        ),
    )

"""Spend analysis by organisation, supplier and item. Cancelled lines are included."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import stable_max_by
from tallyard.functions.measures import (
    TOTAL_TYPE,
    VALUE_TYPE,
    sum_money,
    month_start_of,
    coalesce_zero,
    percent,
    sum_if,
)
from tallyard.operators.joins import lookup
from tallyard.operators.running import BlockedWindow

ROLLUP_HIERARCHY = ("order_month", "plant", "dept_id", "buyer")


def compute_spend_rollup(lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Roll up line count, spend and off-contract spend at each hierarchy `depth`; depth 0 is the grand total.

    Lines are pre-aggregated to the finest grain to shrink the input to the join and the rollup's 5x row expansion.
    """
    pre_aggregated = lines.groupBy(
        month_start_of("po_date").alias("order_month"), "dept_id", "buyer"
    ).agg(
        F.count("*").alias("lines"),
        coalesce_zero(F.sum("amount")).alias("spend"),
        sum_if(F.isnull("contract_id"), "amount").alias("off_contract"),
    )
    return (
        lookup(pre_aggregated, departments.select("dept_id", "plant"), "dept_id")
        .rollup(*ROLLUP_HIERARCHY)
        .agg(
            (len(ROLLUP_HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("lines").alias("line_count"),
            sum_money("spend").alias("amount_total"),
            sum_money("off_contract").alias("amount_no_contract"),
        )
        .select(
            "depth",
            *ROLLUP_HIERARCHY,
            "line_count",
            "amount_total",
            "amount_no_contract",
        )
    )


def abc_classes(lines: DataFrame, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Rank suppliers with positive spend and assign ABC classes by the spend share of all higher-ranked suppliers."""
    rank_window = BlockedWindow(order=[F.desc("amount_total"), "supplier_id"])
    supplier_spend = rank_window.cut(
        lines.dropna(subset="supplier_id")
        .groupBy("supplier_id")
        .agg(sum_money("amount").alias("amount_total"))
        .filter("amount_total > 0")
    )
    preceding_spend = F.col("spent_ahead")
    grand_total = F.col("grand_total")
    abc_class = (
        F.when(preceding_spend * 100 < grand_total * a_pct, "A")
        .when(preceding_spend * 100 < grand_total * b_pct, "B")
        .otherwise("C")
    )
    return (
        rank_window.sum_before(
            supplier_spend, ahead=F.lit(1), spent_ahead="amount_total"
        )
        .withColumn(
            "grand_total", supplier_spend.agg(sum_money("amount_total")).scalar()
        )
        .select(
            "supplier_id",
            "amount_total",
            (F.col("ahead") + 1).alias("position"),
            percent(preceding_spend + F.col("amount_total"), grand_total).alias(
                "cumulative_share_pct"
            ),
            abc_class.alias("abc_class"),
        )
    )


def compute_supply_concentration(lines: DataFrame) -> DataFrame:
    """Return each item's top supplier by spend and the Herfindahl index across all its suppliers."""
    return (
        lines.dropna(subset=["item_id", "supplier_id"])
        .filter("amount > 0")
        .groupBy("item_id", "supplier_id")
        .agg(F.sum("amount").alias("spend"))
        .groupBy("item_id")
        .agg(
            F.count("*").alias("supplier_count"),
            sum_money("spend").alias("amount_total"),
            stable_max_by("supplier_id", "spend").alias("top_supplier_id"),
            percent(F.max("spend"), F.sum("spend")).alias("top_share_pct"),
            (F.sum(F.pow("spend", 2)) / F.pow(F.sum("spend"), 2)).alias(
                "concentration"
            ),
        )
    )


def decompose_spend_changes(
    lines: DataFrame, base_year: int, comparison_year: int
) -> DataFrame:
    """Decompose each category's spend change between two years into price, quantity, new and dropped item effects.

    An item's price effect is its comparison-year spend minus the cost of the same quantity at its base-year
    average price, rounded once. Only lines with an item and a positive quantity and amount are included.
    """
    years = {"before": base_year, "after": comparison_year}
    item_totals = (
        lines.filter(F.year("po_date").isin(*years.values()) & F.isnotnull("item_id"))
        .filter("qty_ordered > 0 AND amount > 0")
        .groupBy("category", "item_id")
        .agg(
            *(
                F.sum(F.when(F.year("po_date") == year, F.col(measure))).alias(
                    f"{measure}_{period}"
                )
                for measure in ("amount", "qty_ordered")
                for period, year in years.items()
            )
        )
    )
    amount_before = F.col("amount_before")
    amount_after = F.col("amount_after")
    # Use integer cents so that rounding happens only in the final division.
    numerator = _to_cents(amount_after) * F.col("qty_ordered_before") - _to_cents(
        amount_before
    ) * F.col("qty_ordered_after")
    price_effect = (
        _divide_half_up(numerator, F.col("qty_ordered_before")) * Decimal("0.01")
    ).cast(VALUE_TYPE)
    return item_totals.groupBy("category").agg(
        coalesce_zero(F.sum(amount_before)).cast(TOTAL_TYPE).alias("amount_before"),
        coalesce_zero(F.sum(amount_after)).cast(TOTAL_TYPE).alias("amount_after"),
        coalesce_zero(F.sum(price_effect)).cast(VALUE_TYPE).alias("price_effect"),
        coalesce_zero(F.sum(amount_after - amount_before - price_effect))
        .cast(VALUE_TYPE)
        .alias("quantity_effect"),
        sum_if(amount_before.isNull(), amount_after)
        .cast(TOTAL_TYPE)
        .alias("new_items_amount"),
        sum_if(amount_after.isNull(), amount_before)
        .cast(TOTAL_TYPE)
        .alias("dropped_items_amount"),
    )


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(28,0)")


def _divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide an integral decimal by a positive integer, rounding half away from zero. `div` would overflow a bigint."""
    remainder = dividend % divisor
    rounding_adjustment = (
        F.when(2 * remainder >= divisor, 1)
        .when(-2 * remainder >= divisor, -1)
        .otherwise(0)
    )
    return ((dividend - remainder) / divisor).cast(
        "decimal(32,0)"
    ) + rounding_adjustment

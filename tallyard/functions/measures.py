"""Business measures shared across jobs."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.entities import LINE_CANCELLED
from tallyard.functions.columns import ColumnOrName, as_column

# Decimal types for a single amount or ratio, a sum of amounts, and a price times a sum of quantities.
AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
VALUE_TYPE = "decimal(38,2)"


def _rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, factor: int
) -> Column:
    """Truncate the scaled quotient to three decimal places, then round it to two.

    Decimal division would round to six places first, causing double rounding for some ratios.
    """
    dividend, divisor = (
        as_column(operand).cast("decimal(30,2)") for operand in (numerator, denominator)
    )
    thousandths = F.call_function("div", dividend * (1000 * factor), divisor)
    return F.when(divisor != 0, (thousandths * Decimal("0.001")).cast(AMOUNT_TYPE))


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return 100 * part / total rounded half up to two decimals, or null if `total` is 0 or either is null."""
    return _rounded_ratio(part, total, 100)


def mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return total / count, rounded like `percent`. Spark's `avg` of integers returns an inexact double."""
    return _rounded_ratio(total, count, 1)


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`. Returns 0 if there are no non-null values."""
    return coalesce_zero(F.sum(F.when(condition, as_column(value))))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum `amount` and cast to the common type for spend totals. Returns null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def is_not_cancelled() -> Column:
    """Return true for order lines that are not cancelled, including those with a null status."""
    return ~F.equal_null("po_status", F.lit(LINE_CANCELLED))


def days_late(delivery_date: ColumnOrName, promised_date: ColumnOrName) -> Column:
    """Return the delivery delay in days, or 0 if the delivery was early or either date is null."""
    return F.greatest(F.datediff(delivery_date, promised_date), F.lit(0))


def month_start_of(date_col: ColumnOrName) -> Column:
    """Truncate `date_col` to the first day of its month."""
    return F.trunc(date_col, "month")


def week_start_of(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before `date_col`."""
    return F.trunc(date_col, "week")

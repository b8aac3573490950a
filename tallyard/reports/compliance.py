"""Point-in-time compliance reports on contract coverage and supplier approval."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.entities import SUPPLIER_BLOCKED
from tallyard.functions.columns import stable_max_by
from tallyard.functions.measures import (
    is_not_cancelled,
    sum_money,
    month_start_of,
    coalesce_zero,
)
from tallyard.operators.joins import lookup, lookup_as_of
from tallyard.plans.history import daily_supplier_records
from tallyard.storage.scratch import materialize


def _filter_valid_contracts(contracts: DataFrame) -> DataFrame:
    """Return the contracts that have an id and a supplier and cover at least one day."""
    return contracts.dropna(subset=["contract_id", "supplier_id"]).filter(
        "start_date <= coalesce(end_date, start_date)"
    )


def with_coverage_verdict(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add a `verdict` column: `covered`, or the first reason the referenced contract does not cover the line."""
    contract_terms = contracts.select(
        "contract_id", F.struct("supplier_id", "start_date", "end_date").alias("cited")
    )
    order_date = F.col("po_date")
    verdict = (
        F.when(F.isnull("contract_id"), "no_contract")
        .when(F.isnull("cited"), "unknown_contract")
        .when(F.expr("(supplier_id = cited.supplier_id) IS NOT TRUE"), "other_supplier")
        .when(F.isnull(order_date), "undated")
        .when(order_date < F.col("cited.start_date"), "before_start")
        .when(order_date > F.col("cited.end_date"), "after_end")
        .otherwise("covered")
    )
    return (
        lookup(lines, contract_terms, "contract_id")
        .withColumn("verdict", verdict)
        .drop("cited")
    )


def compliance_by_department(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Aggregate line count and spend by department and verdict. Unlike the contract flag, this ignores contract status."""
    return (
        with_coverage_verdict(lines, contracts)
        .groupBy("dept_id", "verdict")
        .agg(
            F.count("*").alias("line_count"),
            coalesce_zero(sum_money("amount")).alias("amount_total"),
        )
    )


def find_avoidable_off_contract_lines(
    lines: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return off-contract lines whose supplier had a contract for that category on the order date.

    The contract with the latest start date is suggested. To avoid joining lines directly to contracts,
    contracts are split into intervals, one per month with off-contract lines, and identical intervals
    are merged. This leaves at most 496 intervals per supplier, category and month for any number of
    contracts. The intervals are joined to the distinct order dates, and the result back to the lines.
    """
    join_keys = ["supplier_id", "category"]
    off_contract_lines = materialize(
        lines.filter("contract_id IS NULL")
        .dropna(subset=[*join_keys, "po_date"])
        .select("po_line_id", "dept_id", "amount", "po_date", *join_keys)
    )
    order_dates = off_contract_lines.select(
        *join_keys, month_start_of("po_date").alias("month"), "po_date"
    ).distinct()
    monthly_intervals = (
        lookup(
            _filter_valid_contracts(contracts),
            order_dates.drop("po_date").distinct(),
            join_keys,
            "inner",
        )
        .withColumns(
            {
                "since": F.greatest("start_date", "month"),
                "until": F.least("end_date", F.last_day("month")),
            }
        )
        .filter("since <= until")
        .groupBy(*join_keys, "month", "since", "until")
        .agg(
            F.count("*").alias("contracts"),
            stable_max_by("contract_id", F.unix_date("start_date")).alias(
                "contract_id"
            ),
            F.max("start_date").alias("start_date"),
        )
    )
    suggestions = (
        order_dates.join(monthly_intervals, [*join_keys, "month"])
        .filter("po_date BETWEEN since AND until")
        .groupBy(*join_keys, "po_date")
        .agg(
            F.sum("contracts").alias("fitting_count"),
            stable_max_by("contract_id", F.unix_date("start_date")).alias(
                "suggested_contract_id"
            ),
        )
    )
    return lookup(
        off_contract_lines, suggestions, [*join_keys, "po_date"], "inner"
    ).select(
        "po_line_id",
        "supplier_id",
        "dept_id",
        "amount",
        "fitting_count",
        "suggested_contract_id",
    )


def merge_coverage_periods(contracts: DataFrame) -> DataFrame:
    """Merge each supplier's overlapping or adjacent contract periods and compute the gap to the next period.

    Contracts are pre-aggregated by start date, which limits each window partition to one row per day.
    """
    # Sentinel for a null end date; it sorts after every date with a four-digit year.
    sentinel_date = F.expr("DATE '+10000-01-01'")
    supplier_window = Window.partitionBy("supplier_id").orderBy("start_date")
    previous_max_end = F.max("end_date").over(
        supplier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_period_start = F.expr("reach IS NULL OR datediff(start_date, reach) > 1")
    next_period_start = F.lead("covered_from").over(
        Window.partitionBy("supplier_id").orderBy("covered_from")
    )
    return (
        _filter_valid_contracts(contracts)
        .groupBy("supplier_id", "start_date")
        .agg(
            F.count("*").alias("contracts"),
            F.max(F.coalesce("end_date", sentinel_date)).alias("end_date"),
        )
        .withColumn("reach", previous_max_end)
        .withColumn(
            "covered_from",
            F.max(F.when(is_period_start, F.col("start_date"))).over(supplier_window),
        )
        .groupBy("supplier_id", "covered_from")
        .agg(
            F.max("end_date").alias("covered_to"),
            F.sum("contracts").alias("contract_count"),
        )
        .withColumn("covered_to", F.nullif("covered_to", sentinel_date))
        .withColumn("gap_days", F.datediff(next_period_start, "covered_to") - 1)
    )


def find_contracts_to_renew(
    contracts: DataFrame, lines: DataFrame, as_of: date, notice_days: int = 90
) -> DataFrame:
    """Return current contracts that expire within `notice_days` and have no later-ending contract in their group.

    Contracts are grouped by supplier and category, with null treated as a separate category.
    `recent_lines` and `recent_amount` measure the exposure: the non-cancelled lines ordered
    under the contract in the 365 days up to `as_of`.
    """
    group_keys = ["supplier_id", "category"]
    end_date = F.col("end_date")
    valid_contracts = _filter_valid_contracts(contracts)
    latest_end_dates = valid_contracts.groupBy(*group_keys).agg(
        F.max(end_date).alias("last_end"),
        F.bool_or(end_date.isNull()).alias("is_endless"),
    )
    is_expiring = (F.col("start_date") <= as_of) & end_date.between(
        as_of, as_of + timedelta(days=notice_days)
    )
    recent_totals = (
        lines.filter(
            F.datediff(F.lit(as_of), "po_date").between(0, 364) & is_not_cancelled()
        )
        .groupBy("contract_id")
        .agg(F.count("*").alias("lines"), sum_money("amount").alias("spend"))
    )
    return (
        lookup(
            valid_contracts.filter(is_expiring),
            latest_end_dates,
            group_keys,
            match_nulls=True,
        )
        .filter("end_date = last_end AND NOT is_endless")
        .join(recent_totals, "contract_id", "left")
        .select(
            "contract_id",
            *group_keys,
            end_date,
            F.datediff(end_date, F.lit(as_of)).alias("days_left"),
            coalesce_zero("lines").alias("recent_lines"),
            coalesce_zero("spend").alias("recent_amount"),
        )
    )


def find_blocked_supplier_orders(
    lines: DataFrame, raw_suppliers: DataFrame
) -> DataFrame:
    """Return the lines whose supplier was blocked as of the order date."""
    is_blocked = F.col("status") == SUPPLIER_BLOCKED
    status_history = daily_supplier_records(raw_suppliers).select(
        "supplier_id", "status", "valid_from"
    )
    first_blocked_dates = (
        status_history.filter(is_blocked)
        .groupBy("supplier_id")
        .agg(F.min("valid_from").alias("first_block"))
    )
    candidates = materialize(
        lookup(lines, first_blocked_dates, "supplier_id", "inner")
        .filter("po_date >= first_block")
        .select("po_line_id", "supplier_id", "po_date", "buyer", "amount")
    )
    return (
        lookup_as_of(candidates, status_history, "supplier_id", "po_date", "valid_from")
        .filter(is_blocked)
        .select(*candidates.columns, F.col("valid_from").alias("status_date"))
    )

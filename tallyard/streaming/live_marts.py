"""Micro-batch steps that incrementally update aggregates from ledger entries.

Each state table holds sums and counts, so weighted entries can be added or retracted. The counts
distinguish a zero sum from a sum with no non-null values, and identify groups that have become empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.entities import LINES, RECEIPTS
from tallyard.functions.measures import days_late, coalesce_zero, sum_if, week_start_of
from tallyard.operators.joins import filter_by_keys
from tallyard.plans import marts
from tallyard.plans.cleaning import flag_lines
from tallyard.storage.concurrency import run_concurrently
from tallyard.storage.warehouse import Transaction
from tallyard.streaming.ledger import RecordStateStore, publish

SPEND_TOTALS = "weekly_spend_totals"
WEEKLY_SPEND = "weekly_contract_spend"
SPEND_LINES = RecordStateStore(LINES, ("po_date", "contract_id", "amount"))
SPEND_SCHEMAS = dict.fromkeys(
    [SPEND_TOTALS, WEEKLY_SPEND],
    "week_start date, contract_flag string, line_count bigint, amount_total decimal(28,2)",
)

REJECT_TOTALS = "supplier_reject_totals"
SUPPLIER_REJECTS = "supplier_rejects"
REJECT_RECEIPTS = RecordStateStore(
    RECEIPTS, ("po_line_id", "qty_received", "qty_rejected")
)
REJECT_SCHEMAS = {
    REJECT_TOTALS: (
        "supplier_id string, receipts bigint, qty_received bigint, qty_rejected bigint, "
        "qty_received_values bigint, qty_rejected_values bigint"
    ),
    SUPPLIER_REJECTS: (
        "supplier_id string, supplier_name string, qty_received_total bigint, qty_rejected_total bigint, "
        "reject_share_pct decimal(18,2)"
    ),
}

DELIVERY_EVENTS = "delivery_events"
DELAY_HISTOGRAM = "supplier_delay_histogram"
SUPPLIER_DELAY = "supplier_delay"
DELAY_LINES = RecordStateStore(LINES, ("supplier_id", "promised_delivery_date"))
DELAY_RECEIPTS = RecordStateStore(RECEIPTS, ("po_line_id", "receipt_date"))
DELAY_SCHEMAS = {
    DELAY_HISTOGRAM: "supplier_id string, delay_days int, lines bigint",
    SUPPLIER_DELAY: (
        "supplier_id string, lines_total bigint, lines_delayed bigint, avg_delay_days decimal(18,2), max_delay_days int"
    ),
}


def _apply_deltas(
    draft: Transaction,
    table_name: str,
    deltas: DataFrame,
    keys: Sequence[str],
    members: str,
) -> DataFrame:
    """Merge `deltas` into an aggregate table, dropping groups whose `members` count falls to 0."""
    existing = draft.layer.read(table_name)
    agg_exprs = [
        coalesce_zero(F.sum(column)).cast(dtype).alias(column)
        for column, dtype in existing.dtypes
        if column not in keys
    ]
    return draft.replace(
        table_name,
        existing.unionByName(deltas)
        .groupBy(*keys)
        .agg(*agg_exprs)
        .filter(F.col(members) > 0),
    )


def update_weekly_spend(
    draft: Transaction, raw_lines: DataFrame, raw_contracts: DataFrame
) -> None:
    """Update line counts and spend by order week and contract flag. Late-arriving lines update their order week."""
    entries = SPEND_LINES.post(draft, raw_lines).dropna(subset="po_date")
    deltas = flag_lines(entries, raw_contracts).select(
        week_start_of("po_date").alias("week_start"),
        "contract_flag",
        F.col("weight").alias("line_count"),
        (F.col("weight") * F.col("amount")).alias("amount_total"),
    )
    _apply_deltas(
        draft,
        SPEND_TOTALS,
        deltas,
        ["week_start", "contract_flag"],
        members="line_count",
    )
    publish(draft, WEEKLY_SPEND, draft.table(SPEND_TOTALS))


def update_supplier_rejects(
    draft: Transaction, raw_receipts: DataFrame, lines: DataFrame, suppliers: DataFrame
) -> None:
    """Update the reject mart, weighting `lines` by `copies`. A corrected receipt is retracted from its old supplier."""
    qty_columns = ("qty_received", "qty_rejected")
    weight = F.col("weight").cast("bigint")
    agg_exprs = {
        "receipts": F.sum(weight),
        **{column: F.sum(weight * F.col(column)) for column in qty_columns},
        **{
            f"{column}_values": sum_if(F.isnotnull(column), weight)
            for column in qty_columns
        },
    }
    entries = REJECT_RECEIPTS.post(draft, raw_receipts)
    if draft.layer.row_count(REJECT_RECEIPTS.name):
        lines = filter_by_keys(lines, entries.select("po_line_id").distinct())
    deltas = (
        entries.groupBy("po_line_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(lines, "po_line_id")
        .select(
            "supplier_id",
            *((F.col(name) * F.col("copies")).alias(name) for name in agg_exprs),
        )
    )
    totals = _apply_deltas(
        draft, REJECT_TOTALS, deltas, ["supplier_id"], members="receipts"
    ).withColumns(
        {
            f"{column}_total": F.when(F.col(f"{column}_values") > 0, F.col(column))
            for column in qty_columns
        }
    )
    publish(
        draft,
        SUPPLIER_REJECTS,
        marts.with_name(marts.compute_reject_metrics(totals), suppliers),
    )


def union_lines_and_receipts(
    raw_lines: DataFrame, raw_receipts: DataFrame
) -> DataFrame:
    """Union both streams so they share micro-batches. Each row holds either a `line` or a `receipt` struct."""
    lines = raw_lines.select(F.struct("*").alias("line"))
    receipts = raw_receipts.select(F.struct("*").alias("receipt"))
    return lines.unionByName(receipts, allowMissingColumns=True)


def _build_delivery_events(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Combine both ledgers' entries into one table of promised-delivery and receipt events, dated by `day`."""
    promise_events = lines.select(
        "po_line_id", "weight", F.lit(True), "supplier_id", "promised_delivery_date"
    )
    receipt_events = receipts.select(
        "po_line_id", "weight", F.lit(False), F.lit(None), "receipt_date"
    )
    events = promise_events.union(receipt_events).toDF(
        "po_line_id", "weight", "is_promise", "supplier_id", "day"
    )
    return events.dropna(subset="po_line_id")


def _compute_delay_deltas(events: DataFrame) -> DataFrame:
    """Emit -1 for each line's previous delay and +1 for its updated delay. Requires each line's full event history."""
    is_promise = F.col("is_promise")
    day = F.col("day")
    return (
        events.groupBy("po_line_id", is_promise, "supplier_id", day)
        .agg(
            sum_if(~F.col("is_new"), "weight").alias("before"),
            F.sum("weight").alias("after"),
        )
        .selectExpr("*", "stack(2, -1, before, 1, after) AS (lines, standing)")
        .filter("standing > 0")
        .groupBy("po_line_id", "lines")
        .agg(
            (F.bool_or(is_promise) & F.bool_or(~is_promise)).alias("is_delivered"),
            F.max("supplier_id").alias("supplier_id"),
            days_late(
                F.max(F.when(~is_promise, day)), F.max(F.when(is_promise, day))
            ).alias("delay_days"),
        )
        .filter("is_delivered")
        .select("supplier_id", "delay_days", "lines")
    )


def update_supplier_delay(draft: Transaction, batch: DataFrame) -> None:
    """Update supplier delay metrics from a `union_lines_and_receipts` batch.

    Receipts are buffered in their ledger until the matching line arrives. Only lines affected by the
    batch are recomputed, from events stored sorted by line ID. Delays are stored as a histogram because
    a running maximum does not support retractions.
    """
    ledger_updates = {
        record_type: partial(
            ledger.post,
            draft,
            batch.dropna(subset=record_type).select(f"{record_type}.*"),
        )
        for record_type, ledger in (("line", DELAY_LINES), ("receipt", DELAY_RECEIPTS))
    }
    entries = run_concurrently(draft.layer.spark, ledger_updates).values()
    new_events = draft.append(
        DELIVERY_EVENTS, _build_delivery_events(*entries), sorted_by="po_line_id"
    )
    events = new_events.withColumn("is_new", F.lit(True))
    if draft.layer.row_count(DELIVERY_EVENTS):
        prior_events = filter_by_keys(
            draft.layer.read(DELIVERY_EVENTS),
            new_events.select("po_line_id").distinct(),
        )
        events = events.union(prior_events.withColumn("is_new", F.lit(False)))
    histogram = _apply_deltas(
        draft,
        DELAY_HISTOGRAM,
        _compute_delay_deltas(events),
        ["supplier_id", "delay_days"],
        "lines",
    )
    totals = (
        marts.delay_measures(F.col("delay_days"))
        .weighted("lines")
        .total(histogram, ["supplier_id"])
    )
    publish(
        draft,
        SUPPLIER_DELAY,
        marts.compute_delay_metrics(totals).drop("delayed_share_pct"),
    )

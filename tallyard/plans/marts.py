"""The six data marts covering delivery delays, rejected goods and off-contract spend.

To avoid join skew from hot line, contract or supplier keys, receipts are pre-aggregated before joining
to lines, lines are pre-aggregated before joining to contracts, and names are joined after the final aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.entities import (
    DEPARTMENTS,
    LINES,
    REASON_UNSPECIFIED,
    RECEIPTS,
    SUPPLIERS,
)
from tallyard.functions.measures import TOTAL_TYPE, days_late, mean, percent
from tallyard.operators.joins import lookup
from tallyard.operators.running import BlockedWindow
from tallyard.plans.counting import WeightedLines, MeasureSpec
from tallyard.storage.concurrency import run_concurrently
from tallyard.storage.scratch import materialize, release
from tallyard.storage.warehouse import Layer, Warehouse


def _worst_first_ordering(
    measures: Sequence[str], key_columns: Sequence[str]
) -> list[Column]:
    """Return a descending sort order on `measures`, with nulls first (worst) and `key_columns` as tie-breakers."""
    return [*map(F.desc_nulls_first, measures), *map(F.asc_nulls_last, key_columns)]


@dataclass(frozen=True)
class Mart:
    """A mart's table name, key columns and ranking measures (higher is worse)."""

    name: str
    key: tuple[str, ...]
    worst_by: tuple[str, ...] = ()

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """Sort within partitions so that a single-file mart is ordered for any reader."""
        return df.sortWithinPartitions(*_worst_first_ordering(self.worst_by, self.key))

    def read(self, layer: Layer) -> DataFrame:
        """Read and sort the stored mart, since row order is not guaranteed across files."""
        return layer.read(self.name).orderBy(
            *_worst_first_ordering(self.worst_by, self.key)
        )


DELAY = Mart(
    "dm_q1_supplier_delay", ("supplier_id",), ("delayed_share_pct", "avg_delay_days")
)
REJECTS = Mart(
    "dm_q2_supplier_rejects",
    ("supplier_id",),
    ("reject_share_pct", "qty_received_total"),
)
REJECT_REASONS = Mart(
    "dm_q2_supplier_reject_reasons",
    ("supplier_id", "reject_reason"),
    ("qty_rejected_total",),
)
CONTRACT_SHARE = Mart("dm_q3_contract_share", ("contract_flag",))
_OFF_CONTRACT_MEASURES = ("no_contract_share_pct", "amount_no_contract")
NO_CONTRACT_SUPPLIERS = Mart(
    "dm_q3_no_contract_suppliers", ("supplier_id",), _OFF_CONTRACT_MEASURES
)
NO_CONTRACT_DEPARTMENTS = Mart(
    "dm_q3_no_contract_depts", ("dept_id",), _OFF_CONTRACT_MEASURES
)
MARTS = (
    DELAY,
    REJECTS,
    REJECT_REASONS,
    CONTRACT_SHARE,
    NO_CONTRACT_SUPPLIERS,
    NO_CONTRACT_DEPARTMENTS,
)

_NAME_COLUMN_BY_ID = {"supplier_id": "supplier_name", "dept_id": "dept_name"}


def delay_measures(delay_days: Column) -> MeasureSpec:
    """Return the measures for the delay mart. Lines with a null `delay_days` are not counted."""
    predicates = {"lines_total": delay_days >= 0, "lines_delayed": delay_days > 0}
    sums = {name: pred.cast("int") for name, pred in predicates.items()}
    return MeasureSpec(
        {**sums, "days_total": delay_days}, maxima={"max_delay_days": delay_days}
    )


def _quantity_measures() -> MeasureSpec:
    return MeasureSpec(
        {
            "qty_received_total": F.col("qty_received"),
            "qty_rejected_total": F.col("qty_rejected"),
        }
    )


def _spend_measures() -> MeasureSpec:
    amount = F.col("amount")
    return MeasureSpec(
        {
            "amount_no_contract": F.when(F.isnull("contract_id"), amount),
            "amount_total": amount,
        }
    )


def _receipt_aggregates(receipts: DataFrame) -> list[Column]:
    aggs_by_column = {
        "receipt_date": F.max("receipt_date").alias("last_receipt_date"),
        "qty_received": F.sum("qty_received").alias("qty_received"),
        "qty_rejected": F.sum("qty_rejected").alias("qty_rejected"),
    }
    available_aggs = [
        agg for column, agg in aggs_by_column.items() if column in receipts.columns
    ]
    return [F.count("*").alias("receipt_count"), *available_aggs]


def aggregate_line_receipts(receipts: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each line's `receipt_count` and, if the source columns exist, `last_receipt_date` and total quantities."""
    return receipts.groupBy("po_line_id", *extra_keys).agg(
        *_receipt_aggregates(receipts)
    )


def line_delay_days() -> Column:
    """Return the days from the promised date to a line's last receipt, floored at 0, or null without receipts.

    Requires the columns produced by `aggregate_line_receipts`.
    """
    return F.when(
        F.col("receipt_count") > 0,
        days_late("last_receipt_date", "promised_delivery_date"),
    )


def compute_delay_metrics(totals: DataFrame) -> DataFrame:
    """Compute the delay mart's columns from per-supplier totals of `delay_measures`."""
    return totals.select(
        "supplier_id",
        "lines_total",
        "lines_delayed",
        percent("lines_delayed", "lines_total").alias("delayed_share_pct"),
        mean("days_total", "lines_total").alias("avg_delay_days"),
        "max_delay_days",
    )


def compute_reject_metrics(totals: DataFrame) -> DataFrame:
    """Compute the reject mart's columns from each supplier's `qty_received_total` and `qty_rejected_total`."""
    share = percent("qty_rejected_total", "qty_received_total").alias(
        "reject_share_pct"
    )
    return totals.select(
        "supplier_id", "qty_received_total", "qty_rejected_total", share
    )


def _compute_contract_share_metrics(totals: DataFrame) -> DataFrame:
    """Compute the contract-share mart from per-flag totals. The unpartitioned window covers at most three rows."""
    spend = F.col("amount_total").cast(TOTAL_TYPE)
    share = percent(spend, F.sum(spend).over(Window.partitionBy())).alias("share_pct")
    return totals.select("contract_flag", spend, share)


def _compute_no_contract_metrics(totals: DataFrame, key: str) -> DataFrame:
    amounts = [
        F.col(name).cast(TOTAL_TYPE) for name in ("amount_no_contract", "amount_total")
    ]
    share = percent(*amounts).alias("no_contract_share_pct")
    return totals.filter("amount_no_contract > 0").select(key, *amounts, share)


def with_name(metrics: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add the supplier or department name after the id, which must be the first column. Unmatched ids are kept."""
    key, *measures = metrics.columns
    return lookup(metrics, dimension.select(key, _NAME_COLUMN_BY_ID[key]), key).select(
        key, _NAME_COLUMN_BY_ID[key], *measures
    )


def supplier_delay(lines: WeightedLines, receipts: DataFrame) -> DataFrame:
    """Compute each supplier's late-delivery rate and days of delay, based on the last receipt of each line.

    Lines without a receipt are excluded. On-time lines are included in the average.
    """
    delivered = lines.extended(
        lines.rows.join(aggregate_line_receipts(receipts), "po_line_id")
    )
    return compute_delay_metrics(
        delivered.total(["supplier_id"], delay_measures(line_delay_days()))
    )


def supplier_rejects(lines: WeightedLines, receipts: DataFrame) -> DataFrame:
    """Compute each supplier's rejected share of the quantity received, summed across units of measure."""
    delivered = lines.extended(
        lines.rows.join(aggregate_line_receipts(receipts), "po_line_id")
    )
    return compute_reject_metrics(
        delivered.total(["supplier_id"], _quantity_measures())
    )


def supplier_reject_reasons(lines: WeightedLines, receipts: DataFrame) -> DataFrame:
    """Sum the rejected quantity per supplier and reason. Null reasons are grouped under `REASON_UNSPECIFIED`."""
    per_reason = aggregate_line_receipts(
        receipts.fillna({"reject_reason": REASON_UNSPECIFIED}), "reject_reason"
    )
    # Reasons are free text, so the number of rows per line is still unbounded after aggregation.
    delivered = lines.extended(lookup(per_reason, lines.rows, "po_line_id", "inner"))
    return delivered.total(["supplier_id", "reject_reason"], _quantity_measures()).drop(
        "qty_received_total"
    )


def contract_share(lines: WeightedLines) -> DataFrame:
    """Compute spend per `contract_flag` and its share of total spend."""
    return _compute_contract_share_metrics(
        lines.total(["contract_flag"], _spend_measures())
    )


def no_contract_spend(lines: WeightedLines, key: str) -> DataFrame:
    """Compute no-contract spend and its share of spend per `key`, keeping groups with positive no-contract spend."""
    return _compute_no_contract_metrics(lines.total([key], _spend_measures()), key)


def _aggregate_delivery_subtotals(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Aggregate quantities per supplier and specified reason, plus a rollup row per supplier.

    The rollup row has a null reason and holds the supplier's overall quantities and delays. Most receipts
    have no reason, so they are aggregated in two extra columns to avoid exploding them into a second row.
    """
    specified_reason = F.nullif("reject_reason", F.lit(REASON_UNSPECIFIED))
    rollup_key = F.lit(None).cast("string")
    grouping_keys = F.explode(F.array_distinct(F.array(rollup_key, specified_reason)))
    unspecified_aggs = {
        "unexplained_count": F.count_if(F.isnull(specified_reason)),
        "qty_unexplained": F.sum(
            F.when(F.isnull(specified_reason), F.col("qty_rejected"))
        ),
    }
    receipt_totals = (
        receipts.withColumn("reason", grouping_keys)
        .groupBy("po_line_id", "reason")
        .agg(
            *_receipt_aggregates(receipts),
            *(agg.alias(name) for name, agg in unspecified_aggs.items()),
        )
        .withColumnRenamed("reason", "reject_reason")
    )
    measures = (
        _quantity_measures()
        | delay_measures(line_delay_days())
        | MeasureSpec({n: F.col(n) for n in unspecified_aggs})
    )
    return measures.total(
        lookup(receipt_totals, lines, "po_line_id", "inner"),
        ["supplier_id", "reject_reason"],
    )


def build_marts(warehouse: Warehouse, notes: Mapping | None = None) -> None:
    """Atomically rebuild all six marts from the stored cleaned layer.

    The first three share a single join of the two large tables. The others share one aggregation of the lines.
    """
    entities = (LINES, RECEIPTS, SUPPLIERS, DEPARTMENTS)
    lines, receipts, suppliers, departments = (
        warehouse.dds.read(entity.name) for entity in entities
    )
    subtotals = [
        _aggregate_delivery_subtotals(lines, receipts),
        _spend_measures().total(lines, ["supplier_id", "dept_id", "contract_flag"]),
    ]
    materialize_tasks = {
        index: partial(materialize, df) for index, df in enumerate(subtotals)
    }
    deliveries, spend = run_concurrently(warehouse.spark, materialize_tasks).values()
    supplier_totals = deliveries.filter("reject_reason IS NULL")
    spend_by = partial(_spend_measures().of_subtotals().total, spend)
    by_reason = deliveries.dropna(subset="reject_reason").select(
        *REJECT_REASONS.key, "qty_rejected_total"
    )
    unspecified_totals = supplier_totals.filter("unexplained_count > 0")
    by_reason = by_reason.union(
        unspecified_totals.select(
            "supplier_id", F.lit(REASON_UNSPECIFIED), "qty_unexplained"
        )
    )
    mart_dfs = {
        DELAY: with_name(compute_delay_metrics(supplier_totals), suppliers),
        REJECTS: with_name(compute_reject_metrics(supplier_totals), suppliers),
        REJECT_REASONS: with_name(by_reason, suppliers),
        CONTRACT_SHARE: _compute_contract_share_metrics(spend_by(["contract_flag"])),
        NO_CONTRACT_SUPPLIERS: with_name(
            _compute_no_contract_metrics(spend_by(["supplier_id"]), "supplier_id"),
            suppliers,
        ),
        NO_CONTRACT_DEPARTMENTS: with_name(
            _compute_no_contract_metrics(spend_by(["dept_id"]), "dept_id"), departments
        ),
    }
    with warehouse.dm.draft(notes) as txn:
        txn.replace_all(
            {mart.name: mart.in_file_order(mart_dfs[mart]) for mart in MARTS}
        )
    release(deliveries, spend)


def rank_suppliers(lines: WeightedLines, receipts: DataFrame) -> DataFrame:
    """Return each supplier's 1-based rank in the delay, reject and no-contract marts, computed in a single pass."""
    measures = (
        delay_measures(line_delay_days()) | _quantity_measures() | _spend_measures()
    )
    with_receipts = lines.extended(
        lines.rows.join(aggregate_line_receipts(receipts), "po_line_id", "left")
    )
    totals = materialize(with_receipts.total(["supplier_id"], measures))
    suppliers_with_deliveries = totals.filter("lines_total > 0")
    metrics_by_mart = {
        DELAY: compute_delay_metrics(suppliers_with_deliveries),
        REJECTS: compute_reject_metrics(suppliers_with_deliveries),
        NO_CONTRACT_SUPPLIERS: _compute_no_contract_metrics(totals, "supplier_id"),
    }
    rank_inputs = [
        df.select(F.lit(mart.name), "supplier_id", *mart.worst_by)
        for mart, df in metrics_by_mart.items()
    ]
    rank_window = BlockedWindow(
        by=["mart"], order=_worst_first_ordering(("share", "volume"), ("supplier_id",))
    )
    blocks = rank_window.cut(
        reduce(DataFrame.union, rank_inputs).toDF(
            "mart", "supplier_id", "share", "volume"
        )
    )
    ranked = rank_window.sum_before(blocks, ahead=F.lit(1))
    return ranked.select("mart", "supplier_id", (F.col("ahead") + 1).alias("position"))

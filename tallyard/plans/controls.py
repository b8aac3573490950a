"""Row counts and control totals computed from the stored tables to validate a build."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.entities import CONTRACTS, LINES, RECEIPTS
from tallyard.functions.columns import ColumnOrName
from tallyard.functions.measures import TOTAL_TYPE, sum_money, coalesce_zero
from tallyard.plans import marts
from tallyard.plans.cleaning import IN_CONTRACT
from tallyard.storage.scratch import create_local_df
from tallyard.storage.warehouse import Warehouse

# Column summed as each table's control total after a refresh.
REFRESH_CONTROL_COLUMNS = {
    "stg": {},
    "dds": {LINES.name: "amount", RECEIPTS.name: "qty_received"},
    "dm": {
        marts.DELAY.name: "lines_delayed",
        marts.REJECTS.name: "qty_rejected_total",
        marts.REJECT_REASONS.name: "qty_rejected_total",
        marts.CONTRACT_SHARE.name: "amount_total",
        marts.NO_CONTRACT_SUPPLIERS.name: "amount_total",
        marts.NO_CONTRACT_DEPARTMENTS.name: "amount_total",
    },
}

# Columns used to reconcile the marts with each other and with the cleaned layer.
MART_CONTROL_COLUMNS = {
    **REFRESH_CONTROL_COLUMNS["dm"],
    marts.DELAY.name: "lines_total",
    marts.NO_CONTRACT_SUPPLIERS.name: "amount_no_contract",
    marts.NO_CONTRACT_DEPARTMENTS.name: "amount_no_contract",
}


def _compute_control_totals(
    warehouse: Warehouse,
    control_columns: Mapping[str, Mapping[str, ColumnOrName]],
    sql_prefix: str | None = None,
) -> DataFrame:
    """Compute row counts and control totals for all tables of the layers in `control_columns` in one aggregation."""
    layers = warehouse.layers

    def read_table(layer: str, table: str) -> DataFrame:
        if sql_prefix is None:
            return layers[layer].read(table)
        return warehouse.spark.table(f"{sql_prefix}{layer}.{table}")

    layer_tables = [
        (layer, table) for layer in control_columns for table in layers[layer].tables
    ]
    # Seed one row per table so that empty tables still appear in the report.
    seed_df = create_local_df(
        warehouse.spark,
        [
            (layer, table, 0, None, layers[layer].notes.get("attempt"))
            for layer, table in layer_tables
        ],
        f"layer string, table_name string, counted int, control {TOTAL_TYPE}, attempt int",
    )
    one, null = F.lit(1), F.lit(None)
    table_dfs = [
        read_table(layer, table).select(
            F.lit(layer),
            F.lit(table),
            one,
            control_columns[layer].get(table, null),
            null,
        )
        for layer, table in layer_tables
    ]
    return (
        reduce(DataFrame.union, table_dfs, seed_df)
        .groupBy("layer", "table_name")
        .agg(
            F.sum("counted").alias("row_count"),
            sum_money("control").alias("control_total"),
            F.max("attempt").alias("attempt"),
        )
    )


def refresh_totals(warehouse: Warehouse, sql_prefix: str | None = None) -> DataFrame:
    """Return each stored table's `row_count`, `control_total` and the refresh `attempt` that wrote it.

    Pass the `sql_prefix` the warehouse was registered under to read the tables by their SQL names.
    """
    return _compute_control_totals(warehouse, REFRESH_CONTROL_COLUMNS, sql_prefix)


def mart_totals(warehouse: Warehouse) -> DataFrame:
    """Return each mart's `row_count` and `control_total`. The totals of the two reject marts must match."""
    return _compute_control_totals(warehouse, {"dm": MART_CONTROL_COLUMNS}).select(
        "table_name", "row_count", "control_total"
    )


def count_marked_rows(warehouse: Warehouse) -> DataFrame:
    """Count each cleaned table's rows, and those holding a specific value set by the cleaning rules.

    `marked_count` counts contracts with a lead time of 0, in-contract lines and non-rejected receipts.
    """
    predicates = {
        CONTRACTS.name: F.col("agreed_lead_time_days") == 0,
        LINES.name: F.col("contract_flag") == IN_CONTRACT,
        RECEIPTS.name: ~F.col("is_rejected"),
    }
    counts = _compute_control_totals(
        warehouse,
        {"dds": {table: pred.cast("int") for table, pred in predicates.items()}},
    )
    marked_count = F.when(
        F.col("table_name").isin(*predicates),
        coalesce_zero("control_total").cast("bigint"),
    )
    return counts.select("table_name", "row_count", marked_count.alias("marked_count"))

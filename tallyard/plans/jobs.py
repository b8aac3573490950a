"""Warehouse pipeline jobs, each runnable independently on the tables in `data_dir`.

Jobs that persist tables write to the warehouse at `out_dir`, or to a temporary location if it is
omitted, and return the written data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.entities import (
    CONTRACTS,
    DEPARTMENTS,
    ENTITIES,
    LINES,
    RECEIPTS,
    SUPPLIERS,
    Entity,
)
from tallyard.plans import controls, history, incremental, marts, staging, star
from tallyard.plans.cleaning import (
    RULES_WITH_DEFAULTS,
    STANDARD_RULES,
    CleaningRules,
    publish_cleaned,
)
from tallyard.plans.inputs import Inputs, open_inputs
from tallyard.sources.csv_format import extract_path
from tallyard.sources.csv_reader import read_csv
from tallyard.sources.csv_writer import export_tables
from tallyard.sources.tables import read_landed_files, read_line_updates
from tallyard.storage.scratch import new_scratch_path
from tallyard.storage.warehouse import Layer, Warehouse


def load_landed_drops(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each batch of landed CSV files into staging and report the load status per entity."""
    return staging.load_drops(
        Layer.at(spark, out_dir, "stg"), read_landed_files(spark, data_dir)
    )


def scan_line_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read all landed order-line files into raw string columns, rejecting and logging malformed files."""
    files = read_landed_files(spark, data_dir).filter(F.col("entity") == LINES.name)
    with Layer.at(
        spark, out_dir, "scanned_line_files"
    ).draft() as txn, staging.traced_tables(files, [LINES]) as tables:
        written = txn.replace_all(tables)
    staging.log_rejected_files(written[staging.FILE_LOG])
    return written[LINES.name].drop("drop_date")


def export_extracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the five raw tables as CSV extracts and return the order lines read back from the export."""
    inputs = open_inputs(spark, data_dir)
    export_dir = out_dir or new_scratch_path(spark, "export")
    export_tables(
        spark, {entity: inputs.raw(entity) for entity in ENTITIES}, export_dir
    )
    return read_csv(spark, extract_path(export_dir, LINES), LINES)


def _clean_entity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    entity: Entity,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    layer = Layer.at(spark, out_dir, "dds")
    publish_cleaned(layer, open_inputs(spark, data_dir).raw, [entity], rules)
    return layer.read(entity.name)


def clean_suppliers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, cast and deduplicate suppliers, keeping the latest record for each."""
    return _clean_entity(spark, data_dir, out_dir, SUPPLIERS)


def clean_departments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate purchasing departments."""
    return _clean_entity(spark, data_dir, out_dir, DEPARTMENTS)


def clean_contracts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, cast and deduplicate contracts."""
    return _clean_entity(spark, data_dir, out_dir, CONTRACTS)


def clean_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean order lines and flag them by contract status, fanning each out to one row per staged contract row."""
    return _clean_entity(spark, data_dir, out_dir, LINES)


def clean_lines_once(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean order lines and flag them by whether an active contract exists, keeping one row per line."""
    return _clean_entity(
        spark, data_dir, out_dir, LINES, CleaningRules(multiply_lines=False)
    )


def clean_receipts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, cast and deduplicate receipts, and flag those with rejected goods."""
    return _clean_entity(spark, data_dir, out_dir, RECEIPTS)


def clean_all_with_defaults(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the cleaned layer with one row per line and defaults filled in, and return its control counts."""
    warehouse = Warehouse(spark, out_dir)
    publish_cleaned(
        warehouse.dds, open_inputs(spark, data_dir).raw, ENTITIES, RULES_WITH_DEFAULTS
    )
    return controls.count_marked_rows(warehouse)


def build_all_marts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned tables, build all six marts from them, and return control totals for reconciliation."""
    warehouse = Warehouse(spark, out_dir)
    publish_cleaned(
        warehouse.dds,
        open_inputs(spark, data_dir).raw,
        [SUPPLIERS, DEPARTMENTS, LINES, RECEIPTS],
    )
    marts.build_marts(warehouse)
    return controls.mart_totals(warehouse)


def _overwrite_mart(mart: marts.Mart, df: DataFrame, out_dir: str | None) -> DataFrame:
    layer = Layer.at(df.sparkSession, out_dir, "dm")
    layer.store(mart.name, mart.in_file_order(df))
    return mart.read(layer)


def _with_supplier_name(metrics: DataFrame, inputs: Inputs) -> DataFrame:
    return marts.with_name(metrics, inputs.cleaned(SUPPLIERS, through="supplier_name"))


def supplier_delay_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the mart of late-delivery rate and days of delay per supplier."""
    inputs = open_inputs(spark, data_dir)
    metrics = marts.supplier_delay(
        inputs.counted_lines(through="promised_delivery_date"),
        inputs.cleaned(RECEIPTS, through="receipt_date"),
    )
    return _overwrite_mart(marts.DELAY, _with_supplier_name(metrics, inputs), out_dir)


def supplier_rejects_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the mart of rejected quantity as a share of received quantity per supplier."""
    inputs = open_inputs(spark, data_dir)
    metrics = marts.supplier_rejects(
        inputs.counted_lines(through="contract_id"),
        inputs.cleaned(RECEIPTS, through="qty_rejected"),
    )
    return _overwrite_mart(marts.REJECTS, _with_supplier_name(metrics, inputs), out_dir)


def reject_reasons_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the mart of rejected quantity per supplier and reject reason."""
    inputs = open_inputs(spark, data_dir)
    metrics = marts.supplier_reject_reasons(
        inputs.counted_lines(through="contract_id"), inputs.cleaned(RECEIPTS)
    )
    return _overwrite_mart(
        marts.REJECT_REASONS, _with_supplier_name(metrics, inputs), out_dir
    )


def contract_share_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the mart of total spend broken down by active, expired and missing contracts."""
    metrics = marts.contract_share(
        open_inputs(spark, data_dir).counted_lines(through="amount")
    )
    return _overwrite_mart(marts.CONTRACT_SHARE, metrics, out_dir)


def no_contract_suppliers_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the mart of suppliers with no-contract spend and its share of their total spend."""
    inputs = open_inputs(spark, data_dir)
    metrics = marts.no_contract_spend(
        inputs.counted_lines(through="amount"), "supplier_id"
    )
    return _overwrite_mart(
        marts.NO_CONTRACT_SUPPLIERS, _with_supplier_name(metrics, inputs), out_dir
    )


def no_contract_departments_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the mart of departments with no-contract spend and its share of their total spend."""
    inputs = open_inputs(spark, data_dir)
    metrics = marts.no_contract_spend(inputs.counted_lines(through="amount"), "dept_id")
    enriched_df = marts.with_name(
        metrics, inputs.cleaned(DEPARTMENTS, through="dept_name")
    )
    return _overwrite_mart(marts.NO_CONTRACT_DEPARTMENTS, enriched_df, out_dir)


def worst_supplier_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers, worst first, on each of delays, rejects and no-contract spend."""
    inputs = open_inputs(spark, data_dir)
    lines = inputs.counted_lines(through="promised_delivery_date")
    return marts.rank_suppliers(lines, inputs.cleaned(RECEIPTS, through="qty_rejected"))


def upsert_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new and changed daily extracts into the stored order lines, and return all lines."""
    store = incremental.LineStore(Layer.at(spark, out_dir, "current_lines"))
    store.initialize(open_inputs(spark, data_dir).cleaned(LINES))
    store.merge(read_line_updates(spark, data_dir))
    return store.current()


def line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines inserted or updated by the daily extracts, with amount and promised-date deltas."""
    return incremental.build_change_log(
        open_inputs(spark, data_dir).cleaned(LINES), read_line_updates(spark, data_dir)
    )


def daily_contract_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the contract-share mart incrementally from the daily extracts and return its daily snapshots."""
    inputs = open_inputs(spark, data_dir)
    store = incremental.ContractShareStore(
        Layer.at(spark, out_dir, "current_contract_share"), inputs.raw(CONTRACTS)
    )
    store.initialize(inputs.cleaned(LINES, through="amount"))
    store.merge(read_line_updates(spark, data_dir))
    return store.history()


def supplier_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each supplier's name, status and payment terms."""
    versions = history.supplier_history(open_inputs(spark, data_dir).raw(SUPPLIERS))
    return Layer.at(spark, out_dir, "history").store("supplier_history", versions)


def purchase_star(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish a star schema for dashboards: order-line facts with supplier, department and item dimensions."""
    inputs = open_inputs(spark, data_dir)
    layer = Layer.at(spark, out_dir, "star")
    versions = history.supplier_history(inputs.raw(SUPPLIERS))
    star.publish_star(
        layer,
        inputs.cleaned(LINES, through="amount"),
        versions,
        inputs.cleaned(DEPARTMENTS),
    )
    return star.read_denormalized_purchases(layer)

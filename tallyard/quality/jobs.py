"""Data quality jobs that run on the tables in `data_dir`."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallyard.entities import CONTRACTS, ENTITIES, LINES, RECEIPTS
from tallyard.functions.parsing import Formats, has_malformed_value
from tallyard.plans.inputs import open_inputs
from tallyard.quality import quarantine, reconciliation, record_audits, staging_audits
from tallyard.sources.landed_files import inspect_files
from tallyard.sources.tables import read_landed_files, read_line_updates
from tallyard.storage.warehouse import Layer


def validate_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed CSV file is loadable, with the reason for any rejection."""
    inspected_files = inspect_files(read_landed_files(spark, data_dir))
    return inspected_files.select(
        "file_id", "entity", "verdict", "record_count", "ragged_count", "header_matches"
    )


def quarantine_line_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the daily extracts into accepted and quarantined tables, and list every malformed value."""
    layer = Layer.at(spark, out_dir, "screened_line_updates")
    quarantine.split_malformed(layer, read_line_updates(spark, data_dir), LINES)
    return quarantine.find_malformed_values(
        layer.read(quarantine.QUARANTINED), LINES, "po_line_id", "extract_date"
    )


def recover_line_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    formats: Formats = quarantine.LOCAL_FORMATS,
) -> DataFrame:
    """Recover malformed rows in the daily extracts by reparsing them with local date and number formats."""
    malformed_rows = read_line_updates(spark, data_dir).filter(
        has_malformed_value(LINES)
    )
    outcomes = quarantine.recover_quarantined(
        Layer.at(spark, out_dir, "recovered_line_updates"),
        malformed_rows,
        LINES,
        formats,
    )
    return outcomes.select(
        "po_line_id",
        "extract_date",
        *LINES.typed_columns,
        "malformed_count",
        "released",
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate business keys in staging and the columns in which their rows differ."""
    tables = open_inputs(spark, data_dir)
    return reduce(
        DataFrame.union,
        (
            staging_audits.find_duplicate_keys(tables.raw(entity), entity)
            for entity in ENTITIES
        ),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column: null, blank, padded and distinct counts, and the most frequent value."""
    tables = open_inputs(spark, data_dir)
    return staging_audits.column_profile(
        {entity: tables.raw(entity) for entity in ENTITIES}
    )


def dominant_line_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which suppliers, contracts, departments and items account for at least 1% of the raw lines."""
    columns = ["supplier_id", "contract_id", "dept_id", "item_id"]
    return staging_audits.estimate_frequent_values(
        open_inputs(spark, data_dir).raw(LINES), columns
    )


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphan foreign keys: referenced supplier, contract, department and line ids that do not exist."""
    return record_audits.find_orphan_keys(open_inputs(spark, data_dir))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines, contracts and receipts that violate row-level or cross-table consistency rules."""
    tables = open_inputs(spark, data_dir)
    return record_audits.find_rule_violations(
        tables.cleaned(LINES),
        tables.cleaned(RECEIPTS, through="qty_rejected"),
        tables.cleaned(CONTRACTS, through="end_date"),
    )


def contract_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate contract rows inflate each supplier's line count and spend."""
    tables = open_inputs(spark, data_dir)
    return record_audits.measure_contract_fanout(
        tables.cleaned(LINES, through="amount"), tables.raw(CONTRACTS)
    )


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly spend between staging and the marts."""
    tables = open_inputs(spark, data_dir)
    return reconciliation.reconcile_spend(
        tables.raw(LINES),
        tables.cleaned(LINES, through="amount"),
        tables.counted_lines(through="amount"),
    )

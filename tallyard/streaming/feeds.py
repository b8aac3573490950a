"""Micro-batch handlers that load files into staging, upsert suppliers and append rejections to a feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.entities import ENTITIES, RECEIPTS, SUPPLIERS
from tallyard.functions.measures import VALUE_TYPE
from tallyard.operators.joins import lookup
from tallyard.plans.cleaning import parse_columns
from tallyard.plans.staging import FILE_LOG, log_rejected_files, traced_tables
from tallyard.sources.landed_files import is_loadable_file
from tallyard.storage.scratch import cached
from tallyard.storage.warehouse import Transaction, Layer, Table
from tallyard.streaming.ledger import RecordStateStore, publish

SUPPLIER_VERSIONS = RecordStateStore(SUPPLIERS, tuple(SUPPLIERS.columns))
SUPPLIERS_SCHEMA = (
    "supplier_id string, supplier_name string, inn string, kpp string, ogrn string, region string, city string, "
    "status string, payment_terms string, created_at date, updated_at date"
)

# The supplier table as of the last micro-batch, even if it could not be published, hash-partitioned by supplier ID.
MERGED_SUPPLIERS = "merged_suppliers"
SUPPLIER_PARTS = 32

REJECT_FEED = "rejected_receipts"
REJECT_FEED_SCHEMA = (
    "receipt_id string, po_line_id string, receipt_date date, qty_rejected int, reject_reason string, "
    f"supplier_id string, rejected_value {VALUE_TYPE}"
)


def ingest_files(draft: Transaction, files: DataFrame) -> None:
    """Append records from valid files to their staging tables, and quarantine malformed files in the file log."""
    with traced_tables(files) as tables:
        log_rejected_files(draft.append_all(tables)[FILE_LOG])


def summarize_ingestion(layer: Layer) -> DataFrame:
    """Count loaded files, rejected files and staged rows per drop date and entity."""
    files_df = layer.read(FILE_LOG).select(
        "drop_date", "entity", is_loadable_file().alias("is_loaded")
    )
    staged_dfs = [
        layer.read(entity.name).select("drop_date", F.lit(entity.name), F.lit(None))
        for entity in ENTITIES
    ]
    return (
        reduce(DataFrame.union, staged_dfs, files_df)
        .groupBy("drop_date", "entity")
        .agg(
            F.count_if("is_loaded").alias("files_loaded"),
            F.count_if(~F.col("is_loaded")).alias("files_refused"),
            F.count_if(F.isnull("is_loaded")).alias("rows_staged"),
        )
    )


def merge_suppliers(
    draft: Transaction, raw_suppliers: DataFrame, parts: int = SUPPLIER_PARTS
) -> None:
    """Upsert records that supersede all previously seen versions into the cleaned supplier table.

    Only affected partitions are rewritten. The partition count, `parts`, is fixed by the first micro-batch.
    """
    parts = draft.notes["supplier_parts"] = draft.layer.notes.get(
        "supplier_parts", parts
    )
    partition_col = F.pmod(F.xxhash64(SUPPLIERS.key), parts).alias("part")
    upserts_df = (
        SUPPLIER_VERSIONS.post(draft, raw_suppliers).filter("weight > 0").drop("weight")
    )
    partition_ids = [
        row.part for row in upserts_df.select(partition_col).distinct().collect()
    ]
    table = draft.layer.tables.get(MERGED_SUPPLIERS, Table(SUPPLIERS_SCHEMA))
    affected = table.parts(partition_ids)
    unchanged_df = lookup(
        draft.layer.scan(affected),
        upserts_df.select(SUPPLIERS.key),
        SUPPLIERS.key,
        "anti",
        match_nulls=True,
    )
    merged_df = (
        unchanged_df.union(upserts_df)
        .select("*", partition_col)
        .hint("rebalance", "part")
    )
    unaffected_folders = {
        folder: count
        for folder, count in table.folders.items()
        if folder not in affected.folders
    }
    rewritten = draft.layer.write_parts(
        MERGED_SUPPLIERS, merged_df, "part", partition_ids
    )
    draft.tables[MERGED_SUPPLIERS] = Table(
        table.schema, unaffected_folders | rewritten.folders
    )
    publish(draft, SUPPLIERS.name, draft.tables[MERGED_SUPPLIERS])


def deduplicate_rejections(raw_receipts: DataFrame) -> DataFrame:
    """Return a deduplicated stream of receipts with a rejected quantity. A correction is emitted as a new row.

    No watermark is set because duplicates must be detected however late they arrive.
    """
    return (
        parse_columns(raw_receipts, RECEIPTS)
        .filter("qty_rejected > 0")
        .select(
            "receipt_id", "po_line_id", "receipt_date", "qty_rejected", "reject_reason"
        )
        .dropDuplicates()
    )


def feed_rejections(
    draft: Transaction, rejections: DataFrame, lines: DataFrame
) -> None:
    """Append rejections to the feed, enriched with the order line's supplier and valued at its unit price."""
    rejected_value = (
        (F.col("qty_rejected") * F.col("unit_price"))
        .cast(VALUE_TYPE)
        .alias("rejected_value")
    )
    with cached(rejections):
        # For a small batch, the semi join filters order lines during the scan instead of shuffling them all.
        matched_lines_df = lines.join(
            rejections.select("po_line_id").distinct(), "po_line_id", "semi"
        )
        enriched_df = lookup(rejections, matched_lines_df, "po_line_id").select(
            *rejections.columns, "supplier_id", rejected_value
        )
        draft.append(REJECT_FEED, enriched_df)

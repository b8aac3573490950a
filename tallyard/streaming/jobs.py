"""Streaming jobs, each reading a directory of raw Parquet tables that continually receive new files.

A job processes the data that has arrived since its last run with the same `out_dir`, stops, and returns its
stored result. If `every` is set to a trigger interval, such as "1 minute", it keeps running instead. A job that
maintains aggregates fails to resume if its static input tables have changed. While a malformed record is in
effect, the job's last valid result stays published, and the job raises `MalformedValueError` if it stops.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyard.entities import CONTRACTS, LINES, RECEIPTS, SUPPLIERS
from tallyard.plans.cleaning import flag_line_copies
from tallyard.plans.inputs import RawTables
from tallyard.plans.staging import LINEAGE_SCHEMAS
from tallyard.sources.tables import read_raw, stream_landed_files, stream_raw
from tallyard.storage.scratch import materialize
from tallyard.storage.warehouse import Layer
from tallyard.streaming import feeds, live_marts, runner
from tallyard.streaming.ledger import read_current


def ingest_landed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load each landed CSV file into staging exactly once, quarantining malformed files."""
    layer = Layer.at(spark, out_dir, "live_staging")
    layer.create_missing(LINEAGE_SCHEMAS)
    runner.run(stream_landed_files(spark, data_dir), layer, feeds.ingest_files, every)
    return feeds.summarize_ingestion(layer)


def rejected_receipts_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Publish a deduplicated feed of rejected deliveries, with supplier and value, for quality control."""
    layer = Layer.at(spark, out_dir, "live_reject_feed")
    layer.create_missing({feeds.REJECT_FEED: feeds.REJECT_FEED_SCHEMA})
    lines_df = RawTables(spark, data_dir).cleaned(LINES, through="unit_price")
    process_batch = partial(
        feeds.feed_rejections,
        lines=materialize(lines_df.select("po_line_id", "supplier_id", "unit_price")),
    )
    runner.run(
        feeds.deduplicate_rejections(stream_raw(spark, data_dir, RECEIPTS)),
        layer,
        process_batch,
        every,
    )
    return layer.read(feeds.REJECT_FEED)


def live_suppliers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the cleaned supplier table from record versions that may arrive out of order."""
    layer = Layer.at(spark, out_dir, "live_suppliers")
    layer.create_missing({SUPPLIERS.name: feeds.SUPPLIERS_SCHEMA})
    runner.run(
        stream_raw(spark, data_dir, SUPPLIERS), layer, feeds.merge_suppliers, every
    )
    return read_current(layer, SUPPLIERS.name)


def live_supplier_rejects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the supplier reject mart as receipts arrive, are resent or are corrected."""
    layer = Layer.at(spark, out_dir, "live_supplier_rejects")
    tables = RawTables(spark, data_dir)
    layer.create_missing(live_marts.REJECT_SCHEMAS)
    lines_df = flag_line_copies(
        tables.cleaned(LINES, through="contract_id"), tables.raw(CONTRACTS)
    )
    lines_df = runner.pin_snapshot(
        layer,
        "lines",
        lines_df.select(LINES.key, "supplier_id", "copies").sortWithinPartitions(
            LINES.key
        ),
    )
    suppliers_df = materialize(
        tables.cleaned(SUPPLIERS, through="supplier_name").select(
            "supplier_id", "supplier_name"
        )
    )
    process_batch = partial(
        live_marts.update_supplier_rejects, lines=lines_df, suppliers=suppliers_df
    )
    runner.run(stream_raw(spark, data_dir, RECEIPTS), layer, process_batch, every)
    return read_current(layer, live_marts.SUPPLIER_REJECTS)


def live_supplier_delay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update supplier delay metrics as order lines and receipts arrive in any order."""
    layer = Layer.at(spark, out_dir, "live_supplier_delay")
    layer.create_missing(live_marts.DELAY_SCHEMAS)
    combined_df = live_marts.union_lines_and_receipts(
        stream_raw(spark, data_dir, LINES), stream_raw(spark, data_dir, RECEIPTS)
    )
    runner.run(combined_df, layer, live_marts.update_supplier_delay, every)
    return read_current(layer, live_marts.SUPPLIER_DELAY)


def live_weekly_spend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update weekly spend by contract flag as order lines arrive, including late records."""
    layer = Layer.at(spark, out_dir, "live_weekly_spend")
    layer.create_missing(live_marts.SPEND_SCHEMAS)
    contracts_df = runner.pin_snapshot(
        layer,
        "contracts",
        read_raw(spark, data_dir, CONTRACTS).select("contract_id", "status"),
    )
    process_batch = partial(live_marts.update_weekly_spend, raw_contracts=contracts_df)
    runner.run(stream_raw(spark, data_dir, LINES), layer, process_batch, every)
    return read_current(layer, live_marts.WEEKLY_SPEND)

"""Jobs that generate synthetic data using the row counts or keys of the source tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.entities import CONTRACTS, LINES, RECEIPTS, SUPPLIERS
from tallyard.functions.measures import is_not_cancelled
from tallyard.operators.joins import lookup
from tallyard.operators.sampling import (
    WeightedChoice,
    exact_sample_predicate,
    mark_one_per_group,
)
from tallyard.plans.inputs import open_inputs
from tallyard.storage.scratch import materialize, new_scratch_path
from tallyard.synthetic import dataset, deliveries, orders, parties
from tallyard.synthetic.scenario import DEFAULT_SCENARIO, Scenario


def synthetic_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scenario: Scenario = DEFAULT_SCENARIO,
) -> DataFrame:
    """Write five related CSV extracts sized from the source tables, and check their keys and referential integrity."""
    tables = open_inputs(spark, data_dir)
    extract_dir = out_dir or new_scratch_path(spark, "extracts")
    supplier_count, contract_count, line_count = (
        tables.raw(entity).count() for entity in (SUPPLIERS, CONTRACTS, LINES)
    )
    row_counts = dataset.Sizes(
        suppliers=supplier_count,
        contracts=contract_count,
        lines=line_count,
        receipts=line_count * 6 // 5,
    )
    dataset.write_dataset(spark, extract_dir, row_counts, scenario)
    return dataset.check_dataset(spark, extract_dir)


def synthetic_suppliers(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Generate one supplier per source supplier record, including its internal reliability and order weight."""
    return parties.suppliers(
        spark, open_inputs(spark, data_dir).raw(SUPPLIERS).count(), scenario
    )


def synthetic_contracts(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Generate one contract per source contract record, with a skewed distribution over the source suppliers."""
    tables = open_inputs(spark, data_dir)
    suppliers = tables.cleaned(SUPPLIERS, through="payment_terms").dropna(
        subset="supplier_id"
    )
    supplier_sampler = parties.build_supplier_sampler(
        parties.with_order_weight(suppliers, scenario), "payment_terms"
    )
    return parties.contracts(
        spark, tables.raw(CONTRACTS).count(), supplier_sampler, scenario
    ).drop("contract_no", "category")


def synthetic_orders(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Randomly assign each source order a new date, a delay flag and optionally one of its supplier's contracts."""
    tables = open_inputs(spark, data_dir)
    lines = tables.cleaned(LINES, through="supplier_id").dropna(
        subset=["po_id", "supplier_id"]
    )
    source_orders = materialize(
        lines.groupBy("po_id").agg(F.min("supplier_id").alias("supplier_id"))
    )
    source_orders = parties.mark_unreliable(source_orders, scenario).withColumn(
        "late_order_rate", parties.typical_late_rate()
    )
    headers = orders.with_order_header(
        orders.with_contract_and_delay(
            source_orders, tables.cleaned(CONTRACTS), scenario
        ),
        scenario,
    )
    return headers.select(
        "po_id", "supplier_id", "is_unreliable", "po_date", "contract_id", "is_delayed"
    )


def synthetic_lines(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Generate one sequentially numbered order line per source line, grouped into orders."""
    layout = orders.generate_order_layout(
        spark, open_inputs(spark, data_dir).raw(LINES).count(), scenario
    )
    return orders.generate_order_lines(
        orders.with_order_header(layout, scenario), scenario
    ).select(
        "po_id",
        "po_line_id",
        "po_date",
        "item_id",
        "uom",
        "qty_ordered",
        "unit_price",
        "amount",
        "requested_delivery_date",
        "po_status",
    )


def synthetic_receipts(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Generate receipts for uncancelled source order lines. Some lines are late, and exactly 20% arrive in two lots."""
    required_columns = ["po_line_id", "po_date", "promised_delivery_date"]
    lines = open_inputs(spark, data_dir).cleaned(LINES).dropna(subset=required_columns)
    lines = lines.filter((F.col("qty_ordered") > 0) & is_not_cancelled())
    lines = materialize(lines.select(*required_columns, "supplier_id", "qty_ordered"))
    is_late = scenario.draws("delivery", "po_line_id").chance(
        "is late", parties.typical_late_rate()
    )
    lines = parties.mark_unreliable(lines, scenario).withColumn("is_late", is_late)
    receipts = deliveries.receipts(
        deliveries.with_lots(lines, lambda count: count // 5, scenario), scenario
    )
    return receipts.select(
        "po_line_id",
        "lot_no",
        "is_unreliable",
        "is_late",
        "receipt_date",
        "qty_received",
    )


def synthetic_inspections(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Generate inspection results for source receipts, with higher defect rates for a random 20% of suppliers."""
    tables = open_inputs(spark, data_dir)
    receipts = tables.cleaned(RECEIPTS, through="qty_received").filter(
        "receipt_id IS NOT NULL AND qty_received >= 0"
    )
    lines = (
        tables.cleaned(LINES, through="supplier_id")
        .select("po_line_id", "supplier_id")
        .dropna()
    )
    supplier_receipts = lookup(receipts, lines, "po_line_id", "inner").select(
        "receipt_id", "supplier_id", "qty_received"
    )
    flagged_receipts = parties.mark_unreliable(materialize(supplier_receipts), scenario)
    return deliveries.with_inspection(
        flagged_receipts.select(
            "receipt_id", "supplier_id", "is_unreliable", "qty_received"
        ),
        scenario,
    )


def redraw_order_suppliers(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Assign each source order a random supplier, weighted by the supplier's number of contract records."""
    tables = open_inputs(spark, data_dir)
    weights = (
        tables.raw(CONTRACTS)
        .dropna(subset="supplier_id")
        .groupBy("supplier_id")
        .count()
    )
    order_ids = tables.raw(LINES).select("po_id").dropna().distinct()
    return WeightedChoice(weights, "supplier_id", "count").assign(
        order_ids, orders.supplier_random_draw(scenario)
    )


def sample_lines(
    spark: SparkSession, data_dir: str, scenario: Scenario = DEFAULT_SCENARIO
) -> DataFrame:
    """Flag an exact 20% random sample of order lines and, independently, one random line per order."""
    lines = materialize(
        open_inputs(spark, data_dir).cleaned(LINES, through="po_line_id").dropna()
    )
    rng = scenario.draws("sample", "po_line_id")
    in_sample = exact_sample_predicate(
        lines, rng.ticket("overall"), lambda count: round(count / 5)
    )
    flagged_lines = mark_one_per_group(
        lines, "po_id", "po_line_id", rng.ticket("in order"), "picked_in_order"
    )
    return flagged_lines.select(
        "po_line_id", "po_id", in_sample.alias("in_sample"), "picked_in_order"
    )

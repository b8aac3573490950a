"""Generate a full set of five related CSV extracts for the warehouse refresh."""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.entities import CONTRACTS, DEPARTMENTS, LINES, RECEIPTS, SUPPLIERS, Entity
from tallyard.functions.measures import is_not_cancelled
from tallyard.operators.expansion import task_count
from tallyard.operators.joins import lookup
from tallyard.operators.running import BLOCK_COLUMN, BlockedWindow
from tallyard.sources.csv_format import extract_path
from tallyard.sources.csv_reader import read_csv
from tallyard.sources.csv_writer import write_extracts
from tallyard.storage.concurrency import run_concurrently
from tallyard.storage.scratch import materialize
from tallyard.synthetic import deliveries, orders, parties
from tallyard.synthetic.scenario import (
    DEFAULT_SCENARIO,
    Scenario,
    block_id_for,
    format_serial_id,
)
from tallyard.synthetic.vocabulary import WAREHOUSES

# The columns that `check_dataset` reads from each extract in addition to its primary key.
_CHECKED_COLUMNS = {
    SUPPLIERS: (),
    DEPARTMENTS: (),
    CONTRACTS: ("supplier_id",),
    LINES: ("supplier_id", "dept_id", "contract_id", "po_status"),
    RECEIPTS: ("po_line_id",),
}


@dataclass(frozen=True)
class Sizes:
    """The exact number of rows in each extract."""

    suppliers: int = 500
    departments: int = 16
    contracts: int = 1_500
    lines: int = 100_000
    receipts: int = 120_000

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0:
            raise ValueError("sizes cannot be negative")
        if (self.contracts or self.lines) and not self.suppliers:
            raise ValueError("contracts and order lines need a supplier")
        if self.lines and not self.departments:
            raise ValueError("order lines need a department")


def _generate_receipts(
    lines: DataFrame, row_counts: Sizes, scenario: Scenario
) -> DataFrame:
    def get_split_count(line_count: int) -> int:
        if not line_count <= row_counts.receipts <= 2 * line_count:
            raise ValueError(
                f"{row_counts.receipts} receipts are not one or two for each of {line_count} uncancelled lines"
            )
        return row_counts.receipts - line_count

    deliverable_lines = deliveries.with_lots(
        lines.filter(is_not_cancelled()), get_split_count, scenario
    )
    with_block_ids = deliverable_lines.withColumn(
        BLOCK_COLUMN, block_id_for("line_no", row_counts.lines)
    )
    with_offsets = BlockedWindow(order=["line_no"]).sum_before(
        with_block_ids, lots_before="lots"
    )
    receipts = deliveries.receipts(with_offsets, scenario).withColumns(
        {
            "receipt_id": format_serial_id(
                "RCPT", F.col("lots_before") + F.col("lot_no"), 9
            ),
            "warehouse": scenario.draws("receipt", "line_no", "lot_no").one_of(
                "warehouse", WAREHOUSES
            ),
        }
    )
    return deliveries.with_inspection(receipts, scenario)


def generate(
    spark: SparkSession, row_counts: Sizes, scenario: Scenario = DEFAULT_SCENARIO
) -> dict[Entity, DataFrame]:
    """Generate the five tables with only their extract columns, excluding the internal supplier attributes.

    Raises `ValueError` unless there are one to two receipts per uncancelled line.
    """
    suppliers = parties.suppliers(spark, row_counts.suppliers, scenario)
    supplier_sampler = parties.build_supplier_sampler(
        suppliers, "payment_terms", "is_unreliable", "late_order_rate"
    )
    contracts = materialize(
        parties.contracts(spark, row_counts.contracts, supplier_sampler, scenario)
    )
    headers = supplier_sampler.assign(
        orders.generate_order_layout(spark, row_counts.lines, scenario),
        orders.supplier_random_draw(scenario),
    )
    # Repartition before exploding orders into lines, which would be many times more data to shuffle.
    headers = orders.with_contract_and_delay(headers, contracts, scenario).repartition(
        task_count(spark, row_counts.lines), "po_id"
    )
    headers = orders.with_order_header(headers, scenario)
    lines = orders.with_promises(
        orders.generate_order_lines(headers, scenario), row_counts.departments, scenario
    )
    lines = materialize(
        lines.select(*LINES.columns, "line_no", "is_unreliable", "is_late")
    )
    tables = {
        SUPPLIERS: suppliers,
        CONTRACTS: contracts,
        DEPARTMENTS: parties.departments(spark, row_counts.departments, scenario),
        LINES: lines,
        RECEIPTS: _generate_receipts(lines, row_counts, scenario),
    }
    return {entity: df.select(*entity.columns) for entity, df in tables.items()}


def write_dataset(
    spark: SparkSession,
    out_dir: str,
    row_counts: Sizes,
    scenario: Scenario = DEFAULT_SCENARIO,
) -> None:
    """Generate the five extracts and write them to `out_dir`. Nothing is written if `row_counts` cannot be satisfied."""
    write_extracts(spark, generate(spark, row_counts, scenario), out_dir)


def _flag_orphan_rows(
    df: DataFrame, parent_df: DataFrame, *keys: str, unless: Column | bool = False
) -> DataFrame:
    """Set `is_broken` on rows whose `keys` have no match in `parent_df`, except where `unless` is true."""
    parent_keys = parent_df.select(*keys).distinct().withColumn("found", F.lit(True))
    is_broken = F.col("is_broken") | (F.isnull("found") & ~F.lit(unless))
    return (
        lookup(df, parent_keys, keys).withColumn("is_broken", is_broken).drop("found")
    )


def check_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracts back and count each one's rows, distinct keys and rows with an invalid foreign key.

    A foreign key is invalid if it references a missing row, another supplier's contract, or a cancelled line.
    """

    def read_extract(entity: Entity) -> DataFrame:
        df = read_csv(spark, extract_path(data_dir, entity), entity).select(
            entity.key, *_CHECKED_COLUMNS[entity]
        )
        return materialize(df).withColumn("is_broken", F.lit(False))

    tables = run_concurrently(
        spark, {entity: partial(read_extract, entity) for entity in _CHECKED_COLUMNS}
    )
    lines = _flag_orphan_rows(
        _flag_orphan_rows(tables[LINES], tables[SUPPLIERS], "supplier_id"),
        tables[DEPARTMENTS],
        "dept_id",
    )
    flagged_tables = tables | {
        CONTRACTS: _flag_orphan_rows(
            tables[CONTRACTS], tables[SUPPLIERS], "supplier_id"
        ),
        LINES: _flag_orphan_rows(
            lines,
            tables[CONTRACTS],
            "contract_id",
            "supplier_id",
            unless=F.isnull("contract_id"),
        ),
        RECEIPTS: _flag_orphan_rows(
            tables[RECEIPTS], tables[LINES].filter(is_not_cancelled()), "po_line_id"
        ),
    }
    summaries = [
        df.agg(
            F.lit(entity.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(entity.key).alias("distinct_keys"),
            F.count_if("is_broken").alias("broken_references"),
        )
        for entity, df in flagged_tables.items()
    ]
    return reduce(DataFrame.union, summaries)

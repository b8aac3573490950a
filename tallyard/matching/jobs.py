"""Entry points for the matching jobs. Each reads its input tables from `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.entities import LINES, SUPPLIERS
from tallyard.matching import identities, names, orders, portfolios
from tallyard.plans.inputs import open_inputs
from tallyard.sources.tables import read_approval_limits


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group supplier ids that share tax or registration numbers into firms, and total each firm's spend."""
    tables = open_inputs(spark, data_dir)
    return identities.resolve_supplier_identities(
        tables.raw(SUPPLIERS), tables.cleaned(LINES, through="amount")
    )


def near_supplier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers whose names differ only by legal form, punctuation, case or a single typo."""
    return names.find_similar_names(
        open_inputs(spark, data_dir).cleaned(SUPPLIERS, through="inn")
    )


def similar_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of suppliers that have at least half of their items in common."""
    return portfolios.find_similar_portfolios(
        open_inputs(spark, data_dir).cleaned(LINES, through="item_id")
    )


def repeated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate order lines: the same purchase in another order within a week."""
    return orders.find_repeated_purchases(open_inputs(spark, data_dir).cleaned(LINES))


def split_purchases(
    spark: SparkSession, data_dir: str, approval_limit: int | None = None
) -> DataFrame:
    """Find purchases likely split across orders to stay under `approval_limit` (default: the department's limit)."""
    limits = (
        read_approval_limits(spark, data_dir)
        if approval_limit is None
        else approval_limit
    )
    return orders.find_split_purchases(
        open_inputs(spark, data_dir).cleaned(LINES), limits
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs that frequently appear in the same order, as candidates for a single contract."""
    return orders.find_frequent_item_pairs(
        open_inputs(spark, data_dir).cleaned(LINES, through="item_id")
    )

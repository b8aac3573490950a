"""Slowly changing dimension (SCD Type 2) history derived from raw supplier records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.entities import DATE, SUPPLIERS
from tallyard.functions.parsing import parse
from tallyard.operators.dedup import first_per_key, ascending_nulls_last
from tallyard.plans.cleaning import parse_columns

TRACKED_COLUMNS = ("supplier_name", "status", "payment_terms")


def daily_supplier_records(raw_suppliers: DataFrame) -> DataFrame:
    """Deduplicate to one record per supplier and day (`valid_from`) and return its tracked columns."""
    dated_records = raw_suppliers.dropna(subset=["supplier_id", "updated_at"])
    dated_records = dated_records.withColumn("valid_from", parse("updated_at", DATE))
    deduplicated = first_per_key(
        dated_records,
        ["supplier_id", "valid_from"],
        ascending_nulls_last(SUPPLIERS.columns),
    )
    return parse_columns(
        deduplicated.select("supplier_id", "valid_from", *TRACKED_COLUMNS), SUPPLIERS
    )


def supplier_history(raw_suppliers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each supplier's name, status and payment terms.

    `valid_to` is exclusive and null for the current version. The windows run over one row per supplier
    and day, so partition size is bounded by the number of days.
    """
    tracked_values = F.struct(*TRACKED_COLUMNS)
    supplier_window = Window.partitionBy("supplier_id").orderBy("valid_from")
    return (
        daily_supplier_records(raw_suppliers)
        .withColumn("previous", F.lag(tracked_values).over(supplier_window))
        .filter(~F.equal_null(tracked_values, "previous"))
        .select(
            "supplier_id",
            F.row_number().over(supplier_window).alias("version_no"),
            *TRACKED_COLUMNS,
            "valid_from",
            F.lead("valid_from").over(supplier_window).alias("valid_to"),
        )
    )

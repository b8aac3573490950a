"""Resolve supplier ids to firms by matching their tax and registration numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.measures import sum_money, coalesce_zero
from tallyard.operators.components import connected_components
from tallyard.operators.joins import lookup
from tallyard.storage.scratch import materialize

# Columns that identify a firm.
REGISTRY_ID_COLUMNS = ["inn", "ogrn"]


def resolve_supplier_identities(
    raw_suppliers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Group supplier ids that have ever shared a tax or registration number, directly or transitively.

    Returns each id with its group's minimum id, size and total spend. Ids that share a number are linked
    to the smallest of them rather than pairwise. Blank and all-zero numbers are ignored as placeholders.
    """
    suppliers = raw_suppliers.dropna(subset="supplier_id")
    registry_ids = (
        suppliers.unpivot("supplier_id", REGISTRY_ID_COLUMNS, "register", "number")
        .withColumn("number", F.trim("number"))
        .filter(F.col("number").rlike("[^0]"))
    )
    min_supplier_ids = registry_ids.groupBy("register", "number").agg(
        F.min("supplier_id").alias("first_holder")
    )
    edges = lookup(registry_ids, min_supplier_ids, ["register", "number"], "inner")
    components = connected_components(
        edges, "supplier_id", "first_holder"
    ).withColumnRenamed("node", "supplier_id")
    members = materialize(
        suppliers.select("supplier_id")
        .distinct()
        .join(components, "supplier_id", "left")
        .join(
            lines.groupBy("supplier_id").agg(F.sum("amount").alias("spend")),
            "supplier_id",
            "left",
        )
        .select(
            "supplier_id",
            F.coalesce("component", "supplier_id").alias("group_id"),
            "spend",
        )
    )
    group_totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        coalesce_zero(sum_money("spend")).alias("group_amount"),
    )
    return lookup(members.drop("spend"), group_totals, "group_id")

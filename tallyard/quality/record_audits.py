"""Audits of the cleaned records: orphan foreign keys, rule violations and join fan-out."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.entities import (
    CONTRACTS,
    DEPARTMENTS,
    LINE_CANCELLED,
    LINES,
    RECEIPTS,
    SUPPLIERS,
    Entity,
)
from tallyard.functions.columns import matching_labels, record
from tallyard.functions.measures import sum_money
from tallyard.operators.joins import lookup
from tallyard.operators.sieve import BloomFilterTable, is_large
from tallyard.plans.inputs import Inputs
from tallyard.storage.scratch import materialize

# Each child entity's parents, in column order. A foreign key column has the same name as its parent's key.
FOREIGN_KEYS = {
    CONTRACTS: (SUPPLIERS,),
    LINES: (SUPPLIERS, CONTRACTS, DEPARTMENTS),
    RECEIPTS: (LINES,),
}


def find_orphan_keys(tables: Inputs) -> DataFrame:
    """Return the foreign key values in the cleaned records that have no matching parent key.

    `near_match` is true if a parent key differs only in padding or ASCII letter case. Foreign and
    parent keys are aggregated by value before matching, so hot keys cause no skew. Only orphan
    keys are compared in normalized form.
    """
    child_tables = {
        child: tables.cleaned(child, through=parents[-1].key)
        for child, parents in FOREIGN_KEYS.items()
    }
    parent_keys = {
        p: tables.raw(p).select(F.col(p.key).alias("key"))
        for parents in FOREIGN_KEYS.values()
        for p in parents
    }

    def normalize_key(parent: Entity) -> Column:
        normalized = F.translate(F.trim("key"), ascii_lowercase, ascii_uppercase)
        return F.concat(F.lit(f"{parent.name}."), normalized).alias("spelling")

    def find_orphans_for(parent: Entity) -> DataFrame:
        tables_by_fk = {
            f"{child.name}.{parent.key}": df
            for child, df in child_tables.items()
            if parent in FOREIGN_KEYS[child]
        }
        references = [
            df.select(parent.key, F.lit(fk)) for fk, df in tables_by_fk.items()
        ]
        counts = F.array(
            *(
                record(link=fk, row_count=F.count_if(F.col("link") == fk))
                for fk in tables_by_fk
            )
        )
        return (
            reduce(
                DataFrame.union,
                references,
                parent_keys[parent].withColumn("link", F.lit(None).cast("string")),
            )
            .dropna(subset="key")
            .groupBy("key")
            .agg(F.bool_or(F.isnull("link")).alias("is_known"), counts.alias("counts"))
            .filter("NOT is_known")
            .select("key", normalize_key(parent), F.inline("counts"))
            .filter("row_count > 0")
        )

    orphans = reduce(DataFrame.union, map(find_orphans_for, parent_keys))
    normalized_keys = reduce(
        DataFrame.union,
        (df.select(normalize_key(parent)) for parent, df in parent_keys.items()),
    )
    if is_large(normalized_keys):
        orphans = materialize(orphans)
        normalized_keys, _ = BloomFilterTable(orphans, "spelling").split(
            normalized_keys
        )
    joined = lookup(
        orphans, normalized_keys.distinct().withColumn("found", F.lit(True)), "spelling"
    )
    near_match = F.isnotnull("found").alias("near_match")
    return joined.select(
        "link", F.col("key").alias("missing_key"), "row_count", near_match
    )


def _evaluate_rules(
    df: DataFrame, key_column: str, rules: Mapping[str, Column]
) -> DataFrame:
    return df.select(
        F.explode(matching_labels(rules)).alias("rule"),
        F.col(key_column).alias("record_key"),
    )


def find_rule_violations(
    lines: DataFrame, receipts: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return one row per record and violated consistency rule. Nulls do not count as violations."""
    line_rules = {
        "amount_mismatch": F.col("amount")
        != F.col("qty_ordered") * F.col("unit_price"),
        "foreign_contract": F.col("supplier_id") != F.col("contract_owner"),
    }
    contract_rules = {"ends_before_start": F.col("end_date") < F.col("start_date")}
    receipt_rules = {
        "quantity_mismatch": F.col("qty_accepted").cast("bigint")
        + F.col("qty_rejected")
        != F.col("qty_received"),
        "before_order": F.col("receipt_date") < F.col("po_date"),
        "cancelled_line": F.col("po_status") == LINE_CANCELLED,
        "wrong_order": F.col("po_id") != F.col("line_po_id"),
    }
    # Lines are both validated and used as a lookup table, so materialize them to avoid cleaning twice.
    rule_columns = (
        "po_line_id",
        "contract_id",
        "supplier_id",
        "qty_ordered",
        "unit_price",
        "amount",
    )
    lines = materialize(lines.select(*rule_columns, "po_id", "po_date", "po_status"))
    contract_owners = contracts.select(
        "contract_id", F.col("supplier_id").alias("contract_owner")
    )
    order_details = lines.select(
        "po_line_id", F.col("po_id").alias("line_po_id"), "po_date", "po_status"
    )
    return (
        _evaluate_rules(
            lookup(lines, contract_owners, "contract_id"), "po_line_id", line_rules
        )
        .union(_evaluate_rules(contracts, "contract_id", contract_rules))
        .union(
            _evaluate_rules(
                lookup(receipts, order_details, "po_line_id"),
                "receipt_id",
                receipt_rules,
            )
        )
    )


def measure_contract_fanout(lines: DataFrame, raw_contracts: DataFrame) -> DataFrame:
    """Return the extra rows and spend that duplicate contract rows add to the marts, per supplier."""
    duplicate_counts = (
        raw_contracts.groupBy("contract_id")
        .agg((F.count("*") - 1).alias("extra"))
        .filter("extra > 0")
    )
    line_totals = lines.groupBy("contract_id", "supplier_id").agg(
        F.count("*").alias("lines"), F.sum("amount").alias("spend")
    )
    return (
        lookup(line_totals, duplicate_counts, "contract_id", "inner")
        .groupBy("supplier_id")
        .agg(
            F.sum("lines").alias("lines_multiplied"),
            F.sum(F.col("lines") * F.col("extra")).alias("extra_rows"),
            sum_money(F.col("spend") * F.col("extra")).alias("amount_overstated"),
        )
    )

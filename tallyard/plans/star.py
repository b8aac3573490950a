"""Star schema for order lines: one fact table with supplier, department and item dimensions.

Surrogate keys are hashes of the natural keys, so they are stable across rebuilds and inserts, and
the fact table can derive the item key without a join. A hash collision fails the build.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import stable_max_by
from tallyard.operators.joins import lookup, lookup_as_of
from tallyard.storage.scratch import create_local_df, materialize, release
from tallyard.storage.warehouse import Layer

FACTS = "fact_purchases"
SUPPLIER_VERSIONS = "dim_supplier"
DEPARTMENTS = "dim_department"
ITEMS = "dim_item"
SURROGATE_KEYS = {
    SUPPLIER_VERSIONS: "supplier_key",
    DEPARTMENTS: "dept_key",
    ITEMS: "item_key",
}

# Key of each dimension's unknown member, which unmatched facts reference. Its attributes are null.
UNKNOWN_MEMBER_KEY = 0


def _surrogate_key(*natural_key: str) -> Column:
    return F.when(F.isnotnull(natural_key[0]), F.xxhash64(*natural_key))


def _build_dimension(
    members: DataFrame, key_column: str, *natural_key: str
) -> DataFrame:
    unknown_member = create_local_df(
        members.sparkSession, [(UNKNOWN_MEMBER_KEY,)], f"{key_column} bigint"
    )
    known_members = members.dropna(subset=list(natural_key)).select(
        _surrogate_key(*natural_key).alias(key_column), "*"
    )
    return known_members.unionByName(unknown_member, allowMissingColumns=True)


def _get_canonical_items(lines: DataFrame) -> DataFrame:
    """Return each item with its most frequent name across the order lines."""
    name_counts = lines.groupBy("item_id", "item_name").agg(
        F.count("item_name").alias("uses")
    )
    return name_counts.groupBy("item_id").agg(
        stable_max_by("item_name", "uses").alias("item_name")
    )


def publish_star(
    layer: Layer, lines: DataFrame, supplier_versions: DataFrame, departments: DataFrame
) -> None:
    """Atomically replace the dimension and fact tables. Each line uses the supplier version as of its order date."""
    fact_columns = ["po_line_id", "po_id", "po_date", "amount"]
    lines = materialize(
        lines.select(*fact_columns, "supplier_id", "dept_id", "item_id", "item_name")
    )
    with layer.draft() as draft:
        dimensions = draft.replace_all(
            {
                SUPPLIER_VERSIONS: _build_dimension(
                    supplier_versions, "supplier_key", "supplier_id", "valid_from"
                ),
                DEPARTMENTS: _build_dimension(departments, "dept_key", "dept_id"),
                ITEMS: _build_dimension(
                    _get_canonical_items(lines), "item_key", "item_id"
                ),
            }
        )
        keys = reduce(
            DataFrame.union,
            (
                dimensions[name].select(F.lit(name), key)
                for name, key in SURROGATE_KEYS.items()
            ),
        )
        if collision := keys.groupBy(*keys.columns).count().filter("count > 1").first():
            raise ArithmeticError(
                f"two members of {collision[0]} have the key {collision[1]}"
            )

        versions = dimensions[SUPPLIER_VERSIONS].select(
            "supplier_id", "valid_from", "supplier_key"
        )
        facts = lookup_as_of(
            lines, versions, "supplier_id", "po_date", "valid_from", "left"
        )
        facts = lookup(
            facts, dimensions[DEPARTMENTS].select("dept_id", "dept_key"), "dept_id"
        )
        facts = facts.withColumn("item_key", _surrogate_key("item_id")).fillna(
            UNKNOWN_MEMBER_KEY, list(SURROGATE_KEYS.values())
        )
        draft.replace(FACTS, facts.select(*fact_columns, *SURROGATE_KEYS.values()))
    release(lines)


def read_denormalized_purchases(layer: Layer) -> DataFrame:
    """Read the facts with their surrogate keys, supplier version, and supplier, department and item names."""
    joined = reduce(
        lambda facts, name: lookup(
            facts, layer.read(name), SURROGATE_KEYS[name], "inner"
        ),
        SURROGATE_KEYS,
        layer.read(FACTS),
    )
    attribute_columns = ["version_no", "supplier_name", "dept_name", "item_name"]
    return joined.select(
        "po_line_id", "po_date", "amount", *SURROGATE_KEYS.values(), *attribute_columns
    )

"""Purchase price outlier detection and price indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.measures import VALUE_TYPE, month_start_of
from tallyard.operators.joins import lookup
from tallyard.operators.medians import lower_medians
from tallyard.storage.scratch import materialize


def find_price_outliers(
    lines: DataFrame, factor: int = 2, min_lines: int = 5
) -> DataFrame:
    """Return lines priced above `median * factor` or below `median / factor`, using each item's exact median."""
    price = F.col("unit_price")
    median = F.col("median")
    id_cols = ("po_line_id", "item_id", "supplier_id")
    priced_lines = materialize(
        lines.filter("item_id IS NOT NULL AND unit_price > 0").select(
            *id_cols, price, "qty_ordered"
        )
    )
    medians = lower_medians(priced_lines, "item_id", "unit_price").filter(
        F.col("value_count") >= min_lines
    )
    excess_amount = ((price - median) * F.col("qty_ordered")).cast(VALUE_TYPE)
    return (
        lookup(priced_lines, medians, "item_id", "inner")
        .filter((price > median * factor) | (price * factor < median))
        .select(
            *id_cols,
            price,
            median.alias("median_price"),
            excess_amount.alias("excess_amount"),
        )
    )


def compute_category_price_index(lines: DataFrame) -> DataFrame:
    """Compute a chained monthly Laspeyres price index per category, starting at 100.

    Each monthly link covers the items bought in both months, weighted by the previous month's quantities.
    """
    item_window = Window.partitionBy("category", "item_id").orderBy("order_month")
    is_consecutive_month = F.lag("order_month").over(item_window) == F.add_months(
        "order_month", -1
    )
    repriced_spend = F.col("spend") / F.col("quantity") * F.col("before.quantity")
    chained_index = F.product("price_link").over(
        Window.partitionBy("category").orderBy("order_month")
    )
    return (
        lines.dropna(subset=["category", "item_id", "po_date"])
        .filter("unit_price > 0 AND qty_ordered > 0")
        .groupBy("category", "item_id", month_start_of("po_date").alias("order_month"))
        .agg(
            F.sum("qty_ordered").alias("quantity"),
            F.sum(F.col("unit_price") * F.col("qty_ordered"))
            .cast("double")
            .alias("spend"),
        )
        .withColumn(
            "before",
            F.when(
                is_consecutive_month,
                F.lag(F.struct("spend", "quantity")).over(item_window),
            ),
        )
        .groupBy("category", "order_month")
        .agg(
            F.count("before").alias("matched_items"),
            F.coalesce(F.sum(repriced_spend) / F.sum("before.spend"), F.lit(1.0)).alias(
                "price_link"
            ),
        )
        .withColumn("price_index", chained_index * 100)
    )

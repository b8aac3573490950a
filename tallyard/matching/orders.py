"""Detect duplicate purchases, split purchases and frequent item pairs across orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.measures import TOTAL_TYPE, is_not_cancelled, sum_money
from tallyard.operators.dedup import first_per_key
from tallyard.operators.joins import lookup, lookup_as_of
from tallyard.operators.pairs import JoinSide, tiled_join
from tallyard.operators.running import BlockedWindow
from tallyard.storage.scratch import materialize, materialize_with_metrics

# Lines that match on these columns are treated as the same purchase.
PURCHASE_KEY_COLUMNS = (
    "supplier_id",
    "dept_id",
    "item_id",
    "qty_ordered",
    "unit_price",
)

# Grouping key for split purchase detection.
PARTY_COLUMNS = ("supplier_id", "dept_id", "buyer")


def find_repeated_purchases(lines: DataFrame, max_days: int = 7) -> DataFrame:
    """Return lines that repeat another order's purchase within `max_days`, each with its latest prior match.

    This avoids a self-join. With a purchase's lines sorted by date, the latest line from another order
    immediately precedes the current run of consecutive lines from the same order.
    """
    line_columns = ("po_date", "po_line_id", "po_id")
    valid_lines = materialize(
        lines.filter(is_not_cancelled())
        .dropna(subset=[*line_columns, *PURCHASE_KEY_COLUMNS])
        .select(
            *line_columns,
            *PURCHASE_KEY_COLUMNS,
            "amount",
            F.xxhash64(*PURCHASE_KEY_COLUMNS).alias("fingerprint"),
        )
    )
    # Most purchases occur once, so filter them out by fingerprint count before sorting.
    duplicate_fingerprints = (
        valid_lines.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    purchase_window = BlockedWindow(
        by=["fingerprint", *PURCHASE_KEY_COLUMNS], order=["po_date", "po_line_id"]
    )
    candidates = purchase_window.cut(
        lookup(valid_lines, duplicate_fingerprints, "fingerprint", "semi")
    )
    candidates = purchase_window.max_before(
        candidates, previous=F.struct(*line_columns)
    )
    candidates = candidates.withColumn(
        "before_run",
        F.when(F.col("previous.po_id") != F.col("po_id"), F.col("previous")),
    )
    candidates = purchase_window.max_before(
        candidates, before_earlier_runs="before_run"
    )
    earlier_line = F.coalesce("before_run", "before_earlier_runs")
    return candidates.select(
        "po_line_id",
        "supplier_id",
        "amount",
        earlier_line["po_line_id"].alias("earlier_line_id"),
        F.datediff("po_date", earlier_line["po_date"]).alias("days_apart"),
    ).filter(F.col("days_apart") <= max_days)


def _orders_under_limit(lines: DataFrame, limits: DataFrame | int) -> DataFrame:
    orders = (
        lines.filter(is_not_cancelled())
        .dropna(subset=[*PARTY_COLUMNS, "po_id", "po_date"])
        .groupBy(*PARTY_COLUMNS, "po_id")
        .agg(
            F.min("po_date").alias("po_date"), sum_money("amount").alias("order_amount")
        )
        .filter("order_amount > 0")
    )
    if isinstance(limits, DataFrame):
        deduplicated_limits = first_per_key(
            limits.dropna(), ["dept_id", "valid_from"], [F.desc("limit_id")]
        )
        orders = lookup_as_of(
            materialize(orders), deduplicated_limits, "dept_id", "po_date", "valid_from"
        )
    else:
        orders = orders.withColumn("limit_amount", F.lit(limits).cast("bigint"))
    return orders.filter("order_amount < limit_amount").drop("limit_id", "valid_from")


def find_split_purchases(
    lines: DataFrame, limits: DataFrame | int, window_days: int = 3
) -> DataFrame:
    """Find orders that are individually below the approval limit but reach it in total, suggesting evasion.

    `limits` is a global limit or a table of `limit_amount` per department, effective from `valid_from`.
    The highest `limit_id` breaks ties on the same date, and orders with no applicable limit are excluded.
    Two or more orders with the same supplier, department and buyer are flagged if they fall within
    `window_days` consecutive days and their total reaches the last order's limit. Flagged groups that
    share an order are merged into a run. Each order is returned once, with its run's `first_date`,
    `last_date`, `order_count` and `amount_total`.
    """
    orders = materialize(_orders_under_limit(lines, limits))
    po_date = F.col("po_date")
    date_window = Window.partitionBy(*PARTY_COLUMNS).orderBy(F.unix_date("po_date"))
    lookback = date_window.rangeBetween(1 - window_days, 0)
    lookahead = date_window.rangeBetween(0, window_days - 1)
    run_window = Window.partitionBy(*PARTY_COLUMNS, "first_date")
    is_suspect = (F.sum("spend").over(lookback) >= F.col("limit_amount")) & (
        F.sum("orders").over(lookback) > 1
    )
    run_days = (
        # Pre-aggregate to one row per day so that window size is bounded by the number of days.
        orders.groupBy(*PARTY_COLUMNS, po_date, "limit_amount")
        .agg(F.count("*").alias("orders"), F.sum("order_amount").alias("spend"))
        .withColumn("group_start", F.when(is_suspect, F.min(po_date).over(lookback)))
        .withColumn("covered_from", F.min("group_start").over(lookahead))
        .filter(F.col("covered_from") <= po_date)
        .withColumn(
            "first_date",
            F.max(F.when(F.col("covered_from") == po_date, po_date)).over(date_window),
        )
        .select(
            *PARTY_COLUMNS,
            po_date,
            "first_date",
            F.max(po_date).over(run_window).alias("last_date"),
            F.sum("orders").over(run_window).alias("order_count"),
            F.sum("spend").over(run_window).cast(TOTAL_TYPE).alias("amount_total"),
        )
    )
    return lookup(orders, run_days, [*PARTY_COLUMNS, "po_date"], "inner")


def _count_pairs(order_items: DataFrame) -> DataFrame:
    """Count the orders containing each item pair, given rows of `po_id`, `item_id` and `order_size`."""
    left, right = (
        JoinSide(
            order_items.withColumnRenamed("item_id", item_col), item_col, "order_size"
        )
        for item_col in ("item_a", "item_b")
    )
    return (
        tiled_join(left, right, ["po_id"])
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .count()
    )


def find_frequent_item_pairs(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return all item pairs that co-occur in at least `min_orders` orders, with exact counts and lift.

    Items below the minimum support are pruned before pair generation. The `min_orders - 1` largest
    orders are also skipped, because a qualifying pair must co-occur in at least one other order. Their
    IDs are collected per item and intersected afterwards to complete the counts.
    """
    order_items = materialize(lines.select("po_id", "item_id").dropna().distinct())
    order_sizes, metrics = materialize_with_metrics(
        order_items.groupBy("po_id").agg(F.count("*").alias("order_size")),
        orders=F.count("*"),
    )
    largest_order_ids = [
        order.po_id
        for order in order_sizes.orderBy(F.desc("order_size"), "po_id").take(
            min_orders - 1
        )
    ]
    in_largest_orders = F.col("po_id").isin(largest_order_ids)
    frequent_items = materialize(
        order_items.groupBy("item_id")
        .agg(
            F.count("*").alias("orders"),
            F.collect_list(F.when(in_largest_orders, F.col("po_id"))).alias("largest"),
        )
        .filter(F.col("orders") >= min_orders)
    )
    pruned_items = lookup(
        lookup(
            order_items.filter(~in_largest_orders), frequent_items, "item_id", "semi"
        ),
        order_sizes,
        "po_id",
        "inner",
    )
    pairs = _count_pairs(pruned_items.filter("order_size > 1"))
    for side in "ab":
        pairs = lookup(
            pairs,
            frequent_items.toDF(f"item_{side}", f"orders_{side}", f"largest_{side}"),
            f"item_{side}",
        )
    lift = (
        F.col("orders_both")
        * float(metrics["orders"])
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return (
        pairs.withColumn(
            "orders_both",
            F.col("count") + F.size(F.array_intersect("largest_a", "largest_b")),
        )
        .filter(F.col("orders_both") >= min_orders)
        .select("item_a", "item_b", "orders_both", "orders_a", "orders_b")
        .withColumn("lift", lift)
    )

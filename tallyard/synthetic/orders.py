"""Synthetic orders and their lines."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.entities import CONTRACT_ACTIVE, LINE_CANCELLED, LINE_CLOSED, LINE_OPEN
from tallyard.functions.measures import AMOUNT_TYPE
from tallyard.operators.joins import lookup
from tallyard.operators.running import BLOCK_COLUMN, BlockedWindow
from tallyard.storage.scratch import create_local_df
from tallyard.synthetic import vocabulary as words
from tallyard.synthetic.parties import by_reliability
from tallyard.synthetic.scenario import (
    Scenario,
    block_id_for,
    generate_sequence,
    format_serial_id,
)

# Sampling weights for the number of lines per order and for line status.
LINES_PER_ORDER = {1: 55, 2: 22, 3: 12, 4: 7, 5: 4}
LINE_STATUSES = {LINE_OPEN: 20, LINE_CLOSED: 75, LINE_CANCELLED: 5}

# Probability that an order has no contract or, if it has one, that it is expired: (unreliable, reliable) suppliers.
NO_CONTRACT_PROBABILITY = (0.075, 0.05)
EXPIRED_CONTRACT_PROBABILITY = (0.156, 0.12)

# Log-normal quantity parameters: (mu, sigma, min, max). Goods sold by weight or length use bulk quantities.
BULK_QUANTITY = (5.0, 1.2, 10, 10_000)
PIECE_QUANTITY = (2.5, 1.0, 1, 500)
QUANTITY_BY_UNIT = {"кг": BULK_QUANTITY, "м": BULK_QUANTITY}

# In days: order date to requested date, lead times without a contract, and slack added to the promised date.
REQUESTED_DAYS = (7, 35)
DEFAULT_LEAD_DAYS = (10, 14, 21, 30, 45)
PROMISE_SLACK_DAYS = (-2, 10)

# Probability that a delayed order with multiple lines has a second late line.
SECOND_LATE_LINE_PROBABILITY = 1 / 3


def generate_order_layout(
    spark: SparkSession, total_lines: int, scenario: Scenario
) -> DataFrame:
    """Generate sequential orders with `lines_before` and `line_count`, whose line counts sum to `total_lines`."""
    order_size = scenario.draws("layout", "n").weighted("lines", LINES_PER_ORDER)
    remaining_lines = total_lines - F.col("lines_before")
    # There are at most as many orders as lines. Drop candidates past the total and truncate the last order.
    candidates = generate_sequence(spark, total_lines).withColumns(
        {"size": order_size, BLOCK_COLUMN: block_id_for("n", total_lines)}
    )
    return (
        BlockedWindow(order=["n"])
        .sum_before(candidates, lines_before="size")
        .filter(remaining_lines > 0)
        .select(
            format_serial_id("PO", "n", 7).alias("po_id"),
            "lines_before",
            F.least("size", remaining_lines).alias("line_count"),
        )
    )


def supplier_random_draw(scenario: Scenario) -> Column:
    """Return the random value used to sample each order's supplier."""
    return scenario.draws("order", "po_id").ticket("supplier")


def with_order_header(orders: DataFrame, scenario: Scenario) -> DataFrame:
    """Add a random order date, site and buyer for each `po_id`."""
    rng = scenario.draws("order", "po_id")
    return orders.withColumns(
        {
            "po_date": scenario.past_day(rng, "date"),
            "site": rng.one_of("site", words.SITES),
            "buyer": rng.one_of("buyer", words.BUYERS),
        }
    )


def with_contract_and_delay(
    orders: DataFrame, contracts: DataFrame, scenario: Scenario
) -> DataFrame:
    """Randomly assign each order an `is_delayed` flag and optionally one of its supplier's contracts.

    `orders` must include the supplier's `is_unreliable` and `late_order_rate`. Contracts are indexed per
    supplier, expired ones first; each order samples an index and looks up its contract with an equi-join.
    """
    rng = scenario.draws("order", "po_id")
    window = BlockedWindow(by=["supplier_id"], order=["is_in_force", "contract_id"])
    candidates = window.cut(
        contracts.dropna(subset=["contract_id", "supplier_id"])
        .withColumn("is_in_force", F.equal_null("status", F.lit(CONTRACT_ACTIVE)))
        .select("supplier_id", "contract_id", "agreed_lead_time_days", "is_in_force")
    )
    contract_counts = candidates.groupBy("supplier_id").agg(
        F.count_if(~F.col("is_in_force")).alias("lapsed"),
        F.count_if("is_in_force").alias("live"),
    )
    expired_count = F.col("lapsed")
    active_count = F.col("live")
    has_no_contract = expired_count.isNull() | rng.chance(
        "no contract", by_reliability(*NO_CONTRACT_PROBABILITY)
    )
    uses_expired = (active_count == 0) | (
        (expired_count > 0)
        & rng.chance("lapsed", by_reliability(*EXPIRED_CONTRACT_PROBABILITY))
    )
    contract_index = F.when(
        uses_expired, rng.below("contract", expired_count)
    ).otherwise(expired_count + rng.below("contract", active_count))
    orders_with_index = lookup(orders, contract_counts, "supplier_id").withColumn(
        "slot", F.when(~has_no_contract, contract_index)
    )
    return lookup(
        orders_with_index,
        window.sum_before(candidates, slot=F.lit(1)),
        ["supplier_id", "slot"],
    ).select(
        *orders.columns,
        "contract_id",
        "agreed_lead_time_days",
        rng.chance("delayed", F.col("late_order_rate")).alias("is_delayed"),
    )


def _build_item_catalogue(spark: SparkSession) -> DataFrame:
    """Build the static item lookup table with price ranges and quantity distribution parameters."""
    items = [
        (
            item_no,
            words.CATEGORIES.index(item.category),
            *item,
            *QUANTITY_BY_UNIT.get(item.uom, PIECE_QUANTITY),
        )
        for item_no, item in enumerate(words.ITEMS, start=1)
    ]
    return create_local_df(
        spark,
        items,
        "item_no int, category_no int, item_name string, category string, uom string, "
        "lowest_price int, highest_price int, mu double, sigma double, least_qty int, greatest_qty int",
    )


def generate_order_lines(orders: DataFrame, scenario: Scenario) -> DataFrame:
    """Explode orders from `generate_order_layout` into one row per line, keeping the order columns."""
    rng = scenario.draws("line", "line_no")
    line_numbers = F.expr("sequence(lines_before + 1, lines_before + line_count)")
    quantity = rng.log_normal("quantity", F.col("mu"), F.col("sigma"))
    price_cents = rng.integer(
        "price", F.col("lowest_price") * 100, F.col("highest_price") * 100
    )
    return (
        orders.select("*", F.posexplode(line_numbers).alias("place", "line_no"))
        .withColumn("item_no", rng.integer("item", 1, len(words.ITEMS)))
        .join(F.broadcast(_build_item_catalogue(orders.sparkSession)), "item_no")
        .withColumns(
            {
                "po_line_id": format_serial_id("POL", "line_no", 9),
                "item_id": format_serial_id("ART", "item_no", 6),
                "qty_ordered": F.least(
                    F.greatest(quantity, "least_qty"), "greatest_qty"
                ).cast("int"),
                "unit_price": (price_cents * Decimal("0.01")).cast(AMOUNT_TYPE),
                "requested_delivery_date": F.date_add(
                    "po_date", rng.integer("requested", *REQUESTED_DAYS)
                ),
                "po_status": rng.weighted("status", LINE_STATUSES),
            }
        )
        .withColumn(
            "amount", (F.col("qty_ordered") * F.col("unit_price")).cast(AMOUNT_TYPE)
        )
    )


def with_promises(
    lines: DataFrame, department_count: int, scenario: Scenario
) -> DataFrame:
    """Add each line's department (derived from its category), promised delivery date and `is_late` flag."""
    line_rng = scenario.draws("line", "line_no")
    order_rng = scenario.draws("order", "po_id")
    lead_days = F.coalesce(
        "agreed_lead_time_days", line_rng.one_of("lead time", DEFAULT_LEAD_DAYS)
    )
    line_count = F.col("line_count")
    # Offsets wrap around from a random line. In a delayed order, that line is late, and possibly one other.
    offset = F.pmod(
        F.col("place") - order_rng.below("late line", line_count), line_count
    )
    second_late_offset = order_rng.integer(
        "second late line", 1, F.greatest(line_count - 1, F.lit(1))
    )
    is_selected = (offset == 0) | (
        (offset == second_late_offset)
        & order_rng.chance("two late lines", SECOND_LATE_LINE_PROBABILITY)
    )
    return lines.withColumns(
        {
            "dept_id": format_serial_id(
                "DEP", F.col("category_no") % department_count + 1, 3
            ),
            "promised_delivery_date": F.date_add(
                "po_date", lead_days + line_rng.integer("slack", *PROMISE_SLACK_DAYS)
            ),
            "is_late": F.col("is_delayed") & is_selected,
        }
    )

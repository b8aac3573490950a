"""Test the matching jobs on edge cases that their optimizations could break."""

import random
from itertools import product

import pytest

from tallyard.crosscheck import get_job_sql
from tallyard.matching import jobs
from tallyard.operators import pairs
from tests.support import assert_same_table, query, rows, write_tables

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(pairs, "TILE_ROWS", 4)


def write_po_lines(tmp_path, columns, records):
    lines = [
        {"po_line_id": f"L{n:05d}", **dict(zip(columns, map(str, record)))}
        for n, record in enumerate(records)
    ]
    return write_tables(tmp_path, {"po_lines": lines})


def write_suppliers(tmp_path, names):
    suppliers = [
        {"supplier_id": supplier_id, "supplier_name": name}
        for supplier_id, name in names.items()
    ]
    return write_tables(tmp_path, {"suppliers": suppliers})


def test_finds_all_name_pairs_within_edit_distance_one(spark, tmp_path):
    names = [
        "".join(letters)
        for length in (5, 6, 7)
        for letters in product("я𝔞", repeat=length)
    ] + ["яяяяяя"] * 9
    input_dir = write_suppliers(
        tmp_path, {f"S{n}": name for n, name in enumerate(names)}
    )
    assert_same_table(
        jobs.near_supplier_names(spark, input_dir),
        query(input_dir, get_job_sql(jobs.near_supplier_names)),
    )


def test_long_names_are_compared_without_truncation(spark, tmp_path):
    padding = "длинное имя " * 500
    names = {
        "a": f"ООО {padding}ab{padding}",
        "b": f"{padding}AX{padding}, ао",
        "c": f"{padding}ba{padding}",
        "d": f"{padding}ba{padding}z",
    }
    result_df = jobs.near_supplier_names(spark, write_suppliers(tmp_path, names))
    assert sorted(rows(result_df)) == [("a", "b", 1, False), ("c", "d", 1, False)]


def test_large_orders_are_counted_without_pair_explosion(spark, tmp_path):
    large_order_lines = [
        (f"huge {order}", item) for order in range(4) for item in range(20_000)
    ]
    small_order_lines = [(f"small {item // 2}", item) for item in range(20_000)]
    result_df = jobs.items_bought_together(
        spark,
        write_po_lines(
            tmp_path, ["po_id", "item_id"], large_order_lines + small_order_lines
        ),
    )
    assert rows(result_df.groupBy("orders_both", "orders_a", "orders_b").count()) == [
        (5, 5, 5, 10_000)
    ]


def test_portfolios_near_similarity_threshold_match_reference(spark, tmp_path):
    rng = random.Random(5)
    supplier_items = [
        (supplier, item)
        for supplier in range(150)
        for item in rng.sample(range(16), rng.randint(4, 14))
    ]
    nested_items = [
        (f"nested {size}", f"rare {item}")
        for size in (5, 10, 11, 20, 21)
        for item in range(size)
    ]
    input_dir = write_po_lines(
        tmp_path, ["supplier_id", "item_id"], supplier_items + nested_items
    )
    assert_same_table(
        jobs.similar_portfolios(spark, input_dir),
        query(input_dir, get_job_sql(jobs.similar_portfolios)),
    )


def test_repeat_purchase_lookback_skips_lines_from_same_order(spark, tmp_path):
    columns = [
        "po_id",
        "po_date",
        "supplier_id",
        "dept_id",
        "item_id",
        "qty_ordered",
        "unit_price",
    ]
    orders = [
        ("first", "2025-01-01"),
        *[("second", "2025-01-08")] * 500,
        ("second", "2025-01-09"),
    ]
    result_df = jobs.repeated_purchases(
        spark,
        write_po_lines(
            tmp_path, columns, [(*order, "S", "D", "I", 1, 1) for order in orders]
        ),
    )
    assert rows(result_df.groupBy("earlier_line_id", "days_apart").count()) == [
        ("L00000", 7, 500)
    ]

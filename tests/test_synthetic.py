"""Test synthetic data for row counts, referential integrity, distributions and independence from partitioning."""

from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tallyard.entities import CONTRACTS, DEPARTMENTS, LINES, RECEIPTS
from tallyard.operators import expansion
from tallyard.plans import marts
from tallyard.plans.refresh import refresh
from tallyard.registry import get_package_jobs
from tallyard.storage.warehouse import Warehouse
from tallyard.synthetic import jobs, parties, scenario
from tallyard.synthetic.dataset import Sizes, check_dataset, generate, write_dataset
from tallyard.synthetic.scenario import DEFAULT_SCENARIO, Scenario, format_serial_id
from tests.support import (
    assert_frequencies,
    row_multiset,
    to_pandas_df,
    query_to_pandas,
    rows,
)
from tests.worked_example import write_extracts

TODAY = pd.Timestamp("2025-12-31")


def assert_uniform(values, low, high):
    assert_frequencies(values, dict.fromkeys(range(low, high + 1), 1))


def assert_probability(flags, probability):
    assert_frequencies(flags, {True: probability, False: 1 - probability})


def assert_one_fifth_unreliable(df):
    suppliers = df[["supplier_id", "is_unreliable"]].dropna().drop_duplicates()
    assert suppliers.supplier_id.is_unique and suppliers.is_unreliable.sum() == round(
        len(suppliers) / 5
    )


def test_suppliers(spark, large_sample_dir):
    result = to_pandas_df(jobs.synthetic_suppliers(spark, large_sample_dir))
    count = len(query_to_pandas(large_sample_dir, "FROM suppliers"))
    assert sorted(result.supplier_id) == [f"SUP-{n:05d}" for n in range(1, count + 1)]
    assert (
        (result.inn + " " + result.kpp + " " + result.ogrn)
        .str.fullmatch(r"\d{10} \d{9} \d{13}")
        .all()
    )
    assert (
        result.notna().all().all()
        and result.updated_at.between(result.created_at, TODAY).all()
    )
    assert_uniform((TODAY - result.created_at).dt.days, 60, 720)
    assert_frequencies(result.status, {"Действующий": 95, "Заблокирован": 5})
    assert_one_fifth_unreliable(result)
    assert result.late_order_rate[result.is_unreliable].between(0.08, 0.12).all()
    assert result.late_order_rate[~result.is_unreliable].between(0.005, 0.015).all()
    assert result.order_weight.min() >= 1
    assert_probability(result.order_weight > 3, 3**-1.16)


def test_contracts(spark, large_sample_dir):
    result = to_pandas_df(jobs.synthetic_contracts(spark, large_sample_dir))
    count = len(query_to_pandas(large_sample_dir, "FROM contracts"))
    assert sorted(result.contract_id) == [f"CTR-{n:06d}" for n in range(1, count + 1)]
    suppliers = query_to_pandas(
        large_sample_dir, "FROM clean_suppliers WHERE supplier_id IS NOT NULL"
    )
    assert len(result.merge(suppliers, on=["supplier_id", "payment_terms"])) == count
    assert (
        result.supplier_id.value_counts().head(len(suppliers) // 5).sum() > 0.6 * count
    )
    assert_frequencies(result.currency, {"RUB": 60, "USD": 20, "CNY": 20})
    assert_frequencies(
        result.agreed_lead_time_days, dict.fromkeys([7, 10, 14, 21, 30, 45], 1)
    )
    assert_frequencies(result.status, {"Действует": 82, "Истёк": 18})
    assert_uniform((TODAY - result.start_date).dt.days, 120, 720)
    days_left = (result.end_date - TODAY).dt.days
    assert (
        days_left[result.status == "Действует"].between(30, 365).all()
        and days_left[result.status == "Истёк"].max() < 0
    )


def test_orders(spark, large_sample_dir):
    result = to_pandas_df(jobs.synthetic_orders(spark, large_sample_dir))
    source = query_to_pandas(
        large_sample_dir,
        "SELECT po_id, min(supplier_id) AS supplier_id FROM typed_lines GROUP BY 1",
    )
    assert len(result) == len(source.dropna()) == len(result.merge(source))
    assert_one_fifth_unreliable(result)
    assert_uniform((TODAY - result.po_date).dt.days, 0, 720)

    contracts = query_to_pandas(
        large_sample_dir,
        "SELECT contract_id, supplier_id, status IS DISTINCT FROM 'Действует' AS lapsed FROM clean_contracts",
    ).dropna()
    num_statuses = result.supplier_id.map(
        contracts.groupby("supplier_id").lapsed.nunique()
    )
    assert len(result.merge(contracts)) == result.contract_id.count()
    for is_unreliable, no_contract_rate, expired_rate, delay_rate in [
        (False, 0.05, 0.12, 0.01),
        (True, 0.075, 0.156, 0.10),
    ]:
        group_mask = result.is_unreliable == is_unreliable
        assert_probability(
            result[group_mask & (num_statuses > 0)].contract_id.isna(), no_contract_rate
        )
        assert_probability(
            result[group_mask & (num_statuses == 2)].merge(contracts).lapsed,
            expired_rate,
        )
        assert_probability(result[group_mask].is_delayed, delay_rate)


def test_lines(spark, large_sample_dir):
    result = to_pandas_df(jobs.synthetic_lines(spark, large_sample_dir)).sort_values(
        "po_line_id"
    )
    count = len(query_to_pandas(large_sample_dir, "SELECT 1 FROM po_lines"))
    assert list(result.po_line_id) == [f"POL-{n:09d}" for n in range(1, count + 1)]
    orders = result.groupby("po_id").po_date.agg(["size", "nunique", "first"])
    assert result.po_id.is_monotonic_increasing and orders["nunique"].max() == 1
    assert list(orders.index) == [f"PO-{n:07d}" for n in range(1, len(orders) + 1)]
    assert_frequencies(orders["size"], {1: 55, 2: 22, 3: 12, 4: 7, 5: 4})
    assert_uniform((TODAY - orders["first"]).dt.days, 0, 720)
    assert_uniform(result.groupby(["item_id", "uom"]).ngroup(), 0, 11)
    assert_uniform((result.requested_delivery_date - result.po_date).dt.days, 7, 35)
    assert_frequencies(result.po_status, {"Открыт": 20, "Закрыт": 75, "Отменён": 5})
    assert (result.amount == result.qty_ordered * result.unit_price).all()
    is_bulk = result.uom.isin(["кг", "м"])
    quantity_cases = [
        (is_bulk, NormalDist(5, 1.2), (10, 10_000)),
        (~is_bulk, NormalDist(2.5), (1, 500)),
    ]
    for mask, log_qty_dist, limits in quantity_cases:
        assert result.qty_ordered[mask].between(*limits).all()
        for bound in (11, 100, 400):
            assert_probability(
                result.qty_ordered[mask] < bound, log_qty_dist.cdf(np.log(bound))
            )


def test_receipts(spark, large_sample_dir):
    deliverable_query = "FROM typed_lines WHERE qty_ordered > 0 AND po_status IS DISTINCT FROM 'Отменён'"
    lines = query_to_pandas(large_sample_dir, deliverable_query)
    lines = lines.dropna(subset=["po_line_id", "po_date", "promised_delivery_date"])
    result = (
        to_pandas_df(jobs.synthetic_receipts(spark, large_sample_dir))
        .merge(lines, how="left")
        .sort_values("lot_no")
    )
    per_line = result.groupby("po_line_id")
    first, last = per_line.first(), per_line.last()
    assert (len(last), len(result)) == (len(lines), len(lines) + len(lines) // 5)
    assert (per_line.qty_received.sum() == last.qty_ordered).all() and (
        result.receipt_date > result.po_date
    ).all()
    assert_one_fifth_unreliable(result)
    assert_probability(last.is_late[last.is_unreliable], 0.10)
    assert_probability(last.is_late[~last.is_unreliable], 0.01)

    has_long_lead_time = (last.promised_delivery_date - last.po_date).dt.days > 10
    is_split = last.lot_no == 2
    delay_days = (last.receipt_date - last.promised_delivery_date).dt.days
    assert_uniform(delay_days[has_long_lead_time & ~last.is_late], -3, 0)
    assert_uniform(
        delay_days[has_long_lead_time & last.is_late & ~last.is_unreliable], 1, 7
    )
    assert_uniform(
        delay_days[has_long_lead_time & last.is_late & last.is_unreliable], 5, 25
    )
    assert_uniform(
        (last.receipt_date - first.receipt_date).dt.days[has_long_lead_time & is_split],
        1,
        7,
    )
    min_qty, max_qty = (
        (first.qty_ordered * tenths // 10).clip(lower=1) for tenths in (3, 7)
    )
    assert first.qty_received.between(min_qty, max_qty)[is_split].all()


def test_inspections(spark, large_sample_dir):
    result = to_pandas_df(jobs.synthetic_inspections(spark, large_sample_dir))
    source = query_to_pandas(
        large_sample_dir,
        "SELECT receipt_id, supplier_id, qty_received FROM clean_receipts JOIN typed_lines USING (po_line_id)",
    ).dropna()
    assert len(result) == (source.qty_received >= 0).sum() == len(result.merge(source))
    assert_one_fifth_unreliable(result)
    assert (result.qty_accepted + result.qty_rejected == result.qty_received).all()
    assert (result.reject_reason.isna() == (result.qty_rejected == 0)).all()
    assert_uniform(result.dropna().groupby("reject_reason").ngroup(), 0, 3)
    large_lots = result[result.qty_received >= 500]
    reject_rate = large_lots.qty_rejected / large_lots.qty_received
    assert list(reject_rate.groupby(large_lots.is_unreliable).mean()) == pytest.approx(
        [0.00775, 0.03225], rel=0.1
    )
    assert list(reject_rate.groupby(large_lots.is_unreliable).max()) == pytest.approx(
        [0.06, 0.15], abs=0.003
    )


def test_supplier_sampling_is_weighted_by_contract_count(spark, sample_dir):
    result = to_pandas_df(jobs.redraw_order_suppliers(spark, sample_dir))
    assert sorted(result.po_id) == sorted(
        query_to_pandas(
            sample_dir, "SELECT DISTINCT po_id FROM po_lines"
        ).po_id.dropna()
    )
    assert_frequencies(
        result.supplier_id,
        dict(query_to_pandas(sample_dir, "FROM contracts").supplier_id.value_counts()),
    )


def test_samples_one_fifth_of_lines_and_one_line_per_order(spark, sample_dir):
    result = to_pandas_df(jobs.sample_lines(spark, sample_dir)).sort_values(
        "po_line_id"
    )
    source = query_to_pandas(
        sample_dir, "SELECT po_id, po_line_id FROM typed_lines"
    ).dropna()
    assert len(result) == len(source) == len(result.merge(source))
    assert (
        result.in_sample.sum() == round(len(result) / 5)
        and (result.groupby("po_id").picked_in_order.sum() == 1).all()
    )
    assert_probability(result.in_sample.head(3000), 0.2)
    assert_probability(result.in_sample[result.picked_in_order], 0.2)
    two_line_orders = result[result.groupby("po_id").po_id.transform("size") == 2]
    assert_probability(two_line_orders.groupby("po_id").picked_in_order.first(), 0.5)


@pytest.mark.parametrize(
    "job",
    [
        job
        for job in get_package_jobs("synthetic").values()
        if job is not jobs.synthetic_extracts
    ],
)
def test_output_is_independent_of_partitioning(
    spark, odd_dir, settings, monkeypatch, job
):
    baseline = row_multiset(job(spark, odd_dir).selectExpr("to_json(struct(*))"))
    settings(
        {"spark.sql.shuffle.partitions": "5", "spark.sql.adaptive.enabled": "false"}
    )
    monkeypatch.setattr(expansion, "MIN_TASK_ROWS", 1)
    monkeypatch.setattr(scenario, "MIN_BLOCK_ROWS", 7)
    assert (
        baseline
        and row_multiset(job(spark, odd_dir).selectExpr("to_json(struct(*))"))
        == baseline
    )


def test_dataset_is_deterministic_and_matches_scenario(spark, monkeypatch):
    sizes = Sizes(20, 3, 50, 900, 1100)
    short_scenario = Scenario(seed=1, as_of=date(2030, 6, 30), months=1)
    tables = generate(spark, sizes, short_scenario)
    monkeypatch.setattr(expansion, "MIN_TASK_ROWS", 1)
    monkeypatch.setattr(scenario, "MIN_BLOCK_ROWS", 7)
    assert all(
        row_multiset(df) == row_multiset(tables[entity])
        for entity, df in generate(spark, sizes, short_scenario).items()
    )
    lines = to_pandas_df(tables[LINES])
    receipts = to_pandas_df(tables[RECEIPTS])
    assert lines.po_date.between("2030-05-31", "2030-06-30").all()
    assert (
        set(lines.dept_id)
        == set(to_pandas_df(tables[DEPARTMENTS]).dept_id)
        == {"DEP-001", "DEP-002", "DEP-003"}
    )
    assert sorted(receipts.receipt_id) == [f"RCPT-{n:09d}" for n in range(1, 1101)]
    joined = lines.merge(to_pandas_df(tables[CONTRACTS]), on="contract_id")
    assert_uniform(
        (joined.promised_delivery_date - joined.po_date).dt.days
        - joined.agreed_lead_time_days,
        -2,
        10,
    )


def test_extracts_match_source_row_counts_and_have_valid_foreign_keys(spark, odd_dir):
    sizes = {
        name: len(query_to_pandas(odd_dir, f"FROM {name}"))
        for name in ("suppliers", "contracts", "po_lines")
    }
    sizes |= {"departments": 16, "receipts_qc": sizes["po_lines"] * 12 // 10}
    assert sorted(rows(jobs.synthetic_extracts(spark, odd_dir))) == sorted(
        (t, n, n, 0) for t, n in sizes.items()
    )


def test_check_dataset_detects_duplicate_keys_and_orphan_rows(spark, tmp_path):
    assert sorted(
        rows(check_dataset(spark, write_extracts(tmp_path / "extracts")))
    ) == [
        ("contracts", 5, 4, 0),
        ("departments", 3, 2, 0),
        ("po_lines", 8, 7, 4),
        ("receipts_qc", 9, 8, 2),
        ("suppliers", 6, 3, 0),
    ]


def test_marts_rank_unreliable_suppliers_first(spark, tmp_path):
    write_dataset(
        spark,
        str(tmp_path),
        Sizes(suppliers=20, contracts=60, lines=30_000, receipts=36_000),
    )
    warehouse = Warehouse(spark)
    refresh(warehouse, str(tmp_path))
    unreliable_ids = row_multiset(
        parties.suppliers(spark, 20, DEFAULT_SCENARIO)
        .where("is_unreliable")
        .select("supplier_id")
    )
    for mart in (marts.DELAY, marts.REJECTS):
        assert (
            row_multiset(mart.read(warehouse.dm).limit(4).select("supplier_id"))
            == unreliable_ids
        )


@pytest.mark.parametrize("receipts", [50, 201])
def test_rejects_invalid_receipt_counts_before_writing(spark, tmp_path, receipts):
    with pytest.raises(ValueError, match="one or two"):
        write_dataset(
            spark,
            str(tmp_path),
            Sizes(suppliers=5, contracts=5, lines=100, receipts=receipts),
        )
    assert not list(tmp_path.iterdir())


def test_generates_minimal_dataset_without_contracts(spark):
    sizes = Sizes(suppliers=1, departments=1, contracts=0, lines=1, receipts=2)
    assert [table.count() for table in generate(spark, sizes).values()] == [
        1,
        0,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize("sizes", [{"lines": -1}, {"suppliers": 0}, {"departments": 0}])
def test_rejects_invalid_row_counts(sizes):
    with pytest.raises(ValueError):
        Sizes(**sizes)


def test_serial_ids_exceeding_pad_width_are_not_truncated(spark):
    assert rows(spark.range(99, 101).select(format_serial_id("X", "id", 2))) == [
        ("X-99",),
        ("X-100",),
    ]

"""Tests for the full refresh on the worked example: results, failure handling and resuming."""

import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyard.entities import ENTITIES, LINES
from tallyard.errors import BrokenFileError, MalformedValueError
from tallyard.functions.parsing import Formats
from tallyard.plans import marts
from tallyard.plans.cleaning import (
    RULES_WITH_DEFAULTS,
    CleaningRules,
    attempt_cleaning,
    build_cleaned_layer,
)
from tallyard.plans.controls import refresh_totals
from tallyard.plans.inputs import open_inputs
from tallyard.plans.refresh import refresh, resume
from tallyard.storage.warehouse import Warehouse
from tests.support import row_multiset, rows
from tests.worked_example import EXTRACTS, EXPECTED_MARTS, write_extracts

# Synthetic extracts, deliberately malformed.
INVALID_DATE_CSV = EXTRACTS["po_lines"] + "P7,8,2025-02-30" + "," * 15
RAGGED_CSV = EXTRACTS["departments"] + "D3,too few"


def read_marts(warehouse):
    return {mart.name: rows(mart.read(warehouse.dm)) for mart in marts.MARTS}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("example")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    refresh(warehouse, write_extracts(base_dir / "extracts"))
    return warehouse


@pytest.fixture
def warehouse(spark, built, tmp_path):
    """Return a copy of the built warehouse that a test can safely modify."""
    return Warehouse(spark, shutil.copytree(built.root, tmp_path / "warehouse"))


def test_marts_match_expected_rows_in_order(built):
    assert read_marts(built) == EXPECTED_MARTS


def test_cleaned_tables_share_load_timestamp(built):
    assert (
        len(
            {
                load_ts
                for entity in ENTITIES
                for load_ts in rows(built.dds.read(entity.name).select("load_dttm"))
            }
        )
        == 1
    )


def test_refresh_is_idempotent_except_for_load_timestamp(built, warehouse, tmp_path):
    refresh(
        warehouse,
        write_extracts(tmp_path / "extracts", "windows-1251"),
        encoding="windows-1251",
    )
    assert sum(len(layer.tables) for layer in warehouse.layers.values()) == 16
    for name, layer in warehouse.layers.items():
        for table in layer.tables:
            assert row_multiset(layer.read(table).drop("load_dttm")) == row_multiset(
                built.layers[name].read(table).drop("load_dttm")
            )


def test_missing_extract_keeps_rows_and_header_only_extract_truncates(
    warehouse, tmp_path, caplog
):
    refresh(
        warehouse,
        write_extracts(tmp_path / "extracts", suppliers=None, contracts="header\n"),
        stop_after="stg",
    )
    assert (
        warehouse.stg.read("suppliers").count(),
        warehouse.stg.read("contracts").count(),
    ) == (6, 0)
    assert "no extract of suppliers" in caplog.text


def test_initial_refresh_without_extracts_builds_empty_tables(spark, tmp_path):
    warehouse = Warehouse(spark)
    refresh(warehouse, str(tmp_path))
    assert row_multiset(
        refresh_totals(warehouse).select("row_count", "control_total")
    ) == {(0, None): 16}


def test_malformed_file_truncates_its_table_and_aborts_refresh(
    built, warehouse, tmp_path
):
    extracts_dir = write_extracts(
        tmp_path / "extracts",
        suppliers="header\n",
        departments=RAGGED_CSV,
        po_lines="header\n",
    )
    with pytest.raises(BrokenFileError, match="departments.csv"):
        refresh(warehouse, extracts_dir)
    staged_counts = {
        name: warehouse.stg.read(name).count()
        for name in ("suppliers", "departments", "po_lines")
    }
    assert staged_counts == {"suppliers": 0, "departments": 0, "po_lines": 8}
    assert (warehouse.dds.tables, warehouse.dm.tables) == (
        built.dds.tables,
        built.dm.tables,
    )


def test_malformed_value_preserves_last_good_layers(spark, built, warehouse, tmp_path):
    with pytest.raises(MalformedValueError, match="2025-02-30"):
        refresh(
            warehouse,
            write_extracts(
                tmp_path / "extracts", suppliers="header\n", po_lines=INVALID_DATE_CSV
            ),
        )
    reopened = Warehouse(spark, warehouse.root)
    assert reopened.dds.tables == built.dds.tables
    assert read_marts(reopened) == EXPECTED_MARTS


def test_attempt_cleaning_reports_failure_without_raising(warehouse, tmp_path):
    attempt_cleaning(warehouse, run_no=1)
    refresh(
        warehouse,
        write_extracts(tmp_path / "extracts", po_lines=INVALID_DATE_CSV),
        stop_after="stg",
    )
    report_df = attempt_cleaning(warehouse, run_no=2)
    assert rows(report_df.filter("table_name = 'po_lines'")) == [
        (2, "po_lines", False, 8, 1)
    ]


@pytest.mark.parametrize(
    ("stop_after", "attempts"), [("stg", [1, 2, 2]), ("dds", [1, 1, 2])]
)
def test_stopped_refresh_resumes_from_persisted_state_only(
    spark, tmp_path, stop_after, attempts
):
    root = str(tmp_path / "warehouse")
    refresh(
        Warehouse(spark, root),
        write_extracts(tmp_path / "extracts"),
        stop_after=stop_after,
    )
    (tmp_path / "extracts" / "departments.csv").write_text(RAGGED_CSV)
    reopened = Warehouse(spark, root)
    resume(reopened)
    resume(reopened)
    assert [layer.notes["attempt"] for layer in reopened.layers.values()] == attempts
    assert read_marts(reopened) == EXPECTED_MARTS


def test_failed_load_resumes_after_file_is_fixed(spark, tmp_path):
    warehouse = Warehouse(spark)
    with pytest.raises(BrokenFileError):
        refresh(
            warehouse, write_extracts(tmp_path / "extracts", departments=RAGGED_CSV)
        )
    (tmp_path / "extracts" / "departments.csv").write_text(EXTRACTS["departments"])
    resume(warehouse)
    assert read_marts(warehouse) == EXPECTED_MARTS


def test_resume_raises_on_empty_warehouse(spark):
    with pytest.raises(LookupError):
        resume(Warehouse(spark))


def test_rules_with_defaults_avoid_duplicate_lines_and_fill_nulls(warehouse):
    build_cleaned_layer(warehouse, RULES_WITH_DEFAULTS)
    lines_df, contracts_df, receipts_df = map(
        warehouse.dds.read, ("po_lines", "contracts", "receipts_qc")
    )
    assert rows(lines_df.filter("po_line_id = '5'").select("contract_flag")) == [
        ("in_contract",)
    ]
    assert rows(
        contracts_df.filter("contract_id = 'K2'").select("agreed_lead_time_days")
    ) == [(0,)]
    assert rows(
        receipts_df.filter("receipt_id = 'R4'").select("qty_rejected", "is_rejected")
    ) == [(None, False)]
    assert (
        open_inputs(warehouse.spark, warehouse.root)
        .cleaned(LINES)
        .sameSemantics(lines_df.select(*LINES.columns))
    )


def test_registered_tables_reflect_refresh_and_replaced_tables_can_be_freed(
    spark, tmp_path
):
    def query_total_spend():
        return spark.sql(
            "SELECT sum(amount_total) FROM followed_dm.dm_q3_contract_share"
        ).first()[0]

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    refresh(warehouse, write_extracts(tmp_path / "first"))
    warehouse.register("followed_")
    assert query_total_spend() != 7
    single_row_csv = "header\nP1,L1" + "," * 13 + "7,,,"
    refresh(
        Warehouse(spark, warehouse.root),
        write_extracts(tmp_path / "second", suppliers=None, po_lines=single_row_csv),
    )
    assert query_total_spend() == 7
    assert warehouse.free_replaced() and not warehouse.free_replaced()
    layers = Warehouse(spark, warehouse.root).layers.values()
    active_folders = {
        Path(layer.path, folder)
        for layer in layers
        for table in layer.tables.values()
        for folder in table.folders
    }
    assert {
        file.parent for file in Path(warehouse.root).rglob("*.parquet")
    } == active_folders
    assert (query_total_spend(), spark.table("followed_stg.suppliers").count()) == (
        7,
        6,
    )


def test_resumed_refresh_preserves_date_and_money_formats(warehouse, tmp_path):
    rules = CleaningRules(
        formats=Formats(
            "yyyy-M-d|d/M/yyyy", decimal_marks=",", money_type="decimal(20,4)"
        )
    )
    single_row_csv = "header\nP1,L1,7/3/2025" + "," * 12 + '"0,12345",,,'
    refresh(
        warehouse,
        write_extracts(tmp_path / "extracts", po_lines=single_row_csv),
        rules=rules,
        stop_after="stg",
    )
    resume(warehouse)
    assert rows(warehouse.dds.read(LINES.name).select("po_date", "amount")) == [
        (date(2025, 3, 7), Decimal("0.1235"))
    ]

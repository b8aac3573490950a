"""Jobs return the same results from a refreshed warehouse as from its raw source tables."""

import pytest
from tallyard.errors import MalformedValueError
from tallyard.plans import jobs as plans
from tallyard.plans.refresh import refresh
from tallyard.quality import jobs as quality
from tallyard.sources.csv_writer import write_extracts
from tallyard.sources.tables import read_all_raw
from tallyard.storage.warehouse import Warehouse
from tests.support import query, write_tables


@pytest.fixture(scope="module")
def warehouse_dir(spark, odd_dir, tmp_path_factory):
    extracts_dir = str(tmp_path_factory.mktemp("extracts"))
    warehouse = Warehouse(spark)
    write_extracts(spark, read_all_raw(spark, odd_dir), extracts_dir, quote_empty=True)
    refresh(warehouse, extracts_dir, stop_after="dds")
    return warehouse.root


def test_malformed_value_raises_only_in_required_columns_after_deduplication(
    spark, tmp_path
):
    lines = [
        {"po_id": "P1", "po_line_id": "1", "amount": "5", "qty_ordered": "1.5"},
        {"po_id": "P2", "po_line_id": "1", "amount": "5,00"},
    ]
    input_dir = write_tables(tmp_path, {"po_lines": lines})
    assert plans.contract_share_mart(spark, input_dir).first().amount_total == 5
    with pytest.raises(MalformedValueError, match="qty_ordered"):
        plans.clean_lines(spark, input_dir)

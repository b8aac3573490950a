"""Test shuffle volume and output when building marts from a persisted cleaned layer."""

import pyarrow.parquet as pq

from tallyard.entities import REASON_UNSPECIFIED
from tallyard.plans.cleaning import publish_cleaned
from tallyard.plans.inputs import RawTables
from tallyard.plans.marts import REJECT_REASONS, build_marts
from tallyard.storage.warehouse import Layer, Warehouse
from tests.shuffles import measure_max_shuffle_rows
from tests.support import row_multiset, write_tables


def test_receipts_without_reject_reason_are_not_duplicated(
    spark, tmp_path, as_on_a_cluster
):
    lines = [
        {"po_line_id": str(i), "supplier_id": "ABC"[min(i, 2)]} for i in range(1000)
    ]
    rejects = [
        ("0", "rust", "1"),
        ("1", None, "2"),
        ("1", REASON_UNSPECIFIED, "4"),
        ("1", "rust", "8"),
    ]
    rejects += [(line["po_line_id"], None, None) for line in lines[2:]]
    receipts = [
        {
            "receipt_id": str(i),
            "po_line_id": line_id,
            "reject_reason": reason,
            "qty_rejected": quantity,
        }
        for i, (line_id, reason, quantity) in enumerate(rejects)
    ]
    input_dir = write_tables(tmp_path, {"po_lines": lines, "receipts_qc": receipts})
    warehouse = Warehouse(spark)
    publish_cleaned(warehouse.dds, RawTables(spark, input_dir).raw)
    assert measure_max_shuffle_rows(spark, lambda: build_marts(warehouse)) < 1.1 * len(
        receipts
    )
    result_df = REJECT_REASONS.read(warehouse.dm).select(
        "supplier_id", "reject_reason", "qty_rejected_total"
    )
    expected = [
        ("A", "rust", 1),
        ("B", "rust", 8),
        ("B", REASON_UNSPECIFIED, 6),
        ("C", REASON_UNSPECIFIED, None),
    ]
    assert row_multiset(result_df) == dict.fromkeys(expected, 1)


def test_tables_are_stored_with_zstd(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    df = spark.range(4, numPartitions=1).selectExpr("id", "id % 2 AS half")
    layer.write("whole", df)
    layer.write_parts("halves", df, "half", [0, 1])
    codecs = [
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in tmp_path.rglob("*.parquet")
    ]
    assert codecs == ["ZSTD"] * 3

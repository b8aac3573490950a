"""Test supplier recommendations when department-supplier pairs far outnumber order lines."""

from tallyard.models.jobs import alternative_suppliers
from tests.shuffles import measure_max_shuffle_rows
from tests.support import rows, write_tables


def test_candidate_pairs_are_ranked_before_shuffle(spark, tmp_path):
    dept_by_supplier = {f"S{i:04}": f"D{i % 20}" for i in range(1000)}
    lines = [
        {"po_line_id": s, "supplier_id": s, "dept_id": dept, "category": "bolts"}
        for s, dept in dept_by_supplier.items()
    ]
    lines = [
        line | {"po_line_id": f"{line['po_line_id']}-{i}"}
        for line in lines
        for i in range(5)
    ]
    tables = {
        "po_lines": lines,
        "receipts_qc": [
            {"receipt_id": line["po_line_id"], "po_line_id": line["po_line_id"]}
            for line in lines
        ],
        "suppliers": [
            {"supplier_id": supplier, "status": "Действующий"}
            for supplier in dept_by_supplier
        ],
    }
    result_df = alternative_suppliers(spark, write_tables(tmp_path, tables)).select(
        "dept_id", "position", "supplier_id"
    )
    assert measure_max_shuffle_rows(spark, result_df.collect) < 2000
    candidates = {
        dept: [
            supplier
            for supplier in dept_by_supplier
            if dept_by_supplier[supplier] != dept
        ]
        for dept in set(dept_by_supplier.values())
    }
    expected = [
        (dept, *ranked)
        for dept in candidates
        for ranked in enumerate(candidates[dept][:10], 1)
    ]
    assert sorted(rows(result_df)) == sorted(expected)

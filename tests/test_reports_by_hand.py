"""Report tests on small inputs with hand-computed results, covering boundary dates, ties and nulls."""

from datetime import date
from decimal import Decimal

from tallyard.entities import LINE_CANCELLED
from tallyard.matching.jobs import split_purchases
from tallyard.plans.jobs import purchase_star
from tallyard.quality.jobs import recover_line_updates, spend_reconciliation
from tallyard.quality.quarantine import QUARANTINED, RELEASED
from tallyard.reports import jobs
from tallyard.storage.warehouse import Layer
from tests.support import rows, write_tables


def table(text):
    """Parse pipe-delimited text with a header row into records, treating a dash as null."""
    columns, *records = (
        [cell.strip() for cell in line.split("|")] for line in text.strip().splitlines()
    )
    return [
        {
            column: None if cell == "-" else cell
            for column, cell in zip(columns, cells, strict=True)
        }
        for cells in records
    ]


def assert_rows(result_df, expected_text):
    """Assert that `result_df` has exactly the expected rows, in any order, comparing only the listed columns."""
    expected = table(expected_text)
    actual = [
        tuple(None if value is None else str(value) for value in row)
        for row in rows(result_df.select(*expected[0]))
    ]
    assert sorted(actual, key=repr) == sorted(
        (tuple(record.values()) for record in expected), key=repr
    )


def test_split_purchases(spark, tmp_path):
    lines = table(f"""
        po_id | po_line_id | po_date    | buyer | amount | po_status
        P0    | L0         | 2024-12-31 | Kim   | 90     | -
        P1    | L1         | 2025-01-01 | Kim   | 30     | -
        P1    | L2         | 2025-01-02 | Kim   | 30     | -
        P2    | L3         | 2025-01-03 | Kim   | 40     | -
        P3    | L4         | 2025-01-05 | Kim   | 60     | -
        P4    | L5         | 2025-01-08 | Kim   | 99     | -
        P5    | L6         | 2025-01-08 | Kim   | 100    | -
        P6    | L7         | 2025-01-08 | Kim   | 50     | {LINE_CANCELLED}
        P7    | L8         | 2025-01-08 | Lee   | 50     | -
        P8    | L9         | 2025-01-08 | -     | 50     | -
        P9    | LA         | 2025-02-01 | Kim   | 150    | -
        PA    | LB         | 2025-02-01 | Kim   | 50     | -""")
    limit_history = [
        (date(2025, 1, 1), 70),
        (date(2025, 1, 1), 100),
        (date(2025, 2, 1), 200),
        (date(2025, 2, 1), None),
    ]
    limits = [
        {
            "limit_id": limit_id,
            "dept_id": "D",
            "valid_from": valid_from,
            "limit_amount": amount,
        }
        for limit_id, (valid_from, amount) in enumerate(limit_history)
    ]
    lines = [line | {"supplier_id": "S", "dept_id": "D"} for line in lines]
    input_dir = write_tables(tmp_path, {"po_lines": lines, "approval_limits": limits})
    assert_rows(
        split_purchases(spark, input_dir),
        """
        po_id | order_amount | limit_amount | first_date | last_date  | order_count | amount_total
        P1    | 60.00        | 100          | 2025-01-01 | 2025-01-05 | 3           | 160.00
        P2    | 40.00        | 100          | 2025-01-01 | 2025-01-05 | 3           | 160.00
        P3    | 60.00        | 100          | 2025-01-01 | 2025-01-05 | 3           | 160.00
        P9    | 150.00       | 200          | 2025-02-01 | 2025-02-01 | 2           | 200.00
        PA    | 50.00        | 200          | 2025-02-01 | 2025-02-01 | 2           | 200.00""",
    )
    assert_rows(
        split_purchases(spark, input_dir, approval_limit=199),
        "po_id \n P4 \n P5 \n P9 \n PA",
    )


def test_contracts_to_renew(spark, tmp_path):
    contracts = table("""
        contract_id | supplier_id | category | start_date | end_date
        ended       | S1          | a        | 2025-01-01 | 2025-12-30
        today       | S2          | a        | 2025-01-01 | 2025-12-31
        day 90      | S3          | -        | 2025-01-01 | 2026-03-31
        tied        | S3          | -        | 2025-12-31 | 2026-03-31
        day 91      | S3          | a        | 2025-01-01 | 2026-04-01
        renewed     | S4          | a        | 2025-01-01 | 2026-01-31
        successor   | S4          | a        | 2026-02-01 | -""")
    lines = table(f"""
        po_line_id | contract_id | po_date    | amount | po_status
        L1         | today       | 2024-12-31 | 1      | -
        L2         | today       | 2025-01-01 | 20     | -
        L3         | today       | 2025-12-31 | -      | -
        L4         | today       | 2025-06-01 | 300    | {LINE_CANCELLED}""")
    assert_rows(
        jobs.contracts_to_renew(
            spark, write_tables(tmp_path, {"contracts": contracts, "po_lines": lines})
        ),
        """
        contract_id | days_left | recent_lines | recent_amount
        today       | 0         | 2            | 20.00
        day 90      | 90        | 0            | 0.00
        tied        | 90        | 0            | 0.00""",
    )


def test_spend_reconciliation(spark, tmp_path):
    lines = table("""
        po_line_id | po_date    | contract_id | amount
        L1         | 2025-01-31 | C           | 10
        L1         | 2025-01-31 | C           | 10
        L1         | 2025-02-01 | C           | 1,5
        L2         | -          | -           | 7""")
    input_dir = write_tables(
        tmp_path, {"po_lines": lines, "contracts": [{"contract_id": "C"}] * 3}
    )
    assert_rows(
        spend_reconciliation(spark, input_dir),
        """
        order_month | staged_rows | discarded_rows | multiplied_rows | mart_rows | staged_amount | mart_amount
        2025-01-01  | 2           | 1              | 2               | 3         | 20.00         | 30.00
        2025-02-01  | 1           | 1              | 0               | 0         | 0.00          | 0.00
        -           | 1           | 0              | 0               | 1         | 7.00          | 7.00""",
    )


def test_daily_backlog(spark, tmp_path):
    lines = table(
        f"""
        po_line_id | dept_id | po_date    | promised_delivery_date | qty_ordered | amount | po_status
        L1         | D       | 2024-12-01 | 2025-01-01             | 10          | 100    | -
        L2         | D       | 2025-01-02 | -                      | 1           | -      | -
        L3         | D       | 2025-01-01 | 2025-01-01             | 1           | 5      | {LINE_CANCELLED}
        L4         | D       | 2025-01-01 | 2025-01-01             | 0           | 5      | -
        L5         | -       | 2025-01-02 | 2025-01-01             | 1           | 5      | -"""
    )
    receipts = table("""
        receipt_id | po_line_id | receipt_date | qty_received
        R1         | L1         | 2025-01-01   | 9
        R2         | L1         | 2025-01-03   | 1
        R3         | L2         | -            | 1
        R4         | L5         | 2025-01-02   | 1""")
    input_dir = write_tables(tmp_path, {"po_lines": lines, "receipts_qc": receipts})
    assert_rows(
        jobs.daily_backlog(spark, input_dir, date(2025, 1, 1), date(2025, 1, 3)),
        """
        dept_id | backlog_date | open_lines | open_amount | overdue_lines
        D       | 2025-01-01   | 1          | 100.00      | 0
        D       | 2025-01-02   | 2          | 100.00      | 1
        D       | 2025-01-03   | 1          | 0.00        | 0
        -       | 2025-01-01   | 0          | 0.00        | 0
        -       | 2025-01-02   | 0          | 0.00        | 0
        -       | 2025-01-03   | 0          | 0.00        | 0""",
    )


def test_on_time_in_full(spark, tmp_path):
    lines = table(f"""
        po_id | po_line_id | supplier_id | promised_delivery_date | qty_ordered | po_status
        P1    | L1         | S           | 2025-12-31             | 10          | -
        P1    | L2         | S           | 2026-01-01             | 10          | -
        P1    | L3         | S           | 2025-03-01             | 10          | {LINE_CANCELLED}
        P2    | L4         | S           | 2025-03-01             | 10          | -
        -     | L5         | S           | 2025-03-01             | 1           | -
        P1    | L6         | -           | 2025-03-01             | 1           | -""")
    receipts = table("""
        receipt_id | po_line_id | receipt_date | qty_accepted
        R1         | L1         | 2025-12-01   | 4
        R2         | L1         | 2025-12-31   | 6
        R3         | L4         | 2025-03-01   | 9
        R4         | L4         | 2025-03-02   | 1
        R5         | L4         | -            | 1
        R6         | L5         | 2025-02-01   | 2""")
    assert_rows(
        jobs.on_time_in_full(
            spark, write_tables(tmp_path, {"po_lines": lines, "receipts_qc": receipts})
        ),
        """
        supplier_id | lines_due | lines_passed | orders_due | orders_passed | passed_share_pct
        S           | 3         | 2            | 2          | 1             | 66.67
        -           | 1         | 0            | 1          | 0             | 0.00""",
    )


def test_avoidable_off_contract_lines(spark, tmp_path):
    contracts = table("""
        contract_id | supplier_id | category | start_date | end_date
        C1          | S           | a        | 2025-01-01 | 2025-03-31
        C3          | S           | a        | 2025-03-01 | -
        C2          | S           | a        | 2025-03-01 | 2025-03-31
        C4          | S           | a        | -          | 2025-12-31
        C5          | S           | -        | 2020-01-01 | -""")
    lines = table("""
        po_line_id | supplier_id | category | po_date    | contract_id
        too early  | S           | a        | 2024-12-31 | -
        first day  | S           | a        | 2025-01-01 | -
        last day   | S           | a        | 2025-03-31 |
        later      | S           | a        | 2025-04-01 | -
        other case | S           | A        | 2025-03-31 | -
        no kind    | S           | -        | 2025-03-31 | -
        covered    | S           | a        | 2025-03-31 | C9""")
    assert_rows(
        jobs.avoidable_off_contract_lines(
            spark, write_tables(tmp_path, {"contracts": contracts, "po_lines": lines})
        ),
        """
        po_line_id | fitting_count | suggested_contract_id
        first day  | 1             | C1
        last day   | 3             | C2
        later      | 1             | C3""",
    )


def test_contract_coverage(spark, tmp_path):
    contracts = table("""
        contract_id | supplier_id | start_date | end_date
        long        | S           | 2025-01-01 | 2025-03-31
        nested      | S           | 2025-01-01 | 2025-01-31
        next day    | S           | 2025-04-01 | 2025-04-01
        backwards   | S           | 2025-04-02 | 2025-04-01
        endless     | S           | 2025-04-03 | -
        within      | S           | 2026-01-01 | 2026-01-31
        unstarted   | T           | -          | 2025-01-01""")
    assert_rows(
        jobs.contract_coverage(spark, write_tables(tmp_path, {"contracts": contracts})),
        """
        supplier_id | covered_from | covered_to | contract_count | gap_days
        S           | 2025-01-01   | 2025-04-01 | 3              | 1
        S           | 2025-04-03   | -          | 2              | -""",
    )


def test_category_price_index(spark, tmp_path):
    lines = table("""
        po_line_id | category | item_id | po_date    | qty_ordered | unit_price
        L1         | a        | bolt    | 2025-01-01 | 3           | 1
        L2         | a        | bolt    | 2025-01-31 | 1           | 5
        L3         | a        | nut     | 2025-01-15 | 2           | 4
        L4         | a        | bolt    | 2025-02-01 | 99          | 3
        L5         | a        | nut     | 2025-02-01 | 1           | 4
        L6         | a        | nut     | 2025-02-01 | 1           | 0
        L7         | a        | new     | 2025-02-01 | 1           | 1000
        L8         | a        | bolt    | 2025-04-01 | 1           | 9
        L9         | -        | bolt    | 2025-03-01 | 1           | 9""")
    assert_rows(
        jobs.category_price_index(spark, write_tables(tmp_path, {"po_lines": lines})),
        """
        order_month | matched_items | price_link | price_index
        2025-01-01  | 0             | 1.0        | 100.0
        2025-02-01  | 2             | 1.25       | 125.0
        2025-04-01  | 0             | 1.0        | 125.0""",
    )


def test_spend_changes(spark, tmp_path):
    lines = table("""
        po_line_id | category | item_id | po_date    | qty_ordered | amount
        L1         | a        | bolt    | 2024-12-31 | 2           | 0.03
        L2         | a        | bolt    | 2025-01-01 | 1           | 0.01
        L3         | a        | dropped | 2024-01-01 | 1           | 5
        L4         | a        | new     | 2025-12-31 | 1           | 7
        L5         | a        | new     | 2024-06-01 | 0           | 7
        L6         | -        | bolt    | 2024-06-01 | 1           | 9000000000000000
        L7         | -        | bolt    | 2025-06-01 | 2000000000  | 1""")
    result_df = jobs.spend_changes(spark, write_tables(tmp_path, {"po_lines": lines}))
    assert {row[0]: row[1:] for row in rows(result_df)} == {
        "a": tuple(map(Decimal, ["5.03", "7.01", "-0.01", "-0.01", "7", "5"])),
        None: (9 * 10**15, 1, 1 - 18 * 10**24, 18 * 10**24 - 9 * 10**15, 0, 0),
    }


def test_recover_line_updates_parses_locale_formats(spark, tmp_path):
    # Synthetic test data with deliberately malformed values.
    updates = table("""
        po_line_id | po_date    | qty_ordered | amount
        sound      | 2025-12-31 | 1           | 1
        local      | 31.12.2025 | 1 000       | 1 250,5000005
        -          | 2025-1-2   | -           | 12345678901234567890
        bad        | 30.02.2025 | 1  000      | 1,5
        short      | 1.2.2025   | 1,5         |""")
    updates = [update | {"extract_date": date(2026, 1, 1)} for update in updates]
    assert_rows(
        recover_line_updates(
            spark,
            write_tables(tmp_path / "in", {"po_line_updates": updates}),
            str(tmp_path / "out"),
        ),
        """
        po_line_id | po_date    | qty_ordered | amount                      | malformed_count | released
        local      | 2025-12-31 | 1000        | 1250.500001                 | 0               | True
        -          | 2025-01-02 | -           | 12345678901234567890.000000 | 0               | True
        bad        | -          | -           | 1.500000                    | 2               | False
        short      | -          | -           | -                           | 3               | False""",
    )
    layer = Layer.at(spark, str(tmp_path / "out"), "recovered_line_updates")
    assert_rows(layer.read(QUARANTINED), "po_date \n 30.02.2025 \n 1.2.2025")
    assert layer.row_count(RELEASED) == 2


def test_purchase_star(spark, tmp_path):
    suppliers = table("""
        supplier_id | supplier_name | updated_at
        S           | Old           | 2025-01-01
        S           | New           | 2025-02-01""")
    lines = table("""
        po_line_id | po_date    | supplier_id | dept_id | item_id | item_name
        L1         | 2024-12-31 | S           | D       | I       | b
        L2         | 2025-01-31 | S           | other   | I       | a
        L3         | 2025-02-01 | S           | -       | I       | -
        L4         | -          | S           | D       | I       | -
        L5         | 2025-03-01 | S           | D       | J       | -
        -          | 2025-03-01 | other       | D       | -       | c""")
    tables = {
        "suppliers": suppliers,
        "po_lines": lines,
        "departments": [{"dept_id": "D", "dept_name": "Shop"}, {}],
    }
    star_df = purchase_star(spark, write_tables(tmp_path / "in", tables))
    assert_rows(
        star_df,
        """
        po_line_id | version_no | supplier_name | dept_name | item_name
        L1         | -          | -             | Shop      | a
        L2         | 1          | Old           | -         | a
        L3         | 2          | New           | -         | a
        L4         | -          | -             | Shop      | a
        L5         | 2          | New           | Shop      | -
        -          | -          | -             | Shop      | -""",
    )
    assert [
        len(set(keys))
        for keys in zip(*rows(star_df.select("supplier_key", "dept_key", "item_key")))
    ] == [3, 2, 3]
    reversed_dir = write_tables(
        tmp_path / "reversed", {name: records[::-1] for name, records in tables.items()}
    )
    assert set(rows(purchase_star(spark, reversed_dir))) == set(rows(star_df))

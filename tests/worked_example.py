"""Five small test extracts with manually calculated expected results for every mart.

Supplier deduplication keeps the newer version of A, the undated version of B, and the version of C
whose date is latest only under string comparison.
Contract K3 is duplicated, so the join fans line 5 out to two rows. K4's status has leading whitespace,
and K9, Z and D9 are orphan foreign keys.
"""

from decimal import Decimal

EXTRACTS = {
    "suppliers": """header
A,Former name,,,,,,,,not a date,2025-01-01
A," АО ""Якорь, и К"" ",0012,,,,,,,2025-01-01,2025-02-01
B,Dated,,,,,,,,,2025-12-01
B,Undated,,,,,,,,,
C,October,,,,,,,,,2025-10-01
C,September,,,,,,,,,2025-9-1
""",
    "contracts": """header
K1,A,,,,7,,2020-01-01,2020-12-31,Действует
K2,A,,,,,,,,Истёк
K3,C,,,, 14 ,,,,Действует
K3,C,,,, 14 ,,,,Истёк
K4,B,,,,0,,,," Действует"
""",
    "departments": """header
D1, Foundry ,,,,
D1,Later in order,,,,
D2,Stores,,,,
""",
    "po_lines": """header
P1,1,2025-03-01,A,K1,D1,,,,,,,10,1,100,,2025-03-10,
P1,1,2025-03-01,A,K1,D1,,,,,,,10,1,100,,2025-03-10,
P1,2,2025-03-01,A,K2,D1,,,,,,,10,1,200,,2025-03-10,
P2,3,2025-03-01,A,  ,D2,,,,,,,10,1,50,,2025-03-10,Отменён
P3,4,2025-03-01,B,K4,D2,,,,,,,10,1,300,,,
P4,5,2025-03-01,C, K3 ,D1,,,,,,,10,1,400,,2025-03-10,
P5,6,2025-03-01,Z,K9,D1,,,,,,,10,1,25,,2025-03-10,
P6,7,2025-03-01,B,,D9,,,,,,,10,1,25.005,,2025-03-10,
""",
    "receipts_qc": """header
R1,P1,1,2025-03-08,,6,6,0,
R2,P1,1,2025-03-15,,4,3,1,Dent
R2,P1,1,2025-03-15,,4,3,1,Dent
R3,P1,2,2025-03-07,,20,18,2,
R4,P2,3,2025-03-10,,2,2,,
R5,P3,4,2025-04-01,,30,27,3," Size "
R6,P4,5,2025-03-12,,8,7,1,Dent
R7,P5,6,2025-03-11,,0,0,0,
R8,P9,99,2025-03-11,,5,0,5,Dent
""",
}

A = ("A", 'АО "Якорь, и К"')
B = ("B", "Undated")
C = ("C", "September")
Z = ("Z", None)

EXPECTED_MARTS = {
    "dm_q1_supplier_delay": [
        (*C, 2, 2, 100, 2, 2),
        (*Z, 1, 1, 100, 1, 1),
        (*A, 3, 1, Decimal("33.33"), Decimal("1.67"), 5),
        (*B, 1, 0, 0, 0, 0),
    ],
    "dm_q2_supplier_rejects": [
        (*Z, 0, 0, None),
        (*C, 16, 2, Decimal("12.50")),
        (*B, 30, 3, 10),
        (*A, 32, 3, Decimal("9.38")),
    ],
    "dm_q2_supplier_reject_reasons": [
        (*B, "Size", 3),
        (*A, "НЕ УКАЗАНО", 2),
        (*C, "Dent", 2),
        (*A, "Dent", 1),
        (*Z, "НЕ УКАЗАНО", 0),
    ],
    "dm_q3_contract_share": [
        ("expired", 925, Decimal("61.67")),
        ("in_contract", 500, Decimal("33.33")),
        ("no_contract", Decimal("75.01"), 5),
    ],
    "dm_q3_no_contract_suppliers": [
        (*A, 50, 350, Decimal("14.29")),
        (*B, Decimal("25.01"), Decimal("325.01"), Decimal("7.70")),
    ],
    "dm_q3_no_contract_depts": [
        ("D9", None, Decimal("25.01"), Decimal("25.01"), 100),
        ("D2", "Stores", 50, 350, Decimal("14.29")),
    ],
}


def write_extracts(output_dir, encoding="utf-8", **overrides):
    """Write the extracts as CSV files to a new directory. `overrides` replaces an extract, or omits it if None."""
    output_dir.mkdir()
    for name, text in (EXTRACTS | overrides).items():
        if text is not None:
            (output_dir / f"{name}.csv").write_text(text, encoding=encoding)
    return str(output_dir)

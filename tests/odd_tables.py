"""Synthetic raw tables with low-cardinality values to force ties and key collisions.

Duplicate keys have conflicting rows, and the data is skewed: a third of the rows share one supplier,
order or line. Nulls, blanks, padding, case variants and extreme numbers appear across all columns.
"""

import random
from datetime import date, timedelta

from tallyard.entities import ENTITIES
from tests import plain_csv

# Synthetic strings that deliberately exercise text edge cases.
EDGE_CASE_STRINGS = [
    'Кран 1/2", "латунь"',
    "два\nряда\n\nи ещё",
    "конец\r\nстроки",
    "\tтаб\xa0",
    "точка;запятая",
    "\\",
    '"',
]
NAMES = ["ООО «Ромашка»", "ромашка, АО", "Ромашки", "Рамашка", "Ромашкаа", "РОМ-АШКА"]
NAMES += ["ЗАО Лютик", "Аометалл", "Металл"]
PEAK_PERIOD_WEIGHTS = {
    date(2023, 12, 20): 1,
    date(2025, 5, 25): 4,
    date(2025, 9, 20): 2,
    date(2025, 12, 15): 2,
}
CATEGORIES = ["Тара", "Смазки", "Литьё"]
MALFORMED_VALUES = {
    "po_date": [
        "31.12.2025",
        "2025-02-30",
        "2025",
        "",
        "2025-01-05 junk",
        "0000-01-01",
    ],
    "qty_ordered": ["1.5", "2147483648", "١٢", " ", "1\n"],
    "amount": ["1250,50", "1e3", ".5", "NaN", "9999999999999999.995"],
}


class RandomValueGenerator(random.Random):
    def text(self, *values):
        value = self.choice(values)
        return self.choices(
            [value, None, "", "  ", f" {value} ", value.swapcase()], [80, 5, 2, 2, 7, 4]
        )[0]

    def key(self, prefix, cardinality, hot=0.0):
        value = f"{prefix}-{0 if self.random() < hot else self.randrange(cardinality)}"
        return self.choices(
            [value, None, "", f"{value} ", value.lower()], [92, 3, 1, 2, 2]
        )[0]

    def number(self, *values):
        value = self.choice(values)
        return self.choices([f"{value}", None, f" {value} "], [88, 6, 6])[0]

    def day(self):
        (start,) = self.choices(list(PEAK_PERIOD_WEIGHTS), PEAK_PERIOD_WEIGHTS.values())
        day = start + timedelta(
            days=self.choice([self.randrange(9), self.randrange(45)])
        )
        variants = [
            f"{day}",
            f"{day.year}-{day.month}-{day.day}",
            f" {day} ",
            None,
            "0001-01-01",
            "9999-12-31",
        ]
        return self.choices(variants, [75, 12, 5, 6, 1, 1])[0]


def _make_supplier(rng):
    return {
        "supplier_id": rng.key("S", 40, hot=0.3),
        "supplier_name": rng.text(*NAMES, *EDGE_CASE_STRINGS),
        "inn": rng.text("0000000000", f"{rng.randrange(400):010d}"),
        "ogrn": rng.text("0000000000000", f"{rng.randrange(400):010d}"),
        "status": rng.text("Действующий", "Заблокирован"),
        "payment_terms": rng.text("Аванс"),
        "created_at": rng.day(),
        "updated_at": rng.day(),
    }


def _make_department(rng):
    return {
        "dept_id": rng.key("D", 3),
        "dept_name": rng.text("Цех", "Склад"),
        "plant": rng.text("Север", "Юг"),
    }


def _make_contract(rng):
    return {
        "contract_id": rng.key("C", 90, hot=0.1),
        "supplier_id": rng.key("S", 12, hot=0.3),
        "category": rng.text(*CATEGORIES),
        "agreed_lead_time_days": rng.number(0, 7, "+30"),
        "start_date": rng.day(),
        "end_date": rng.day(),
        "status": rng.text("Действует", "Истёк"),
    }


def _make_line(rng):
    line = {
        "po_id": rng.key("P", 150, hot=0.3),
        "po_line_id": rng.key("L", 1200),
        "po_date": rng.day(),
        "supplier_id": rng.key("S", 45, hot=0.3),
        "contract_id": rng.text(
            "", f"C-{rng.randrange(100)}", f"C-{rng.randrange(100)}"
        ),
        "dept_id": rng.key("D", 4, hot=0.3),
        "buyer": rng.text("Ким", "Ли"),
        "item_id": rng.text("I-0", f"I-{rng.randrange(12)}", f"I-{rng.randrange(12)}"),
        "item_name": rng.text("Ящик", "Масло", *EDGE_CASE_STRINGS),
        "category": rng.text(*CATEGORIES),
        "uom": rng.text("шт", "кг"),
        "qty_ordered": rng.number(*[1, 2, 10] * 9, 0, -3, 2147483647),
        "unit_price": rng.number(
            *[10, 10.01, 20, 20.01, 4.99, 5] * 4, 0, -1, "0.005", "+07.125", 123456789.5
        ),
        "amount": rng.number(
            *[10, 20, 100, 33.33, 50_000] * 4, 0, -250, "-0.005", 98765432101.99
        ),
        "requested_delivery_date": rng.day(),
        "promised_delivery_date": rng.day(),
        "po_status": rng.text("Открыт", "Открыт", "Закрыт", "Отменён"),
    }
    duplicate_purchase = {
        "supplier_id": "S-0",
        "dept_id": "D-0",
        "item_id": "I-0",
        "qty_ordered": "2",
        "unit_price": "10.0",
    }
    return line | duplicate_purchase if rng.random() < 0.2 else line


def _make_receipt(rng):
    receipt_date = rng.day()
    is_high_reject_month = receipt_date is not None and "2025-07" in receipt_date
    return {
        "receipt_id": rng.key("R", 2500),
        "po_id": rng.key("P", 150, hot=0.3),
        "po_line_id": rng.key("L", 1300, hot=0.3),
        "receipt_date": receipt_date,
        "qty_received": rng.number(*[1, 2, 10] * 9, 0, -2, 2147483647),
        "qty_accepted": rng.number(*[1, 2, 10] * 9, 0, -2, 2147483647),
        "qty_rejected": (
            rng.number(1, 2)
            if is_high_reject_month
            else rng.number(*[0] * 12, 1, 1, 2, -1)
        ),
        "reject_reason": rng.text(
            "", "Брак", "Бой", "НЕ УКАЗАНО", *EDGE_CASE_STRINGS[:3]
        ),
    }


def _make_line_update(rng, lines):
    update = rng.choice([_make_line(rng), rng.choice(lines), rng.choice(lines[:10])])
    if rng.random() < 0.2:
        column = rng.choice(list(MALFORMED_VALUES))
        update = update | {column: rng.choice(MALFORMED_VALUES[column])}
    return update | {"extract_date": date(2026, 1, rng.randint(1, 4))}


def _make_landed_file(rng, file_id, tables):
    entity = rng.choice(ENTITIES)
    delimiter = rng.choice(",;")
    encoding = rng.choice(["utf-8", "windows-1251"])
    header = rng.choices(
        [entity.columns, entity.columns[::-1], ["one\ncolumn"]], [6, 1, 1]
    )[0]
    sampled_rows = rng.sample(tables[entity.name], rng.randrange(6))
    records = [[row.get(name) for name in entity.columns] for row in sampled_rows]
    content = plain_csv.render(
        [header, *records], delimiter, rng.choice(["\r\n", "\n"])
    ).encode(encoding)
    # Mix deliberately corrupted synthetic files in with the valid ones.
    corrupt_variants = [
        content + suffix
        for suffix in (b"\r\n", b"\n", b"a", b'"open', b"\x98", b"a;" * 30 + b"a," * 30)
    ]
    valid_variants = [
        content,
        content,
        content.rstrip(b"\r\n"),
        b'"' + content.replace(b"_id", b'_id"', 1),
        b"",
    ]
    return {
        "file_id": file_id,
        "drop_date": date(2026, 1, rng.randint(1, 9)),
        "entity": entity.name,
        "delimiter": delimiter,
        "encoding": encoding,
        "content": rng.choice(
            corrupt_variants if rng.random() < 0.15 else valid_variants
        ),
    }


def _make_approval_limit(rng, limit_id):
    return {
        "limit_id": limit_id,
        "dept_id": rng.key("D", 3),
        "valid_from": rng.choice(
            [
                None,
                date(2024, 1, 1),
                date(2025, 5, 28),
                date(2025, 9, 20),
                date(2026, 6, 1),
            ]
        ),
        "limit_amount": rng.choice([None, 0, 100, 120, 120, 100_000, 100_000]),
    }


def generate_edge_case_tables(seed=7):
    rng = RandomValueGenerator(seed)
    tables = {
        "suppliers": [_make_supplier(rng) for _ in range(110)],
        "departments": [_make_department(rng) for _ in range(12)],
        "contracts": [_make_contract(rng) for _ in range(150)],
        "po_lines": [_make_line(rng) for _ in range(1500)],
        "receipts_qc": [_make_receipt(rng) for _ in range(2500)],
    }
    for records in tables.values():
        records += rng.sample(records, len(records) // 10)
    tables["po_line_updates"] = [
        _make_line_update(rng, tables["po_lines"]) for _ in range(300)
    ]
    tables["csv_files"] = [
        _make_landed_file(rng, file_id, tables) for file_id in range(100)
    ]
    tables["approval_limits"] = [
        _make_approval_limit(rng, limit_id) for limit_id in range(25)
    ]
    return tables

"""Definitions of the five procurement entities and the source system's status values.

Staging schemas, cleaning projections, CSV layouts and audits are all derived from these
definitions, so each column is declared exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

# Status values, exactly as they appear in the extracts.
CONTRACT_ACTIVE = "Действует"
CONTRACT_EXPIRED = "Истёк"
DEPARTMENT_ACTIVE = "Действует"
SUPPLIER_ACTIVE = "Действующий"
SUPPLIER_BLOCKED = "Заблокирован"
LINE_OPEN = "Открыт"
LINE_CLOSED = "Закрыт"
LINE_CANCELLED = "Отменён"

# Reporting label ("not specified") for rejects without a reason.
REASON_UNSPECIFIED = "НЕ УКАЗАНО"


class ColumnKind(Enum):
    """Logical type that determines how a raw string column is parsed during cleaning."""

    KEY = "key"
    TEXT = "text"
    DATE = "date"
    INT = "integer"
    MONEY = "money"


KEY, TEXT, DATE, INT, MONEY = ColumnKind


@dataclass(frozen=True, eq=False)
class Entity:
    """Schema of a source extract: its columns in file order and its business key.

    If `version` is set, the record with the highest raw value in that column is the current one.
    """

    name: str
    key: str
    kinds: Mapping[str, ColumnKind]
    version: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.kinds)

    @property
    def typed_columns(self) -> list[str]:
        """The date and numeric columns, whose raw values must match a format."""
        return [
            column for column, kind in self.kinds.items() if kind not in (KEY, TEXT)
        ]

    @property
    def raw_schema(self) -> str:
        """The all-string DDL schema of the entity's staging table."""
        return ", ".join(f"{column} string" for column in self.kinds)

    def columns_through(self, last_column: str | None) -> list[str]:
        """Return the columns through `last_column` (all if None), plus the key and version for deduplication.

        Deduplication compares records column by column, so later columns cannot change the values
        retained for earlier ones.
        """
        leading_columns = (
            self.columns[: self.columns.index(last_column) + 1]
            if last_column
            else self.columns
        )
        return [
            column
            for column in self.kinds
            if column in (*leading_columns, self.key, self.version)
        ]


SUPPLIERS = Entity(
    name="suppliers",
    key="supplier_id",
    version="updated_at",
    kinds={
        "supplier_id": KEY,
        "supplier_name": TEXT,
        "inn": TEXT,
        "kpp": TEXT,
        "ogrn": TEXT,
        "region": TEXT,
        "city": TEXT,
        "status": TEXT,
        "payment_terms": TEXT,
        "created_at": DATE,
        "updated_at": DATE,
    },
)

CONTRACTS = Entity(
    name="contracts",
    key="contract_id",
    kinds={
        "contract_id": KEY,
        "supplier_id": KEY,
        "contract_no": TEXT,
        "category": TEXT,
        "currency": TEXT,
        "agreed_lead_time_days": INT,
        "payment_terms": TEXT,
        "start_date": DATE,
        "end_date": DATE,
        "status": TEXT,
    },
)

DEPARTMENTS = Entity(
    name="departments",
    key="dept_id",
    kinds={
        "dept_id": KEY,
        "dept_name": TEXT,
        "plant": TEXT,
        "cost_center": TEXT,
        "manager": TEXT,
        "status": TEXT,
    },
)

LINES = Entity(
    name="po_lines",
    key="po_line_id",
    kinds={
        "po_id": KEY,
        "po_line_id": KEY,
        "po_date": DATE,
        "supplier_id": KEY,
        "contract_id": TEXT,
        "dept_id": KEY,
        "site": TEXT,
        "buyer": TEXT,
        "item_id": TEXT,
        "item_name": TEXT,
        "category": TEXT,
        "uom": TEXT,
        "qty_ordered": INT,
        "unit_price": MONEY,
        "amount": MONEY,
        "requested_delivery_date": DATE,
        "promised_delivery_date": DATE,
        "po_status": TEXT,
    },
)

RECEIPTS = Entity(
    name="receipts_qc",
    key="receipt_id",
    kinds={
        "receipt_id": KEY,
        "po_id": KEY,
        "po_line_id": KEY,
        "receipt_date": DATE,
        "warehouse": TEXT,
        "qty_received": INT,
        "qty_accepted": INT,
        "qty_rejected": INT,
        "reject_reason": TEXT,
    },
)

# Listed in load order: if an extract fails to load, the later ones are not loaded.
ENTITIES = (SUPPLIERS, CONTRACTS, DEPARTMENTS, LINES, RECEIPTS)

"""Strict parsing of raw strings into clean text, dates, integers and monetary amounts.

Spark's built-in casts are too lenient for a warehouse: they accept `2025` and `2025-03-07 or later`
as dates and `1e3` as a decimal. Values are therefore validated against their format before casting.
Parsing does not depend on the session's ANSI setting.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.entities import DATE, INT, KEY, TEXT, Entity, ColumnKind
from tallyard.errors import MalformedValueError

# Regex for each date format token.
_DATE_FIELD_PATTERNS = {
    "yyyy": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "M": "(?<month>[0-9]{1,2})",
    "dd": "(?<day>[0-9]{2})",
    "d": "(?<day>[0-9]{1,2})",
}
_CASTABLE_DATE_FORMATS = ("yyyy-M-d", "yyyy-MM-dd")


@dataclass(frozen=True)
class Formats:
    """An extract's date and number formats, and the target type for monetary amounts.

    `dates` is a `|`-separated list of formats built from `yyyy`, `MM` or `M`, and `dd` or `d`; the
    first match is used. `decimal_marks` lists the accepted decimal separators, and `group_marks` the
    grouping separators allowed between two digits. Amounts are rounded half away from zero to
    `money_type` and must not overflow it.
    """

    dates: str = "yyyy-M-d"
    decimal_marks: str = "."
    group_marks: str = ""
    money_type: str = "decimal(18,2)"

    def __post_init__(self):
        for date_format in self.dates.split("|"):
            if sorted(
                token[0]
                for token in re.findall("|".join(_DATE_FIELD_PATTERNS), date_format)
            ) != ["M", "d", "y"]:
                raise ValueError(
                    f"{date_format} does not have exactly one year, month and day"
                )
        if not self.decimal_marks or set(self.decimal_marks) & set(self.group_marks):
            raise ValueError(
                "there must be a decimal mark, and none may also be a group mark"
            )


STANDARD_FORMATS = Formats()


def clean_text(column: str) -> Column:
    """Trim spaces and convert empty strings to null. Tabs and non-breaking spaces are preserved."""
    trimmed = F.trim(column)
    return F.when(trimmed != "", trimmed)


def _anchor_pattern(pattern: str) -> str:
    return rf"^ *{pattern} *\z"


def _parse_date(raw: Column, date_format: str) -> Column:
    pattern = _anchor_pattern(
        re.sub(
            "|".join(_DATE_FIELD_PATTERNS),
            lambda match: _DATE_FIELD_PATTERNS[match[0]],
            re.escape(date_format),
        )
    )
    normalized = (
        raw
        if date_format in _CASTABLE_DATE_FORMATS
        else F.regexp_replace(raw, pattern, "${year}-${month}-${day}")
    )
    return F.when(raw.rlike(pattern), normalized.try_cast("date"))


def _parse_number(raw: Column, kind: ColumnKind, formats: Formats) -> Column:
    if formats.group_marks:
        raw = F.regexp_replace(
            raw, f"(?<=[0-9])[{re.escape(formats.group_marks)}](?=[0-9])", ""
        )
    if kind is INT:
        return F.when(raw.rlike(_anchor_pattern("[+-]?[0-9]+")), raw.try_cast("int"))
    separators = formats.decimal_marks
    normalized = (
        raw
        if separators == "."
        else F.translate(raw, separators, "." * len(separators))
    )
    pattern = f"[+-]?[0-9]+(?:[{re.escape(separators)}][0-9]+)?"
    return F.when(
        raw.rlike(_anchor_pattern(pattern)), normalized.try_cast(formats.money_type)
    )


@cache
def parse_or_null(
    column: str, kind: ColumnKind, formats: Formats = STANDARD_FORMATS
) -> Column:
    """Parse `column` as `kind`, returning null for malformed values."""
    if kind is KEY:
        return F.col(column)
    if kind is TEXT:
        return clean_text(column)
    if kind is DATE:
        return F.coalesce(
            *(
                _parse_date(F.col(column), date_format)
                for date_format in formats.dates.split("|")
            )
        )
    return _parse_number(F.col(column), kind, formats)


@cache
def parse(column: str, kind: ColumnKind, formats: Formats = STANDARD_FORMATS) -> Column:
    """Parse `column` as `kind`. A malformed date or number, including an empty string, fails the job."""
    if kind in (KEY, TEXT):
        return parse_or_null(column, kind)
    error_expr = MalformedValueError.as_column(
        f"{column} is not a valid {kind.value}: <%s>", column
    )
    return F.when(
        F.isnotnull(column),
        F.coalesce(parse_or_null(column, kind, formats), error_expr),
    )


def is_malformed(
    column: str, kind: ColumnKind, formats: Formats = STANDARD_FORMATS
) -> Column:
    """Return whether `parse` would fail. The result is never null."""
    return F.isnotnull(column) & F.isnull(parse_or_null(column, kind, formats))


def has_malformed_value(
    entity: Entity, columns: Collection[str] | None = None
) -> Column:
    """Return whether a raw row has a malformed date or number in `columns` (default: all columns)."""
    columns_to_check = [
        name for name in entity.typed_columns if columns is None or name in columns
    ]
    return reduce(
        operator.or_,
        (is_malformed(name, entity.kinds[name]) for name in columns_to_check),
        F.lit(False),
    )

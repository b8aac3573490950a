"""Shared record parser and serializer for the extracts' CSV dialect.

Records end in CRLF or LF. Inside double quotes, delimiters and line breaks are literal and a quote is
escaped by doubling it; quotes may open anywhere in a field. An unquoted empty field is null, and a quoted
one is the empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.entities import Entity
from tallyard.functions.columns import ColumnOrName

RECORD_TERMINATOR = "\r\n"


def extract_path(directory: str, entity: Entity) -> str:
    """Return the path of an entity's extract: a single file, or a directory of files that each have a header."""
    return f"{directory}/{entity.name}.csv"


def check_delimiter(delimiter: str) -> None:
    if (
        len(delimiter) != 1
        or not delimiter.isascii()
        or delimiter.isalnum()
        or delimiter in '"\\\r\n'
    ):
        raise ValueError(f"{delimiter!r} cannot separate CSV fields")


def split_record(record: Column, delimiter: Column) -> Column:
    """Parse a record with balanced quotes into an array of field values.

    `from_csv` is unsuitable: it requires a constant delimiter, ends a record at U+FFFF, and its
    field boundaries do not always match those found by counting quotes.
    """
    escaped_delimiter = F.concat(F.lit("\\"), delimiter)
    field_pattern = F.concat(
        F.lit('((?:[^"'),
        escaped_delimiter,
        F.lit(']++|"[^"]*+")*+)'),
        escaped_delimiter,
    )
    quote_aware_split = F.when(
        record.contains('"'),
        F.regexp_extract_all(F.concat(record, delimiter), field_pattern),
    )
    return F.transform(
        quote_aware_split.otherwise(F.split(record, escaped_delimiter)), _unquote_field
    )


def _unquote_field(field: Column) -> Column:
    # The doubled quote between two adjacent quoted segments is an escaped quote.
    unquoted = F.regexp_replace(field, '"([^"]*+)"(?=("?))', "$1$2")
    return F.when(field.contains('"'), unquoted).when(field != "", field)


def bind_by_position(array_col: str, entity: Entity) -> list[Column]:
    """Map the elements of `array_col` to the entity's raw columns by position."""
    return [
        F.get(array_col, position).alias(column)
        for position, column in enumerate(entity.columns)
    ]


def format_record(entity: Entity, delimiter: str, quote_empty: bool) -> Column:
    """Serialize a row as CSV, without a line terminator. Unless `quote_empty` is set, '' is written like null."""
    check_delimiter(delimiter)
    options = {
        "sep": delimiter,
        "escape": '"',
        "emptyValue": '""' if quote_empty else "",
    }
    whitespace_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return F.to_csv(F.struct(*entity.columns), options | whitespace_options)


def count_occurrences(text: ColumnOrName, character: str) -> Column:
    """Count the occurrences of an ASCII character in `text`."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def has_odd_quotes(text: ColumnOrName) -> Column:
    """Return whether `text` has an odd number of quotes, meaning it opens or closes a quoted field."""
    return count_occurrences(text, '"') % 2 == 1

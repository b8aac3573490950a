"""Strict decoding of binary columns using Python-supported encodings."""

from __future__ import annotations

import codecs

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class Encoding:
    """A character encoding used to decode binary columns to strings.

    Spark supports only a few charsets. UTF-8 just needs validation. Single-byte ASCII supersets, such as
    windows-1251, are decoded as Latin-1 and then translated. All other encodings fall back to a Python UDF.
    """

    def __init__(self, name: str):
        self.name = codecs.lookup(name).name.removesuffix("-sig")
        self.is_wide = self.name.startswith(("utf-16", "utf-32"))
        if not self.is_wide and self.line_end != "\n":
            raise ValueError(f"{name} does not end its lines as ASCII does")

    @property
    def line_end(self) -> str:
        """The encoded line feed, as a string with one character per byte."""
        return (
            "\n".encode(self.name).removeprefix("".encode(self.name)).decode("latin-1")
        )

    def in_byte_order_of(self, leading_bytes: bytes) -> Encoding:
        """Return this encoding in the byte order of a file's `leading_bytes`, since only the first line has a BOM."""
        if self.name not in ("utf-16", "utf-32"):
            return self
        is_big_endian = leading_bytes.startswith("\ufeff".encode(f"{self.name}-be"))
        return Encoding(f"{self.name}-{'be' if is_big_endian else 'le'}")

    def decode(self, content: Column) -> Column:
        """Decode `content` to a string, returning null if it contains invalid bytes."""
        if self.name == "utf-8":
            return F.try_validate_utf8(content.cast("string"))
        if not (code_page := _build_code_page(self.name)):
            return _decode_in_python(content, self.name)
        text = F.decode(content, "ISO-8859-1")
        non_ascii_map = {
            chr(byte): char for byte, char in code_page.items() if byte >= 128
        }
        undefined_bytes = "".join(
            rf"\x{byte:02x}" for byte in range(256) if byte not in code_page
        )
        is_valid = (
            ~text.rlike(f"[{undefined_bytes}]") if undefined_bytes else F.lit(True)
        )
        return F.when(
            is_valid,
            F.translate(text, "".join(non_ascii_map), "".join(non_ascii_map.values())),
        )


def _build_code_page(encoding: str) -> dict[int, str]:
    """Return the byte-to-character map of a single-byte ASCII superset, or an empty dict for other encodings."""
    code_page = {}
    for byte in range(256):
        try:
            code_page[byte] = codecs.getincrementaldecoder(encoding)().decode(
                bytes([byte])
            )
        except UnicodeError:
            continue
    extends_ascii = all(code_page.get(byte) == chr(byte) for byte in range(128))
    return code_page if extends_ascii and all(code_page.values()) else {}


def _decode_in_python(content: Column, encoding: str) -> Column:
    def decode(value: bytes) -> str | None:
        try:
            return value.decode(encoding)
        except UnicodeError:
            return None

    def decode_batch(values: pa.Array) -> pa.Array:
        return pa.array(map(decode, values.to_pylist()), pa.string())

    return F.arrow_udf(decode_batch, "string")(content)

"""Validate and parse landed CSV files, stored one per row with their content, entity, delimiter and encoding.

Each file is validated and parsed within its input partition, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.entities import ENTITIES, Entity
from tallyard.functions.columns import switch
from tallyard.sources.csv_format import bind_by_position, split_record
from tallyard.sources.encodings import Encoding

# Supported encodings for landed files. A file that declares any other is treated as undecodable.
ENCODINGS = ("utf-8", "windows-1251")

# The `verdict` values that allow a file to be loaded.
LOADABLE_VERDICTS = ("ok", "empty")

# Matches a record and its terminator. Possessive quantifiers keep the regex engine from recursing on long values.
_RECORD_PATTERN = r'(?!\z)((?:[^"\r\n]++|"[^"]*+"|\r(?!\n))*+)(?:\r?\n|\z)'


def is_loadable_file() -> Column:
    """Return a predicate that is true for inspected files that can be loaded."""
    return F.col("verdict").isin(*LOADABLE_VERDICTS)


def _decode_content() -> Column:
    return switch(
        "encoding",
        {name: Encoding(name).decode(F.col("content")) for name in ENCODINGS},
    )


def _extract_record_structure(text: Column) -> Column:
    """Return an array with one string per record, containing only its delimiters and any unclosed quote."""
    content_pattern = F.concat(
        F.lit(r'"[^"]*+"|[^"\n'), "delimiter", F.lit(r"]++|\n\z")
    )
    return F.split(F.regexp_replace(text, content_pattern, F.lit("")), "\n")


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Validate each file and add the results as columns.

    `verdict` is the first match among `bad_encoding`, `open_quote`, `ragged` (a data record has
    the wrong number of fields), `empty` and `ok`. `record_count`, `ragged_count` and `header_matches`
    are null for `bad_encoding` and `open_quote`.
    """
    text = F.col("text")
    delimiter = F.col("delimiter")
    column_names = switch(
        "entity", {entity.name: F.lit(" ".join(entity.columns)) for entity in ENTITIES}
    )
    expected_delimiters = F.repeat(delimiter, F.regexp_count(column_names, F.lit(" ")))
    header_pattern = F.replace(
        F.regexp_replace(column_names, r"\w+", '(?:$0|"$0")'), F.lit(" "), delimiter
    )
    header_matches = F.regexp_like(
        text, F.concat(F.lit("^"), header_pattern, F.lit(r"(?:\r?\n|\z)"))
    )
    has_balanced_quotes = ~F.array_join("outline", "").contains('"')
    verdict = (
        F.when(F.isnull(text), "bad_encoding")
        .when(F.isnull("records"), "open_quote")
        .when(F.col("ragged_count") > 0, "ragged")
        .when(F.col("record_count") == 0, "empty")
        .otherwise("ok")
    )
    return (
        files_df.withColumn("text", _decode_content())
        # The generator blocks predicate pushdown on `verdict`, so `outline` is computed only once per file.
        .withColumn("outline", F.explode(F.array(_extract_record_structure(text))))
        .withColumn(
            "records",
            F.when(has_balanced_quotes, F.slice("outline", 2, F.array_size("outline"))),
        )
        .withColumns(
            {
                "record_count": F.array_size("records").cast("bigint"),
                "ragged_count": F.array_size(
                    F.array_remove("records", expected_delimiters)
                ).cast("bigint"),
                "header_matches": F.when(F.isnotnull("records"), header_matches),
            }
        )
        .select(
            *files_df.columns,
            verdict.alias("verdict"),
            "record_count",
            "ragged_count",
            "header_matches",
        )
    )


def read_records(
    sound_files: DataFrame, entity: Entity, *file_columns: str
) -> DataFrame:
    """Parse the entity's validated files into one row per data record: `file_columns`, then the raw fields."""
    records = F.posexplode(
        F.regexp_extract_all(_decode_content(), F.lit(_RECORD_PATTERN))
    ).alias("record_no", "record")
    return (
        sound_files.filter(F.col("entity") == entity.name)
        .select(*file_columns, "delimiter", records)
        .filter("record_no > 0")
        .withColumn("fields", split_record(F.col("record"), F.col("delimiter")))
        .select(*file_columns, *bind_by_position("fields", entity))
    )

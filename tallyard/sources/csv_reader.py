"""Strict CSV reader that uses the same parser for all file sizes.

Files are read line by line, in input splits. Most lines are complete records and are parsed without
a shuffle. An initial scan defers the rest (`is_held`), such as headers and fragments of multiline
values; only those are materialized, shuffled and reassembled. Headers and fragments that look like
complete records are detected by their position relative to the deferred lines, and are deferred too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyard.entities import Entity
from tallyard.errors import BrokenFileError
from tallyard.functions.measures import coalesce_zero
from tallyard.operators.joins import lookup
from tallyard.operators.running import BLOCK_COLUMN, BlockedWindow
from tallyard.operators.sieve import BloomFilterTable
from tallyard.sources import csv_format
from tallyard.sources.encodings import Encoding
from tallyard.storage.files import FileSystem
from tallyard.storage.scratch import materialize, materialize_with_metrics

# Deferred lines up to this total size are reassembled in a single task to avoid shuffles.
ONE_TASK_BYTES = 8 << 20


def read_csv(
    spark: SparkSession,
    path: str,
    entity: Entity,
    delimiter: str = ",",
    encoding: str = "utf-8",
) -> DataFrame:
    """Read a CSV file or directory into the entity's string columns by position.

    Each file's first record is always skipped as the header, and values are left unchanged. A missing path
    raises `FileNotFoundError`. A malformed file either raises `BrokenFileError` immediately or fails
    the action that reads its columns.
    """
    csv_format.check_delimiter(delimiter)
    codec = Encoding(encoding)
    num_columns = len(entity.columns)
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(path)
    try:
        records = _assemble_data_records(
            _read_lines_by_split(spark, path, codec), delimiter, num_columns, encoding
        )
    except BrokenFileError:
        if not codec.is_wide:
            raise
        # Bytes from two adjacent wide characters can match the line terminator, and byte order can vary by file.
        records = _assemble_data_records(
            _read_whole_file_lines(spark, path, codec), delimiter, num_columns, encoding
        )

    width_error = BrokenFileError.as_column(
        "%s has a record of the wrong width: <%s>", "file", F.left("line", F.lit(80))
    )
    return (
        records.withColumn(
            "fields",
            csv_format.split_record(
                _strip_trailing_cr(F.col("line")), F.lit(delimiter)
            ),
        )
        .withColumn(
            "fields",
            F.when(F.size("fields") == num_columns, F.col("fields")).otherwise(
                width_error
            ),
        )
        .select(*csv_format.bind_by_position("fields", entity))
    )


def _strip_trailing_cr(text: Column) -> Column:
    without_last_byte = F.substring(
        text.cast("binary"), 1, F.octet_length(text) - 1
    ).cast("string")
    return F.when(text.endswith("\r"), without_last_byte).otherwise(text)


def _read_lines_by_split(
    spark: SparkSession, path: str, encoding: Encoding
) -> DataFrame:
    """Read each `line` with its `file`, split offset (`BLOCK_COLUMN`) and `line_no`.

    `line_no` increases within a split. Lines that cannot be decoded are null.
    """
    if encoding.is_wide and (
        first_row := spark.read.text(path).select(F.col("value").cast("binary")).first()
    ):
        encoding = encoding.in_byte_order_of(bytes(first_row[0]))
    return spark.read.text(path, lineSep=encoding.line_end).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias(BLOCK_COLUMN),
        F.monotonically_increasing_id().alias("line_no"),
        # The generator blocks predicate pushdown, which would decode each line once per filter.
        F.explode(F.array(encoding.decode(F.col("value").cast("binary")))).alias(
            "line"
        ),
    )


def _read_whole_file_lines(
    spark: SparkSession, path: str, encoding: Encoding
) -> DataFrame:
    """Read lines like `_read_lines_by_split`, but decode each whole file before splitting it."""
    text = encoding.decode(F.col("value").cast("binary")).alias("text")
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), text
    )
    lines = F.posexplode_outer(
        F.split(F.regexp_replace("text", r"\n\z", ""), "\n")
    ).alias("line_no", "line")
    return files.select("file", F.lit(0).alias(BLOCK_COLUMN), lines)


def _assemble_data_records(
    lines: DataFrame, delimiter: str, num_columns: int, encoding: str
) -> DataFrame:
    """Return each non-header record as one `line` with its `file`, preserving embedded line breaks."""
    line = F.col("line")
    sample_header = lines.select("line").first()
    looks_complete = ~csv_format.has_odd_quotes(line) & (
        csv_format.count_occurrences(line, delimiter) >= num_columns - 1
    )
    is_held = ~F.equal_null(
        looks_complete & (line != (sample_header and sample_header.line)), F.lit(True)
    )
    numbered_lines = _assign_record_numbers(lines, is_held)
    diagnostics = _diagnose_files(numbered_lines, encoding)
    # Validate up front, because an unclosed quote would turn the rest of the file into one record.
    error_message, any_misclassified = diagnostics.agg(
        F.min("fault"), F.bool_or("is_tangled")
    ).first()
    if error_message:
        raise BrokenFileError(error_message)
    if any_misclassified:
        lines = _build_false_record_filter(lines, numbered_lines).mark(
            lines, "is_lookalike"
        )
        is_held |= F.col("is_lookalike")
        numbered_lines = _assign_record_numbers(lines, is_held)
        diagnostics = _diagnose_files(numbered_lines, encoding)
        (any_misclassified,) = diagnostics.agg(F.bool_or("is_tangled")).first()
    if any_misclassified:
        lines = lookup(
            lines, materialize(diagnostics.filter("is_tangled").drop("fault")), "file"
        )
        is_held |= F.isnotnull("is_tangled")
        numbered_lines = _assign_record_numbers(lines, is_held)

    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", line)))["line"], "\n"
    )
    records = (
        numbered_lines.filter("is_held")
        .groupBy("file", "record")
        .agg(F.min("place").alias("place"), record_text.alias("line"))
    )
    return (
        lines.filter(~is_held)
        .select("file", line)
        .union(records.filter("place > 0").select("file", line))
    )


def _assign_record_numbers(lines: DataFrame, is_held: Column) -> DataFrame:
    """Assign each deferred line its position in the file (`place`) and a `record` number.

    The other lines in each split are counted in one summary row. Lines that toggle the quote state pair up
    as the first and last lines of a multiline record; any line outside such a pair is a single-line record.
    """
    deferred_line = F.when(is_held, F.struct("line_no", "line")).alias("own")
    line_counts = lines.groupBy("file", BLOCK_COLUMN, deferred_line).agg(
        F.min("line_no").alias("line_no"), F.count("*").alias("lines")
    )
    quote_toggles = F.when(csv_format.has_odd_quotes("own.line"), 1).otherwise(0)
    derived_cols = {
        "line": F.col("own.line"),
        "is_held": F.isnotnull("own"),
        "toggles": quote_toggles,
    }
    size_bytes = coalesce_zero(
        F.sum(F.octet_length("file") + coalesce_zero(F.octet_length("line")))
    )
    materialized, metrics = materialize_with_metrics(
        line_counts.withColumns(derived_cols).drop("own"), size=size_bytes
    )
    if metrics["size"] <= ONE_TASK_BYTES:
        materialized = materialized.coalesce(1)
    prefix_sums = BlockedWindow(by=["file"], order=["line_no"]).sum_before(
        materialized, earlier="lines", toggled="toggles"
    )
    split_window = Window.partitionBy(BLOCK_COLUMN, "file")
    with_positions = prefix_sums.withColumn(
        "place",
        F.min("earlier").over(split_window)
        + F.col("line_no")
        - F.min("line_no").over(split_window),
    )
    return with_positions.withColumn(
        "record",
        F.expr("IF(toggles = 0 AND toggled % 2 = 0, -1 - place, toggled DIV 2)"),
    )


def _build_false_record_filter(
    lines: DataFrame, numbered_lines: DataFrame
) -> BloomFilterTable:
    """Build a Bloom filter of the headers and multiline fragments that were misclassified as records.

    Lines are located by `line_no`, but the filter is keyed on their text, which unlike `line_no` is stable across
    scans. If a line is missed, e.g. in a value spanning a whole split, its file simply stays flagged `is_tangled`.
    """
    inner_count = F.max("place") - F.min("place") - 1
    start_from_first = F.min_by("line_no", "place") + 1
    start_from_last = F.max_by("line_no", "place") - inner_count
    records = numbered_lines.filter("is_held").groupBy("file", "record")
    spans = records.agg(
        inner_count.alias("span"),
        F.count("*").alias("held"),
        F.array(start_from_first, start_from_last).alias("starts"),
    )
    inner_ranges = spans.filter("span + 2 > held").select(
        "span", F.explode("starts").alias("start")
    )
    inner_lines = inner_ranges.select(
        F.explode(F.expr("sequence(start, start + span - 1)")).alias("line_no")
    )
    headers = numbered_lines.filter("NOT is_held AND place = 0").select("line_no")
    candidates, _ = BloomFilterTable(inner_lines.union(headers), "line_no").split(
        lines.withColumn("line_no", F.expr("bigint(line_no)"))
    )
    return BloomFilterTable(candidates, "line")


def _diagnose_files(numbered_lines: DataFrame, encoding: str) -> DataFrame:
    """Return each file's error message (`fault`), if any, and its `is_tangled` flag.

    The flag is set when a header or multiline fragment was misclassified as a record.
    """
    record_stats = numbered_lines.groupBy("file", "record", "is_held").agg(
        F.min("place").alias("first"),
        (F.max("place") - F.min("place") >= F.count("*")).alias("has_gap"),
        F.bool_or(F.isnull("line")).alias("has_null"),
        F.sum("toggles").alias("toggles"),
    )
    has_decode_error = F.expr("bool_or(is_held AND has_null)")
    has_unclosed_quote = F.sum("toggles") % 2 == 1
    error_suffix = F.when(has_decode_error, f" is not valid {encoding}").when(
        has_unclosed_quote, " ends inside quotes"
    )
    return record_stats.groupBy("file").agg(
        F.concat("file", error_suffix).alias("fault"),
        F.expr("bool_or(IF(is_held, has_gap, first = 0))").alias("is_tangled"),
    )

"""Write tables as CSV extracts in the format expected by the loader."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyard.entities import Entity
from tallyard.operators.expansion import on_all_cores
from tallyard.sources.csv_format import RECORD_TERMINATOR, extract_path, format_record
from tallyard.storage.concurrency import run_concurrently
from tallyard.storage.files import FileSystem
from tallyard.storage.scratch import create_local_df

# About 300 MB per file for order lines, the widest entity.
RECORDS_PER_FILE = 1_000_000

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_PARTITION_ID = 1 << 33

# Spark charset name and byte-order mark (BOM) for each supported output encoding.
_CHARSETS = {"utf-8": ("UTF-8", ""), "utf-16": ("UTF-16LE", "\ufeff")}

# A gzip level that favours speed over compression ratio.
_GZIP_LEVEL = "FOUR"

# Part file names from this process's latest export, keyed by output directory.
_exported_parts: dict[str, set[str]] = {}


def _get_replaceable_parts(spark: SparkSession, path: str) -> set[str]:
    """Return the data files at `path`. Raises `FileExistsError` unless this process exported all of them."""
    fs = FileSystem(spark, path)
    existing_files = fs.data_files(path)
    if not existing_files <= _exported_parts.get(fs.absolute(path), set()):
        raise FileExistsError(
            f"{path} holds files that this run did not export, and is left as it is"
        )
    return existing_files


def write_csv(
    rows: DataFrame,
    path: str,
    entity: Entity,
    delimiter: str = ",",
    quote_empty: bool = False,
    records_per_file: int = RECORDS_PER_FILE,
    encoding: str = "utf-8",
    compression: str = "none",
) -> None:
    """Write a directory of `utf-8` or `utf-16` CSV files, each with a header and CRLF record terminators.

    A previous export by this process at `path` is replaced once the new one is complete. Any other data
    there raises `FileExistsError`. Empty strings are read back as null unless `quote_empty` is set.
    Uses the text sink because the CSV sink would also convert line feeds inside values to CRLF.
    If `compression` is `gzip`, each file is compressed separately, and the loader decompresses it.
    """
    fs = FileSystem(rows.sparkSession, path)
    stale_parts = _get_replaceable_parts(rows.sparkSession, path)
    record = format_record(entity, delimiter, quote_empty)
    charset, bom = _CHARSETS[encoding]
    header = bom + delimiter.join(entity.columns) + RECORD_TERMINATOR
    is_first_in_file = (
        F.monotonically_increasing_id() % _ROWS_PER_PARTITION_ID % records_per_file == 0
    )
    line = F.concat(F.when(is_first_in_file, header).otherwise(""), record)
    observation = Observation()
    (
        # Calling `observe` first also prevents a local relation's row IDs from being assigned before partitioning.
        rows.observe(observation, F.count("*").alias("records"))
        .select(line if encoding == "utf-8" else F.encode(line, charset).cast("string"))
        .write.mode("append")
        .option("maxRecordsPerFile", records_per_file)
        .option("zlib.compress.level", _GZIP_LEVEL)
        .text(path, compression, lineSep=RECORD_TERMINATOR.encode(charset).decode())
    )
    if not observation.get["records"]:
        # Replace the empty part file left by the text sink with a header-only file.
        stale_parts = {name for name in fs.data_files(path) if name.startswith("part-")}
        empty_df = create_local_df(rows.sparkSession, [], entity.raw_schema)
        empty_df.write.csv(
            path,
            "append",
            sep=delimiter,
            header=True,
            lineSep=RECORD_TERMINATOR,
            encoding=encoding,
        )
    for name in stale_parts:
        fs.remove_file(f"{path}/{name}")
    _exported_parts[fs.absolute(path)] = {
        name for name in fs.data_files(path) if name.startswith("part-")
    }


def write_extracts(
    spark: SparkSession,
    tables: Mapping[Entity, DataFrame],
    out_dir: str,
    quote_empty: bool = False,
    compression: str = "none",
) -> None:
    """Write one extract per entity to `out_dir`. Nothing is written if any target path is unsafe to overwrite."""
    for entity in tables:
        _get_replaceable_parts(spark, extract_path(out_dir, entity))
    write = partial(write_csv, quote_empty=quote_empty, compression=compression)
    actions = {
        entity: partial(write, df, extract_path(out_dir, entity), entity)
        for entity, df in tables.items()
    }
    run_concurrently(spark, actions)


def export_tables(
    spark: SparkSession,
    tables: Mapping[Entity, DataFrame],
    out_dir: str,
    quote_empty: bool = False,
    compression: str = "none",
) -> None:
    """Export tables read directly from Parquet using all cores, since even small inputs can be slow to format."""
    repartition_actions = {
        entity: partial(on_all_cores, df, entity.key) for entity, df in tables.items()
    }
    write_extracts(
        spark,
        run_concurrently(spark, repartition_actions),
        out_dir,
        quote_empty,
        compression,
    )

"""Readers for raw Parquet extracts, stored as one `<name>.parquet` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyard.entities import ENTITIES, LINES, Entity

LANDED_FILES = "csv_files"
LANDED_FILES_SCHEMA = "file_id bigint, drop_date date, entity string, delimiter string, encoding string, content binary"
LINE_UPDATES = "po_line_updates"
LINE_UPDATES_SCHEMA = f"{LINES.raw_schema}, extract_date date"
APPROVAL_LIMITS = "approval_limits"
APPROVAL_LIMITS_SCHEMA = (
    "limit_id bigint, dept_id string, valid_from date, limit_amount bigint"
)

# Micro-batch size limit per core when a stream processes a backlog.
STREAM_BYTES_PER_CORE = 128 << 20

# By default, the file source ignores files more than a week older than the latest file.
_MAX_FILE_AGE = "36500d"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def _stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    # The file source rejects a plain path to a single file, but a glob works for both files and directories.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read an entity's raw rows as strings, including duplicates and invalid values."""
    return _read_table(spark, data_dir, entity.name, entity.raw_schema)


def read_all_raw(spark: SparkSession, data_dir: str) -> dict[Entity, DataFrame]:
    """Read the raw tables of all five entities."""
    return {entity: read_raw(spark, data_dir, entity) for entity in ENTITIES}


def read_line_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw order lines from subsequent daily extracts, each with its `extract_date`."""
    return _read_table(spark, data_dir, LINE_UPDATES, LINE_UPDATES_SCHEMA)


def read_approval_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read department order value thresholds for higher approval, effective from `valid_from` until superseded."""
    return _read_table(spark, data_dir, APPROVAL_LIMITS, APPROVAL_LIMITS_SCHEMA)


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed CSV files as one row per file, with its binary content and parsing options."""
    return _read_table(spark, data_dir, LANDED_FILES, LANDED_FILES_SCHEMA)


def stream_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Stream the same rows as `read_raw`, picking up Parquet files as they are added to the table."""
    return _stream_table(spark, data_dir, entity.name, entity.raw_schema)


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the same rows as `read_landed_files`, picking up Parquet files as they are added to the table."""
    return _stream_table(spark, data_dir, LANDED_FILES, LANDED_FILES_SCHEMA)

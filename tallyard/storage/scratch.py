"""Materialize and cache intermediate results so that they are recoverable after executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.errors import data_errors
from tallyard.storage.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# This process's scratch directories, keyed by shared parent directory.
_scratch_folders: dict[str, str] = {}

# The directory backing each DataFrame returned by `materialize`.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Data written there is deleted when the application exits."""
    parent = get_shared_folder(spark)
    if parent not in _scratch_folders:
        _scratch_folders[parent] = FileSystem(spark, parent).create_temporary_folder(
            parent, "tallyard"
        )
    return f"{_scratch_folders[parent]}/{prefix}-{uuid4().hex}"


def write_with_metrics(
    rows: DataFrame, path: str, options: Mapping | None = None, /, **metrics: Column
) -> dict[str, Any]:
    """Write `rows` as Parquet with the given writer `options`, and return the `metrics` observed in the same pass."""
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    with data_errors():
        rows.write.save(path, "parquet", **(options or {}))
    return observation.get if metrics else {}


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result along with the values of the aggregate `metrics`."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    metric_values = write_with_metrics(rows, path, **metrics)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df, metric_values


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage.

    Writes Parquet instead of using `checkpoint` so that readers can prune columns and
    the planner can choose join strategies based on the actual data size.
    """
    return materialize_with_metrics(rows)[0]


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            FileSystem(df.sparkSession, path).remove_folder(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` within a `with` block, preserving lineage and providing accurate size statistics."""
    rows.persist()
    try:
        with data_errors():
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, such as a run's status, without using a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

"""Layers of Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory deletes the old rows before the new ones are known to be valid. Instead,
every write goes to a new directory, and a small JSON manifest then lists the directories that make up
the layer. Until the manifest is committed, readers see the previous version. The manifest also stores
metadata (`notes`), such as the last micro-batch applied, so progress is committed atomically with the data.

Replaced directories are kept until `Layer.free_replaced` is called, which deletes only those written by this
process; `Layer.unused_folders` lists the rest for a retention job. A layer supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.storage.concurrency import run_concurrently
from tallyard.storage.files import FileSystem
from tallyard.storage.scratch import (
    create_local_df,
    new_scratch_path,
    write_with_metrics,
)

log = logging.getLogger(__name__)

# Key of the `notes` entry that maps table names to the reason they are deliberately left stale.
HELD_BACK = "held_back"

# Compaction threshold: when appends leave a table with more directories, the smaller half are merged into one.
MAX_FOLDERS = 64

# Sorted tables use small pages so that Parquet can skip more data using page-level min/max statistics.
SORTED_PAGE_ROWS = 2000

_LOG_FOLDER = "_published"
_DATABASES_FOLDER = "_databases"
_PART = "part"
_PARQUET_OPTIONS = {"compression": "zstd"}

# Table directories created by this process.
_created_paths: set[str] = set()


@dataclass(frozen=True)
class Table:
    """Table metadata: the schema and the row count of each directory, keyed by path relative to the layer.

    If `sorted_by` is set, every file is sorted by that column, so filters on it can skip most of a file.
    """

    schema: str
    folders: dict[str, int] = field(default_factory=dict)
    sorted_by: str | None = None

    def parts(self, partition_ids: Iterable[int]) -> Table:
        """Select the given partitions of a table written by `Layer.write_parts`."""
        suffixes = tuple(f"/{_PART}={partition_id}" for partition_id in partition_ids)
        return Table(
            self.schema,
            {
                folder: count
                for folder, count in self.folders.items()
                if folder.endswith(suffixes)
            },
        )


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{column} {spark_type}" for column, spark_type in rows.dtypes)


class Layer:
    """A snapshot of the tables published under `path`, as of when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark, self.path)
        latest_file = self._files.last_name(f"{self.path}/{_LOG_FOLDER}/*.json")
        manifest = (
            json.loads(
                self._files.read_text(f"{self.path}/{_LOG_FOLDER}/{latest_file}")
            )
            if latest_file
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.tables = {
            name: Table(**table) for name, table in manifest.get("tables", {}).items()
        }
        self.notes: dict = manifest.get("notes", {})

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, name: str) -> Layer:
        """Open the layer `name` under `root`, or in scratch space if no root is given."""
        return cls(spark, f"{root}/{name}" if root else new_scratch_path(spark, name))

    def read(self, name: str) -> DataFrame:
        """Read a published table, logging a warning if it is `HELD_BACK`. Raises `LookupError` if it is missing."""
        if name not in self.tables:
            raise LookupError(f"no table {name} is published in {self.path}")
        if reason := self.notes.get(HELD_BACK, {}).get(name):
            log.warning(
                "%s in %s shows its last good state: %s", name, self.path, reason
            )
        return self.scan(self.tables[name])

    def row_count(self, name: str) -> int:
        """Return a published table's row count as recorded at write time, or 0 if the table does not exist."""
        return sum(self.tables[name].folders.values()) if name in self.tables else 0

    def scan(self, table: Table) -> DataFrame:
        """Read the data of `table`, whether or not it has been committed."""
        if not table.folders:
            return create_local_df(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *(f"{self.path}/{folder}" for folder in table.folders)
        )

    def write(self, name: str, rows: DataFrame, sorted_by: str | None = None) -> Table:
        """Write `rows` to a new directory, which is not visible to readers until committed."""
        folder = f"{name}/{uuid4().hex}"
        options = dict(_PARQUET_OPTIONS)
        if sorted_by:
            rows, options["parquet.page.row.count.limit"] = (
                rows.sortWithinPartitions(sorted_by),
                SORTED_PAGE_ROWS,
            )
        count = write_with_metrics(
            rows, f"{self.path}/{folder}", options, rows=F.count("*")
        )["rows"]
        _created_paths.add(f"{self.path}/{folder}")
        return Table(_schema_ddl(rows), {folder: count} if count else {}, sorted_by)

    def write_parts(
        self, name: str, rows: DataFrame, part: str, partition_ids: Iterable[int]
    ) -> Table:
        """Write uncommitted `rows` in one pass, partitioned by the `part` column.

        The returned table omits that column and has one directory per non-empty partition in `partition_ids`.
        """
        parent = f"{name}/{uuid4().hex}"
        rows = rows.withColumnRenamed(part, _PART)
        metrics = {
            f"{parent}/{_PART}={value}": F.count_if(F.col(_PART) == value)
            for value in partition_ids
        }
        counts = write_with_metrics(
            rows,
            f"{self.path}/{parent}",
            {**_PARQUET_OPTIONS, "partitionBy": _PART},
            **metrics,
        )
        _created_paths.update(f"{self.path}/{folder}" for folder in (parent, *counts))
        return Table(
            _schema_ddl(rows.drop(_PART)),
            {folder: count for folder, count in counts.items() if count},
        )

    def commit(self, tables: Mapping[str, Table], notes: Mapping | None = None) -> None:
        """Atomically publish the given `tables` and `notes`, leaving all others unchanged.

        Raises `FileExistsError` if another writer has committed since the layer was opened.
        """
        changed_tables = list(tables)
        version, tables, notes = (
            self.version + 1,
            {**self.tables, **tables},
            {**self.notes, **(notes or {})},
        )
        manifest = {
            "version": version,
            "tables": {name: asdict(table) for name, table in tables.items()},
            "notes": notes,
        }
        self._files.create_text(
            f"{self.path}/{_LOG_FOLDER}/{version:012d}.json",
            json.dumps(manifest, indent=1),
        )
        self.version, self.tables, self.notes = version, tables, notes
        for database in filter(
            self._is_shown_by, self._files.names(f"{self.path}/{_DATABASES_FOLDER}/*")
        ):
            self._renew_views(database, changed_tables)

    @contextmanager
    def draft(self, notes: Mapping | None = None) -> Iterator[Transaction]:
        """Open a transaction and commit its changes if the `with` block exits without an error."""
        txn = Transaction(self, notes=dict(notes or {}))
        yield txn
        if txn.tables or txn.notes:
            self.commit(txn.tables, txn.notes)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a single table, commit it and return the stored rows."""
        with self.draft() as txn:
            return txn.replace(name, rows)

    def create_missing(self, schemas: Mapping[str, str]) -> None:
        """Publish an empty table for each name in `schemas` that does not exist yet."""
        if missing := {
            name: Table(schema)
            for name, schema in schemas.items()
            if name not in self.tables
        }:
            self.commit(missing)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories: replaced tables and partitions, and failed or in-progress writes."""
        referenced = {
            folder
            for table in Layer(self.spark, self.path).tables.values()
            for folder in table.folders
        }

        def find_unused(parent: str) -> Iterator[str]:
            for folder in (
                f"{parent}/{name}"
                for name in self._files.names(f"{self.path}/{parent}/[^_]*")
            ):
                if any(
                    referenced_folder.startswith(f"{folder}/")
                    for referenced_folder in referenced
                ):
                    yield from find_unused(folder)
                elif folder not in referenced:
                    yield f"{self.path}/{folder}"

        return [
            folder
            for table in self._files.names(f"{self.path}/[^_]*")
            for folder in find_unused(table)
        ]

    def free_replaced(self) -> list[str]:
        """Delete the `unused_folders` written by this process and return their paths.

        Call this between writes, once the replaced data is no longer being read. Directories that contain
        externally added files are skipped.
        """
        unused = set(self.unused_folders())
        to_delete = sorted(
            folder
            for folder in _created_paths
            if folder in unused and self._is_as_written(folder)
        )
        for folder in to_delete:
            self._files.remove_folder(folder)
        _created_paths.difference_update(to_delete)
        return to_delete

    def register(self, database: str, *, follow: bool = True) -> None:
        """Register each table as the view `<database>.<table>` in the session's catalog.

        With `follow`, the database name is recorded in the layer, and every later commit by a session with the
        same catalog refreshes the views. A database points to the layer most recently registered under its name.
        """
        sql_args = {"path": self._files.absolute(self.path)}
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :path", sql_args
        )
        self.spark.sql(f"COMMENT ON DATABASE {database} IS :path", sql_args)
        if follow and not self._files.exists(
            marker_path := f"{self.path}/{_DATABASES_FOLDER}/{database}"
        ):
            self._files.create_text(marker_path, "")
        self._renew_views(database, self.tables)

    def _is_as_written(self, folder: str) -> bool:
        count = self._files.count
        return all(
            count(f"{path}/[^_.]*") == count(f"{path}/part[-=]*")
            for path in (folder, f"{folder}/{_PART}=*")
        )

    def _is_shown_by(self, database: str) -> bool:
        catalog = self.spark.catalog
        path = self._files.absolute(self.path)
        return (
            catalog.databaseExists(database)
            and catalog.getDatabase(database).description == path
        )

    def _renew_views(self, database: str, table_names: Iterable[str]) -> None:
        path = self._files.absolute(self.path)
        for name in table_names:
            table = self.tables[name]
            query = " UNION ALL ".join(
                f"SELECT * FROM parquet.`{path}/{folder}`" for folder in table.folders
            )
            empty_query = (
                f"SELECT inline(CAST(array() AS array<struct<{table.schema}>>))"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{name} AS {query or empty_query}"
            )


@dataclass
class Transaction:
    """Changes that are written but not yet committed. `layer` exposes the previous version until the commit."""

    layer: Layer
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def table(self, name: str) -> Table:
        """Return a table's metadata, including this transaction's uncommitted changes."""
        return self.tables.get(name) or self.layer.tables[name]

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted changes."""
        return self.layer.scan(self.table(name))

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with `rows` and return the written rows."""
        self.tables[name] = self.layer.write(name, rows)
        return self.layer.scan(self.tables[name])

    def append(
        self, name: str, rows: DataFrame, sorted_by: str | None = None
    ) -> DataFrame:
        """Append `rows` to a table, creating it if needed, and return the newly written rows."""
        added = self.layer.write(name, rows, sorted_by)
        current = (
            self.tables.get(name) or self.layer.tables.get(name) or Table(added.schema)
        )
        if current.schema != added.schema:
            raise ValueError(
                f"cannot append ({added.schema}) to {name} ({current.schema})"
            )
        self.tables[name] = self._in_few_folders(
            name, Table(added.schema, current.folders | added.folders, sorted_by)
        )
        return self.layer.scan(added)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        return run_concurrently(
            self.layer.spark,
            {name: partial(self.replace, name, tables[name]) for name in tables},
        )

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append to several tables concurrently."""
        return run_concurrently(
            self.layer.spark,
            {name: partial(self.append, name, tables[name]) for name in tables},
        )

    def _in_few_folders(self, name: str, table: Table) -> Table:
        if len(table.folders) <= MAX_FOLDERS:
            return table
        folders_by_size = sorted(
            table.folders.items(), key=lambda item: item[1], reverse=True
        )
        large = dict(folders_by_size[: MAX_FOLDERS // 2])
        small = dict(folders_by_size[MAX_FOLDERS // 2 :])
        df = self.layer.scan(Table(table.schema, small))
        sort_key = table.sorted_by
        compacted = self.layer.write(
            name,
            df.repartitionByRange(sort_key) if sort_key else df.hint("rebalance"),
            sort_key,
        )
        return Table(table.schema, large | compacted.folders, sort_key)


class Warehouse:
    """Three layers under one root directory: `stg` (raw text), `dds` (cleaned detail) and `dm` (marts).

    If no `root` is given, the warehouse is created in scratch space.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "warehouse"))
        self.layers = {
            name: Layer.at(spark, self.root, name) for name in ("stg", "dds", "dm")
        }
        self.stg, self.dds, self.dm = self.layers.values()

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether staging tables have ever been published under `root`."""
        log_dir = f"{root}/stg/{_LOG_FOLDER}"
        return FileSystem(spark, log_dir).exists(log_dir)

    def register(self, prefix: str = "", *, follow: bool = True) -> None:
        """Register every table as a catalog view, for queries such as `SELECT * FROM dm.dm_q1_supplier_delay`.

        With `follow`, the views are refreshed on each commit. `prefix` is prepended to the three database
        names to avoid collisions between warehouses.
        """
        for name, layer in self.layers.items():
            layer.register(prefix + name, follow=follow)

    def free_replaced(self) -> list[str]:
        """Delete replaced table directories written by this process in all layers, and return their paths."""
        return [
            folder for layer in self.layers.values() for folder in layer.free_replaced()
        ]

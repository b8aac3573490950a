"""Load CSV extracts into the five staging tables, with all columns as strings.

Entities are processed in order. A valid extract overwrites its table (`loaded`). A missing extract
leaves it unchanged (`skipped`). A malformed extract truncates its table (`failed`) and aborts the
load, leaving the remaining tables unchanged (`not_run`). Extracts are written concurrently; the
order applies only to publishing them.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.entities import ENTITIES, Entity
from tallyard.errors import BrokenFileError
from tallyard.sources.csv_format import extract_path
from tallyard.sources.csv_reader import read_csv
from tallyard.sources.landed_files import inspect_files, is_loadable_file, read_records
from tallyard.sources.tables import LANDED_FILES_SCHEMA
from tallyard.storage.concurrency import run_concurrently
from tallyard.storage.scratch import create_local_df, materialize, release
from tallyard.storage.warehouse import Layer, Table

log = logging.getLogger(__name__)

LOADED = "loaded"
SKIPPED = "skipped"
FAILED = "failed"
NOT_RUN = "not_run"

# Staging tables with file lineage: a log of all landed files, plus the records from the valid ones.
FILE_LOG = "file_log"
LINEAGE_SCHEMAS = {
    FILE_LOG: f"{LANDED_FILES_SCHEMA}, verdict string",
    **{
        entity.name: f"file_id bigint, drop_date date, {entity.raw_schema}"
        for entity in ENTITIES
    },
}


def create_staging_tables(staging: Layer) -> None:
    """Create any missing staging tables as empty tables."""
    staging.create_missing({entity.name: entity.raw_schema for entity in ENTITIES})


def _get_load_outcomes(is_loadable: Mapping[str, bool]) -> dict[Entity, str]:
    """Return each entity's load outcome, given whether each available extract is loadable."""
    outcomes = {}
    for entity in ENTITIES:
        if FAILED in outcomes.values():
            outcomes[entity] = NOT_RUN
        elif entity.name not in is_loadable:
            outcomes[entity] = SKIPPED
        else:
            outcomes[entity] = LOADED if is_loadable[entity.name] else FAILED
    return outcomes


def _commit_load(
    staging: Layer,
    outcomes: Mapping[Entity, str],
    written_tables: Mapping[Entity, Table],
    notes: Mapping | None = None,
) -> None:
    """Commit one load. `notes` mark the step as complete, so they are stored only if no extract failed."""
    tables = {}
    for entity, outcome in outcomes.items():
        if outcome == LOADED:
            tables[entity.name] = written_tables[entity]
        elif outcome == SKIPPED:
            log.warning("There is no extract of %s; its staged rows stay", entity.name)
        elif outcome == FAILED:
            log.error(
                "The extract of %s is broken; its table is emptied and the load stops",
                entity.name,
            )
            tables[entity.name], notes = Table(entity.raw_schema), None
    staging.commit(tables, notes)


def load_folder(
    staging: Layer,
    folder: str,
    delimiter: str = ",",
    encoding: str = "utf-8",
    notes: Mapping | None = None,
) -> dict[Entity, str]:
    """Load the extracts in `folder` and return each entity's outcome, or raise `BrokenFileError`."""

    def write_extract(entity: Entity) -> Table | BrokenFileError | None:
        try:
            df = read_csv(
                staging.spark, extract_path(folder, entity), entity, delimiter, encoding
            )
            return staging.write(entity.name, df)
        except FileNotFoundError:
            return None
        except BrokenFileError as error:
            return error

    create_staging_tables(staging)
    results = run_concurrently(
        staging.spark, {entity: partial(write_extract, entity) for entity in ENTITIES}
    )
    written_tables = {
        entity: result
        for entity, result in results.items()
        if isinstance(result, Table)
    }
    outcomes = _get_load_outcomes(
        {
            entity.name: entity in written_tables
            for entity in ENTITIES
            if results[entity] is not None
        }
    )
    _commit_load(staging, outcomes, written_tables, notes)
    for entity, outcome in outcomes.items():
        if outcome == FAILED:
            raise BrokenFileError(
                f"cannot load {extract_path(folder, entity)}: {results[entity]}"
            ) from results[entity]
    return outcomes


def load_drops(staging: Layer, files: DataFrame) -> DataFrame:
    """Load landed files in one batch per `drop_date`, oldest first, and return the outcomes.

    An entity's files in a batch form its extract. A malformed file aborts only its own batch. Regardless
    of the number of batches, files are scanned once for validation and once per entity for parsing.
    """

    def write_extracts(entity: Entity, days: list[date]) -> dict[date, Table]:
        records = read_records(
            files.filter(F.col("drop_date").isin(days)), entity, "drop_date"
        )
        partition_ids = {day: partition_id for partition_id, day in enumerate(days, 1)}
        indexed_records = records.withColumn(
            "drop_date", F.array_position(F.lit(days), F.col("drop_date"))
        )
        table = staging.write_parts(
            entity.name, indexed_records, "drop_date", partition_ids.values()
        )
        return {
            day: table.parts([partition_id])
            for day, partition_id in partition_ids.items()
        }

    validity_by_day = defaultdict(dict)
    for day, name, is_valid in (
        inspect_files(files)
        .groupBy("drop_date", "entity")
        .agg(F.every(is_loadable_file()))
        .collect()
    ):
        validity_by_day[day][name] = is_valid
    outcomes_by_day = {
        day: _get_load_outcomes(validity_by_day[day]) for day in sorted(validity_by_day)
    }
    loadable_days = {
        entity: [
            day for day in outcomes_by_day if outcomes_by_day[day][entity] == LOADED
        ]
        for entity in ENTITIES
    }

    create_staging_tables(staging)
    written_tables = run_concurrently(
        staging.spark,
        {
            e: partial(write_extracts, e, days)
            for e, days in loadable_days.items()
            if days
        },
    )
    report_rows = []
    for day, outcomes in outcomes_by_day.items():
        _commit_load(
            staging,
            outcomes,
            {
                entity: tables[day]
                for entity, tables in written_tables.items()
                if day in tables
            },
        )
        report_rows += [
            (day, entity.name, outcomes[entity], staging.row_count(entity.name))
            for entity in ENTITIES
        ]
    return create_local_df(
        staging.spark,
        report_rows,
        "drop_date date, entity string, outcome string, rows_after bigint",
    )


@contextmanager
def traced_tables(
    files: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> Iterator[dict[str, DataFrame]]:
    """Yield DataFrames for the `LINEAGE_SCHEMAS` tables, accepting or rejecting each file independently.

    A malformed file produces no records. Its raw bytes are quarantined in the file log for repair.
    Files are validated once, and the results stay materialized for the duration of the `with` block.
    """
    inspected_files = materialize(
        inspect_files(files).select(*files.columns, "verdict")
    )
    valid_files = inspected_files.filter(is_loadable_file())
    quarantined_content = F.when(~is_loadable_file(), F.col("content"))
    yield {
        FILE_LOG: inspected_files.withColumn("content", quarantined_content),
        **{
            entity.name: read_records(valid_files, entity, "file_id", "drop_date")
            for entity in entities
        },
    }
    release(inspected_files)


def log_rejected_files(file_log: DataFrame) -> None:
    """Log one warning per rejection reason in the given file log rows."""
    rejections = (
        file_log.filter(~is_loadable_file())
        .groupBy("verdict")
        .agg(F.count("*"), F.min("file_id"))
    )
    for verdict, count, first_file_id in rejections.collect():
        log.warning(
            "Refused %d file(s) as %s, starting with file %d",
            count,
            verdict,
            first_file_id,
        )

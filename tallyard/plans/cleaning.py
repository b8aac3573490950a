"""Build the cleaned layer from staging: one typed record per business key, with derived flags.

Records are deduplicated on their raw strings before parsing, so a malformed value in a discarded
duplicate does not fail the job.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.entities import (
    CONTRACT_ACTIVE,
    CONTRACTS,
    ENTITIES,
    LINES,
    RECEIPTS,
    Entity,
)
from tallyard.errors import MalformedValueError
from tallyard.functions.measures import coalesce_zero
from tallyard.functions.parsing import (
    STANDARD_FORMATS,
    Formats,
    clean_text,
    parse,
    parse_or_null,
)
from tallyard.operators.dedup import deduplicate_stored
from tallyard.operators.expansion import repeat_rows
from tallyard.operators.joins import lookup
from tallyard.operators.sieve import BloomFilterTable, is_large
from tallyard.session import parts_unsorted
from tallyard.storage.concurrency import run_concurrently
from tallyard.storage.scratch import create_local_df
from tallyard.storage.warehouse import Layer, Table, Warehouse

log = logging.getLogger(__name__)

# The values of an order line's `contract_flag`.
IN_CONTRACT = "in_contract"
EXPIRED = "expired"
NO_CONTRACT = "no_contract"

# Cleaned-layer metadata key recording whether order lines can be duplicated. If so, each line's first copy is
# stored in one partition and the remaining copies in another, so readers do not need to deduplicate again.
LINES_MULTIPLIED_KEY = "lines_in_parts"
FIRST_COPIES, FURTHER_COPIES = 1, 2

# Returns an entity's raw staged rows.
StagedTableReader = Callable[[Entity], DataFrame]


@dataclass(frozen=True)
class CleaningRules:
    """Options for building the cleaned layer, including the `formats` of the source extracts.

    With `multiply_lines`, an order line fans out to one row per staged row of its contract, so a
    contract that is listed twice doubles its spend. With `fill_defaults`, a null lead time defaults
    to 0 and a receipt with a null rejected quantity is treated as not rejected.
    """

    multiply_lines: bool = True
    fill_defaults: bool = False
    formats: Formats = STANDARD_FORMATS

    @classmethod
    def from_dict(cls, fields: Mapping) -> CleaningRules:
        """Deserialize rules from the output of `dataclasses.asdict`."""
        return cls(**{**fields, "formats": Formats(**fields.get("formats", {}))})


STANDARD_RULES = CleaningRules()
RULES_WITH_DEFAULTS = CleaningRules(multiply_lines=False, fill_defaults=True)


def parse_columns(
    raw_df: DataFrame,
    entity: Entity,
    formats: Formats = STANDARD_FORMATS,
    *,
    strict: bool = True,
) -> DataFrame:
    """Parse the entity's columns to their declared types, leaving other columns unchanged.

    A malformed value fails the job, or becomes null if `strict` is False.
    """
    parser = parse if strict else parse_or_null
    column_types = entity.kinds
    return raw_df.withColumns(
        {
            name: parser(name, column_types[name], formats)
            for name in raw_df.columns
            if name in column_types
        }
    )


def cleaned(raw_df: DataFrame, entity: Entity, through: str | None = None) -> DataFrame:
    """Deduplicate and parse raw rows, returning one typed record per business key.

    Set `through` to the last required column to prune later columns from the scan and the shuffle.
    """
    return parse_columns(
        deduplicate_stored(raw_df.select(*entity.columns_through(through)), entity),
        entity,
    )


def _is_contract_active() -> Column:
    """Check whether a raw contract's status is exactly `CONTRACT_ACTIVE`. Whitespace is not trimmed."""
    return F.equal_null("status", F.lit(CONTRACT_ACTIVE))


def _contract_flag() -> Column:
    return (
        F.when(F.isnull("contract_id"), NO_CONTRACT)
        .when(F.col("is_in_force"), IN_CONTRACT)
        .otherwise(EXPIRED)
    )


def contracts_in_force(raw_contracts: DataFrame) -> DataFrame:
    """Return each distinct `contract_id` that has at least one active staged row."""
    return raw_contracts.filter(_is_contract_active()).select("contract_id").distinct()


def flag_lines(lines: DataFrame, raw_contracts: DataFrame) -> DataFrame:
    """Add `contract_flag`, keeping one row per line.

    The flag is `no_contract` if the contract ID is null, `in_contract` if any staged row of the contract is
    active, and otherwise `expired`, including for unknown contracts. Contract dates and owner are ignored.
    """
    active_contracts = contracts_in_force(raw_contracts).withColumn(
        "is_in_force", F.lit(True)
    )
    return (
        lookup(lines, active_contracts, "contract_id")
        .withColumn("contract_flag", _contract_flag())
        .drop("is_in_force")
    )


def flag_line_copies(lines: DataFrame, raw_contracts: DataFrame) -> DataFrame:
    """Flag lines against all staged contract rows, returning one row per line and flag with a count in `copies`."""
    status_counts = raw_contracts.groupBy(
        "contract_id", _is_contract_active().alias("is_in_force")
    ).count()
    return (
        lookup(lines, status_counts, "contract_id")
        .withColumns(
            {"contract_flag": _contract_flag(), "copies": F.coalesce("count", F.lit(1))}
        )
        .drop("is_in_force", "count")
    )


def _with_contract_counts(lines: DataFrame, contract_counts: DataFrame) -> DataFrame:
    """Add the total (`copy`) and active (`in_force`) staged row counts of each line's contract.

    Both are 1 for most lines, so for large tables only the remaining lines are shuffled for the join.
    """
    if not is_large(lines):
        return lookup(lines, contract_counts, "contract_id")
    referenced_contracts = lookup(
        lines.select("contract_id").dropna().distinct(), contract_counts, "contract_id"
    )
    lines_to_join, passthrough_lines = BloomFilterTable(
        referenced_contracts.filter("NOT (copy <=> 1 AND in_force <=> 1)"),
        "contract_id",
    ).split(lines)
    default_counts = dict.fromkeys(("copy", "in_force"), F.lit(1).cast("bigint"))
    return passthrough_lines.withColumns(default_counts).unionByName(
        lookup(lines_to_join, contract_counts, "contract_id")
    )


def _fan_out_lines(lines: DataFrame, raw_contracts: DataFrame) -> DataFrame:
    """Replicate each line per staged row of its contract, adding that row's flag and the partition column `part`."""
    count_exprs = F.count("*").alias("copy"), F.count_if(_is_contract_active()).alias(
        "in_force"
    )
    contract_counts = (
        raw_contracts.filter(F.trim("contract_id") != "")
        .groupBy("contract_id")
        .agg(*count_exprs)
    )
    (max_copies,) = contract_counts.agg(F.max("copy")).first()
    lines_with_counts = _with_contract_counts(lines, contract_counts).fillna(
        {"copy": 1}
    )
    exploded_df = repeat_rows(
        lines_with_counts, "copy", max_copies or 1, numbered=True
    ).withColumn("is_in_force", F.expr("copy <= in_force"))
    partition = F.when(F.col("copy") == 1, FIRST_COPIES).otherwise(FURTHER_COPIES)
    return exploded_df.select(
        *lines.columns, _contract_flag().alias("contract_flag"), partition.alias("part")
    )


def build_cleaned_table(
    entity: Entity,
    read_staged: StagedTableReader,
    rules: CleaningRules,
    load_time: datetime,
) -> DataFrame:
    """Build an entity's cleaned table: deduplicated, typed records with derived flags and the load timestamp."""
    df = deduplicate_stored(read_staged(entity).select(*entity.columns), entity)
    if entity is LINES and rules.multiply_lines:
        df = _fan_out_lines(
            df.withColumn("contract_id", clean_text("contract_id")),
            read_staged(CONTRACTS),
        )
    df = parse_columns(df, entity, rules.formats)
    if entity is LINES and not rules.multiply_lines:
        df = flag_lines(df, read_staged(CONTRACTS))
    elif entity is RECEIPTS:
        qty_rejected = (
            coalesce_zero("qty_rejected")
            if rules.fill_defaults
            else F.col("qty_rejected")
        )
        df = df.withColumn("is_rejected", qty_rejected > 0)
    elif entity is CONTRACTS and rules.fill_defaults:
        df = df.fillna({"agreed_lead_time_days": 0})
    return df.withColumn("load_dttm", F.lit(load_time))


def publish_cleaned(
    layer: Layer,
    read_staged: StagedTableReader,
    entities: Sequence[Entity] = ENTITIES,
    rules: CleaningRules = STANDARD_RULES,
    notes: Mapping | None = None,
) -> None:
    """Overwrite the cleaned tables of `entities`, using a single load timestamp.

    Raises `MalformedValueError` and leaves all tables unchanged if a record kept by deduplication is malformed.
    """
    load_time = datetime.now(timezone.utc)

    def write_table(entity: Entity) -> Table:
        df = build_cleaned_table(entity, read_staged, rules, load_time)
        if "part" in df.columns:
            return layer.write_parts(
                entity.name, df, "part", [FIRST_COPIES, FURTHER_COPIES]
            )
        return layer.write(entity.name, df)

    if LINES in entities:
        notes = {**(notes or {}), LINES_MULTIPLIED_KEY: rules.multiply_lines}
    with parts_unsorted(layer.spark):
        layer.commit(
            run_concurrently(
                layer.spark,
                {entity.name: partial(write_table, entity) for entity in entities},
            ),
            notes,
        )


def build_cleaned_layer(
    warehouse: Warehouse,
    rules: CleaningRules = STANDARD_RULES,
    notes: Mapping | None = None,
) -> None:
    """Rebuild all five cleaned tables from the warehouse's staging layer."""
    publish_cleaned(
        warehouse.dds,
        lambda entity: warehouse.stg.read(entity.name),
        ENTITIES,
        rules,
        notes,
    )


def attempt_cleaning(
    warehouse: Warehouse, run_no: int, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Rebuild the cleaned layer, logging a `MalformedValueError` instead of raising it.

    Returns one row per table with this run's status, the current row count and the run that built the table.
    """
    try:
        build_cleaned_layer(warehouse, rules, notes={"built_by_run": run_no})
        succeeded = True
    except MalformedValueError as error:
        log.error(
            "Cleaning run %d failed and the published tables stay as they were: %s",
            run_no,
            error,
        )
        succeeded = False
    layer = warehouse.dds
    return create_local_df(
        warehouse.spark,
        [
            (
                run_no,
                e.name,
                succeeded,
                layer.row_count(e.name),
                layer.notes.get("built_by_run"),
            )
            for e in ENTITIES
        ],
        "run_no int, table_name string, succeeded boolean, row_count bigint, built_by_run int",
    )

"""Incremental upserts of daily order-line extracts using merge-on-read.

The cleaned lines are written once as a base table. Each merge appends to an amendments table, and
reads apply the latest amendment of each line to the base. Daily writes therefore scale with the
extract, not the full history. Amendments are compacted into the base once they exceed a threshold.

The initial snapshot and the raw extracts are also retained. If an already merged extract changes,
all extracts are replayed on that snapshot, so the result matches a full rebuild.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.entities import LINES
from tallyard.functions.columns import checksum, matching_labels
from tallyard.functions.measures import (
    TOTAL_TYPE,
    sum_money,
    coalesce_zero,
    percent,
    sum_if,
)
from tallyard.functions.parsing import has_malformed_value
from tallyard.operators.dedup import first_per_key, ascending_nulls_last
from tallyard.operators.sieve import BloomFilterTable, is_large
from tallyard.plans.cleaning import contracts_in_force, flag_lines, parse_columns
from tallyard.sources.tables import LINE_UPDATES_SCHEMA
from tallyard.storage.scratch import materialize
from tallyard.storage.warehouse import Transaction, Layer, Table

log = logging.getLogger(__name__)

BASE = "po_lines"
AMENDMENTS = "po_line_amendments"
QUARANTINE = "po_line_quarantine"
OPENING = "opening_po_lines"
EXTRACTS = "po_line_extracts"
OPENING_SHARE = "opening_contract_share"
DAILY_SHARE = "daily_contract_share"

# A merge triggers compaction when the ratio of amendments to base rows exceeds this threshold.
COMPACT_AT = 0.25

# Layer metadata keys for the checksums of each merged day's batches and of the active contracts.
_MERGED = "merged_parts"
_CONTRACTS = "contracts_in_force"


def _is_valid_update() -> Column:
    return F.isnotnull("po_line_id") & ~has_malformed_value(LINES)


def clean_line_updates(updates: DataFrame) -> DataFrame:
    """Drop updates with a null key or malformed value, deduplicate by line and extract date, and parse them."""
    valid_df = updates.filter(_is_valid_update())
    return parse_columns(
        first_per_key(
            valid_df,
            ["po_line_id", "extract_date"],
            ascending_nulls_last(LINES.columns),
        ),
        LINES,
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, ["po_line_id"], [F.desc("extract_date")])


def _upsert_lines(base: DataFrame, amendments: DataFrame) -> DataFrame:
    unchanged = base.join(amendments, "po_line_id", "anti").select(*base.columns)
    # After compaction, a base row can be newer than a late-arriving extract.
    conflicting = base.dropna(subset="extract_date").join(
        amendments, "po_line_id", "semi"
    )
    return unchanged.union(_get_latest_versions(amendments.unionByName(conflicting)))


def build_change_log(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the net inserts and updates from the extracts, with their amount and promised-date deltas.

    Cleaned values are compared, so formatting-only differences and changes reverted by a later
    extract are not reported.
    """
    before = lines.select("po_line_id", F.struct(*LINES.columns).alias("before"))
    changed_columns = matching_labels(
        {column: ~F.equal_null(column, f"before.{column}") for column in LINES.columns}
    )
    is_update = F.isnotnull("before")
    return (
        _get_latest_versions(clean_line_updates(updates))
        .join(before, "po_line_id", "left")
        .filter(~F.equal_null(F.struct(*LINES.columns), "before"))
        .select(
            "po_line_id",
            F.when(is_update, "update").otherwise("insert").alias("change_type"),
            F.when(is_update, F.array_join(changed_columns, ",")).alias(
                "changed_columns"
            ),
            (coalesce_zero("amount") - coalesce_zero("before.amount"))
            .cast(TOTAL_TYPE)
            .alias("amount_delta"),
            F.datediff("promised_delivery_date", "before.promised_delivery_date").alias(
                "promise_shift_days"
            ),
        )
    )


class LineStore:
    """Merge-on-read store of cleaned order lines, each with the `extract_date` of its last upsert, if any."""

    columns: Sequence[str] = tuple(LINES.columns)

    def __init__(self, layer: Layer):
        self.layer = layer

    @property
    def merged_days(self) -> list[date]:
        """Dates of the merged extracts, in ascending order."""
        return sorted(map(date.fromisoformat, self.layer.notes[_MERGED]))

    def initialize(self, lines: DataFrame) -> None:
        """Write the initial snapshot of cleaned lines, unless the layer is already initialized."""
        if BASE in self.layer.tables:
            return
        with self.layer.draft({_MERGED: {}}) as txn:
            txn.replace(
                OPENING,
                lines.select(
                    *self.columns, F.lit(None).cast("date").alias("extract_date")
                ),
            )
            self._rewind(txn)

    def current(self) -> DataFrame:
        """Return the latest version of each line across the base and amendments tables."""
        base = self.layer.read(BASE)
        amendments = self.layer.read(AMENDMENTS)
        if not is_large(base):
            return _upsert_lines(base, amendments)
        candidates, unchanged = BloomFilterTable(amendments, "po_line_id").split(base)
        return unchanged.union(_upsert_lines(candidates, amendments))

    def merge(self, updates: DataFrame, *, supplement: bool = False) -> None:
        """Atomically apply the extracts in `updates` that are new or have changed since they were merged.

        By default, each day's rows are a complete extract and replace any previous version of it. With
        `supplement`, they are appended to that day's existing rows. Both modes are idempotent. Rows with
        a null key or a malformed value are quarantined.
        """
        checksums_by_day = {
            date.fromisoformat(day): checksums
            for day, checksums in self.layer.notes[_MERGED].items()
        }
        pending = {
            day: int(batch_checksum)
            for day, batch_checksum in updates.groupBy("extract_date")
            .agg(checksum(LINES.columns))
            .collect()
            if day not in checksums_by_day
            or batch_checksum
            not in (*checksums_by_day[day], sum(checksums_by_day[day]))
        }
        needs_replay = self._must_restate(list(pending))
        if not pending and not needs_replay:
            return
        checksums_by_day |= {
            day: [
                *(checksums_by_day.get(day, []) if supplement else []),
                batch_checksum,
            ]
            for day, batch_checksum in pending.items()
        }
        is_pending = F.col("extract_date").isin(list(pending))
        stored_extracts = self.layer.read(EXTRACTS)
        extracts = updates.filter(is_pending).select(*stored_extracts.columns)
        with self.layer.draft(
            {
                _MERGED: {
                    day.isoformat(): checksums
                    for day, checksums in checksums_by_day.items()
                }
            }
        ) as txn:
            if needs_replay:
                log.info(
                    "What was merged into %s has changed, so its extracts are applied afresh",
                    self.layer.path,
                )
                extracts = extracts.union(
                    stored_extracts
                    if supplement
                    else stored_extracts.filter(~is_pending)
                )
                self._rewind(txn)
            amendments = clean_line_updates(extracts).select(
                *self.columns, "extract_date"
            )
            written = txn.append_all(
                {
                    EXTRACTS: extracts,
                    AMENDMENTS: amendments,
                    QUARANTINE: extracts.filter(~_is_valid_update()),
                }
            )
            if days := sorted(checksums_by_day if needs_replay else pending):
                self._on_merge(txn, written[AMENDMENTS], days)
        if self.layer.row_count(AMENDMENTS) > COMPACT_AT * self.layer.row_count(BASE):
            self.compact()

    def compact(self) -> None:
        """Compact the amendments into the base table so that reads need no join."""
        base = self.layer.write(BASE, self.current())
        self.layer.commit({BASE: base, AMENDMENTS: Table(base.schema)})

    def _must_restate(self, pending_days: list[date]) -> bool:
        """Return whether merging `pending_days` requires a full replay instead of an incremental update."""
        return not set(pending_days).isdisjoint(self.merged_days)

    def _rewind(self, txn: Transaction) -> None:
        """Reset all tables to their state before any merge. The initial snapshot is referenced, not copied."""
        snapshot = txn.table(OPENING)
        empty_updates = Table(LINE_UPDATES_SCHEMA)
        txn.tables |= {
            BASE: snapshot,
            AMENDMENTS: Table(snapshot.schema),
            EXTRACTS: empty_updates,
            QUARANTINE: empty_updates,
        }

    def _on_merge(
        self, txn: Transaction, amendments: DataFrame, days: list[date]
    ) -> None:
        """Hook for subclasses to write additional rows in the same transaction as the amendments for `days`."""


class ContractShareStore(LineStore):
    """Snapshots of the contract-share mart after each extract, plus the line columns needed to maintain them.

    An amended line is subtracted from its old flag's totals and added to its new flag's, so only amended
    lines are aggregated. Each snapshot depends on the previous one and on the active contracts, so an
    out-of-order extract or a change in the active contracts causes every day to be recomputed.
    """

    columns = ("po_line_id", "contract_id", "amount")

    def __init__(self, layer: Layer, raw_contracts: DataFrame):
        super().__init__(layer)
        self.raw_contracts = materialize(raw_contracts.select("contract_id", "status"))
        self._in_force = int(
            contracts_in_force(self.raw_contracts)
            .agg(checksum(["contract_id"]))
            .first()[0]
        )

    def history(self) -> DataFrame:
        """Return the line count, spend and share of spend per `extract_date` and contract flag."""
        day_total = F.sum("amount_total").over(Window.partitionBy("extract_date"))
        return (
            self.layer.read(DAILY_SHARE)
            .withColumn(
                "amount_total", F.when(F.col("valued_lines") > 0, F.col("amount"))
            )
            .withColumn("share_pct", percent("amount_total", day_total))
            .drop("valued_lines", "amount")
        )

    def _must_restate(self, pending_days: list[date]) -> bool:
        is_out_of_order = min(pending_days, default=date.max) <= max(
            self.merged_days, default=date.min
        )
        return is_out_of_order or self.layer.notes[_CONTRACTS] != self._in_force

    def _rewind(self, txn: Transaction) -> None:
        super()._rewind(txn)
        if self.layer.notes.get(_CONTRACTS) != self._in_force:
            txn.replace(
                OPENING_SHARE,
                self._totals(txn.read(OPENING).withColumn("weight", F.lit(1))),
            )
            txn.notes[_CONTRACTS] = self._in_force
        txn.tables[DAILY_SHARE] = Table(txn.table(OPENING_SHARE).schema)

    def _on_merge(
        self, txn: Transaction, amendments: DataFrame, days: list[date]
    ) -> None:
        if previous_day := max(
            (day for day in self.merged_days if day < days[0]), default=None
        ):
            previous_totals = txn.read(DAILY_SHARE).filter(
                F.col("extract_date") == previous_day
            )
            previous_versions = txn.read(BASE).union(self.layer.read(AMENDMENTS))
        else:
            previous_totals = txn.read(OPENING_SHARE)
            previous_versions = txn.read(OPENING)
        subtotals = previous_totals.union(
            self._totals(self._movements(amendments, previous_versions))
        )
        effective_from = F.coalesce("extract_date", F.lit(days[0]))
        exploded_by_day = subtotals.withColumn(
            "day", F.explode(F.filter(F.lit(days), lambda day: day >= effective_from))
        )
        daily_totals = _aggregate_daily_totals(
            exploded_by_day.withColumn("extract_date", F.col("day"))
        )
        txn.append(DAILY_SHARE, daily_totals.filter("line_count > 0"))

    def _movements(self, amendments: DataFrame, earlier: DataFrame) -> DataFrame:
        """Emit each amendment with `weight` 1 and a same-day retraction of the version it replaces with -1."""
        previous_versions = earlier.join(amendments, "po_line_id", "semi")
        line = F.struct("contract_id", "amount")
        previous_line = F.lag(line).over(
            Window.partitionBy("po_line_id").orderBy("extract_date")
        )
        return (
            amendments.withColumn("is_new", F.lit(True))
            .unionByName(previous_versions, allowMissingColumns=True)
            .withColumns({"line": line, "previous": previous_line})
            .filter("is_new")
            .selectExpr(
                "extract_date", "stack(2, line, 1, previous, -1) AS (line, weight)"
            )
            .filter("line IS NOT NULL")
            .select("extract_date", "line.*", "weight")
        )

    def _totals(self, weighted_lines: DataFrame) -> DataFrame:
        """Compute totals per day and flag, weighted by `weight`. Lines are pre-aggregated by contract before flagging."""
        per_contract = weighted_lines.groupBy("extract_date", "contract_id").agg(
            F.sum("weight").alias("line_count"),
            sum_if(F.isnotnull("amount"), "weight").alias("valued_lines"),
            F.sum(F.col("amount") * F.col("weight")).alias("amount"),
        )
        return _aggregate_daily_totals(flag_lines(per_contract, self.raw_contracts))


def _aggregate_daily_totals(subtotals: DataFrame) -> DataFrame:
    """Sum line counts and amounts per day and flag. `valued_lines` distinguishes a zero amount from a null one."""
    return subtotals.groupBy("extract_date", "contract_flag").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("valued_lines").alias("valued_lines"),
        sum_money("amount").alias("amount"),
    )

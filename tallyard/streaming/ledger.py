"""Which record counts for each key, when a better one may arrive at any time.

A ledger is an append-only table of raw records with a `weight`: +1 when a record starts to count and
-1 when another displaces it. A total is kept current by adding each batch's weighted entries. Keys
can never be forgotten, so they are kept in Parquet rather than in a state store. The files are sorted by
key, so a batch reads just the pages around its own keys, and it writes only what changed.

A malformed record may yet be displaced, so it does not stop the bookkeeping, where its value is null.
But as long as it counts, nothing is published from that bookkeeping.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyard.entities import Entity
from tallyard.errors import MalformedValueError
from tallyard.functions.measures import sum_if
from tallyard.functions.parsing import has_malformed_value
from tallyard.operators.dedup import deduplicate, dedup_order, top_per_key
from tallyard.operators.joins import filter_by_keys
from tallyard.plans.cleaning import parse_columns
from tallyard.storage.scratch import cached
from tallyard.storage.warehouse import HELD_BACK, Transaction, Layer, Table

log = logging.getLogger(__name__)

# How the notes begin that count, per entity, the counting records with a malformed value.
_MALFORMED_PREFIX = "malformed_"


def _format_malformed_message(notes: Mapping) -> str:
    counts = {
        name.removeprefix(_MALFORMED_PREFIX): count
        for name, count in notes.items()
        if name.startswith(_MALFORMED_PREFIX)
    }
    return "; ".join(
        f"{n} counting record(s) of {entity} have a malformed value"
        for entity, n in counts.items()
        if n
    )


def publish(draft: Transaction, name: str, result: DataFrame | Table) -> None:
    """Make `result` the table that readers see, unless a malformed record counts; then note why it is held back."""
    if fault := _format_malformed_message(draft.layer.notes | draft.notes):
        log.error("%s keeps its last good state: %s", name, fault)
    else:
        draft.tables[name] = (
            result if isinstance(result, Table) else draft.layer.write(name, result)
        )
    draft.notes[HELD_BACK] = {name: fault} if fault else {}


def read_current(layer: Layer, name: str) -> DataFrame:
    """A published table. Raises `MalformedValueError` if it is being held back."""
    if fault := _format_malformed_message(layer.notes):
        raise MalformedValueError(fault)
    return layer.read(name)


@dataclass(frozen=True)
class RecordStateStore:
    """The counting records of `entity`, as far as a job that reads the columns `needed` can tell them apart."""

    entity: Entity
    needed: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.entity.name}_ledger"

    @property
    def columns(self) -> list[str]:
        """The raw columns that are stored: the needed ones, and all that take precedence over them."""
        return self.entity.columns_through(
            max(self.needed, key=self.entity.columns.index)
        )

    def post(self, draft: Transaction, batch: DataFrame) -> DataFrame:
        """Append the entries that a batch of raw records causes, and return them typed."""
        challengers = deduplicate(batch.select(*self.columns), self.entity).withColumn(
            "weight", F.lit(1)
        )
        if not draft.layer.row_count(self.name):
            return self._append(draft, challengers)
        # Once cached, a small batch is known to be small, and the ledger is not shuffled to meet it.
        with cached(challengers):
            return self._append(
                draft, self._contest(challengers, draft.layer.read(self.name))
            )

    def _contest(self, challengers: DataFrame, entries: DataFrame) -> DataFrame:
        """The challengers that win, and with weight -1 the holders that they displace."""
        key = self.entity.key
        contested = filter_by_keys(
            entries.filter("weight > 0"), challengers.select(key)
        )
        # The record that counts for a key has beaten all that counted before it.
        holders = deduplicate(contested, self.entity).withColumn("weight", F.lit(-1))
        # A holder wins a tie, so a resent record changes nothing.
        ranked = top_per_key(
            challengers.union(holders),
            [key],
            [*dedup_order(self.entity, self.columns), "weight"],
            2,
        )
        return ranked.filter("(position = 1) = (weight = 1)").drop("position")

    def _append(self, draft: Transaction, entries: DataFrame) -> DataFrame:
        seen = Observation()
        malformed = sum_if(
            has_malformed_value(self.entity, self.needed), "weight"
        ).alias("malformed")
        written = draft.append(
            self.name, entries.observe(seen, malformed), sorted_by=self.entity.key
        )
        note = _MALFORMED_PREFIX + self.entity.name
        draft.notes[note] = draft.layer.notes.get(note, 0) + seen.get["malformed"]
        return parse_columns(written, self.entity, strict=False)

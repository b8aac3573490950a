"""Packing of document pieces into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which under a per-document
mask is the sum of the squared lengths. Pieces are placed longest first. Among the sequences with enough
capacity in all three dimensions, each piece goes to the one that minimizes the weighted norm of the
residual capacities (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.documents import release_unused_memory, store_with_metrics
from tallyard.operators.expansion import repartition_for_explode

# Pieces are randomly partitioned into pools of about this size, which are packed independently. Each pool
# has the same length distribution and fills thousands of sequences, so the efficiency loss is negligible.
POOL_PIECES = 8192

_POOL_SHIFT = 32


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the weight of each residual capacity when choosing the best fit.

    `attention` defaults to the cost of one full-length piece. With a lower limit, any piece that
    exceeds it on its own is rejected; split the documents into shorter pieces instead.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.25, 0.25)

    @property
    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents, self.attention or self.tokens**2])


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's sequence id and token offset."""
    limits = capacity.limits
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    # Open sequences occupy the leading columns. When one fills up, the last open one moves into its slot.
    residuals = np.empty((3, len(lengths)), np.int64)
    open_ids = np.empty(len(lengths), np.int64)
    sequence_ids = np.empty_like(open_ids)
    offsets = np.empty_like(open_ids)
    open_count = next_id = 0
    for index, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length**2]])
        feasible_slots = np.flatnonzero(
            (residuals[:, :open_count] >= demand).all(axis=0)
        )
        if len(feasible_slots):
            slot = feasible_slots[
                np.argmin(
                    weights @ (residuals[:, feasible_slots] - demand).astype(float) ** 2
                )
            ]
        elif (demand[:, 0] <= limits).all():
            slot, residuals[:, open_count], open_ids[open_count] = (
                open_count,
                limits,
                next_id,
            )
            open_count, next_id = open_count + 1, next_id + 1
        else:
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        sequence_ids[index], offsets[index] = (
            open_ids[slot],
            capacity.tokens - residuals[0, slot],
        )
        residuals[:, slot] -= demand[:, 0]
        if not residuals[:, slot].all():
            open_count -= 1
            residuals[:, slot], open_ids[slot] = (
                residuals[:, open_count],
                open_ids[open_count],
            )
    return sequence_ids, offsets


def pack(
    pieces: DataFrame, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and a non-null `length`.

    Pieces are laid out contiguously from offset 0. Every row, including duplicates, is packed exactly
    once. Ties are broken by ascending id. Existing `sequence_id` and `offset` columns are overwritten;
    other columns are preserved. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Materialized row ids distribute even identical rows across pools and are stable across task retries.
    rows = pieces.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
    )
    rows, metrics = store_with_metrics(rows, count=F.count("*"))
    pool_count = max(math.ceil(metrics["count"] / POOL_PIECES), 1)
    pooled = repartition_for_explode(
        rows.select("row", F.pmod(F.xxhash64("number"), pool_count).alias("pool")),
        "pool",
    )
    schema = pooled.select(
        "row", F.col("pool").alias("sequence_id"), F.col("pool").alias("offset")
    ).schema
    packed_pieces = pooled.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, capacity), schema
    )
    return packed_pieces.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, plus `doc_ids` and `offsets` for the attention mask."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _pack_pool(pool: pa.Table, capacity: SequenceCapacity) -> pa.Table:
    release_unused_memory()
    rows = pool["row"].combine_chunks()
    sort_keys = pa.table(
        {name: rows.field(name) for name in ("length", "doc_id", "piece")}
    )
    rows = rows.take(
        pc.sort_indices(
            sort_keys,
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")],
        )
    )
    sequence_ids, offsets = pack_best_fit(rows.field("length").to_numpy(), capacity)
    base_id = pool["pool"][0].as_py() << _POOL_SHIFT
    return pa.table(
        {"row": rows, "sequence_id": base_id + sequence_ids, "offset": offsets}
    )

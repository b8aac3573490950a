"""A size-bounded, blocked Bloom filter that lets tasks drop non-matching rows before a join."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit blocks per filter. Extra keys only raise the false positive rate.
MAX_BLOCKS = 1 << 22

_BITS_PER_KEY = 6


def _blocks_and_masks(
    hashes: np.ndarray, num_blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index (from its high bits) and bitmask within that block (from its low bits)."""
    masks = np.zeros_like(hashes)
    for bit in range(_BITS_PER_KEY):
        masks |= np.uint64(1) << ((hashes >> 6 * bit) & 63)
    return ((hashes >> 36) * num_blocks >> 28).view(np.int64), masks.view(np.int64)


@dataclass(frozen=True)
class BloomFilter:
    cells: np.ndarray

    @classmethod
    def of(
        cls, materialized_df: DataFrame, column: str, max_blocks: int = MAX_BLOCKS
    ) -> BloomFilter:
        """Build a filter from a column of 64-bit hashes. The DataFrame is scanned twice."""
        blocks = np.zeros(min(2 * materialized_df.count() + 1, max_blocks), np.int64)

        def compute_block_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    list(
                        _blocks_and_masks(
                            batch[0].to_numpy().view(np.uint64), len(blocks)
                        )
                    ),
                    ["cell", "mask"],
                )

        masks_df = materialized_df.select(column).mapInArrow(
            compute_block_masks, "cell long, mask long"
        )
        merged_masks = (
            masks_df.groupBy("cell").agg(F.bit_or("mask").alias("mask")).toArrow()
        )
        blocks[merged_masks["cell"].to_numpy()] = merged_masks["mask"].to_numpy()
        return cls(blocks)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        block_indices, masks = _blocks_and_masks(hashes, len(self.cells))
        return self.cells[block_indices] & masks == masks

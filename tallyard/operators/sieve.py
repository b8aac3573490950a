"""Bloom filtering to isolate the few rows of a large table that need a shuffle, so that the rest can skip it."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.storage.files import FileSystem
from tallyard.storage.scratch import materialize

# Maximum number of 64-bit words in a Bloom filter. The false positive rate is about 1% at two million values.
WORDS = 1 << 19

# For inputs up to this size, shuffling all rows is faster than building a Bloom filter.
SMALL_BYTES = 8 << 20


def is_large(rows: DataFrame) -> bool:
    """Return whether the input files of `rows` are large enough to justify a `BloomFilterTable`."""
    file_sizes = (
        FileSystem(rows.sparkSession, path).size(path)
        for path in map(unquote, rows.inputFiles())
    )
    return any(total > SMALL_BYTES for total in accumulate(file_sizes))


def _with_bloom_position(rows: DataFrame, column: str) -> DataFrame:
    """Add each value's word index, `_word`, and the mask of its three bits within that word, `_bits`."""
    digest = F.xxhash64(column)
    bit_positions = (
        F.shiftright(digest, offset).bitwiseAND(63).cast("int")
        for offset in (40, 48, 56)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return rows.withColumns(
        {
            "_word": F.pmod(digest, F.lit(WORDS)),
            "_bits": reduce(Column.bitwiseOR, masks),
        }
    )


class BloomFilterTable:
    """A Bloom filter over the values of `column`, including null, stored as a table of bounded size.

    It has no false negatives but may have false positives. Callers must handle false positives
    correctly; a saturated filter then only affects performance, never results.
    """

    def __init__(self, values_df: DataFrame, column: str):
        self.column = column
        words_df = (
            _with_bloom_position(values_df, column)
            .groupBy("_word")
            .agg(F.bit_or("_bits").alias("_set"))
        )
        self._words = materialize(words_df)

    @classmethod
    def of_repeats(cls, rows: DataFrame, column: str) -> BloomFilterTable:
        """Build a Bloom filter of the duplicate values in `column`."""
        return cls(rows.groupBy(column).count().filter("count > 1"), column)

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the boolean column `name`, true for rows that match the filter. Requires no shuffle."""
        joined_df = _with_bloom_position(rows, self.column).join(
            F.broadcast(self._words), "_word", "left"
        )
        return joined_df.select(
            *rows.columns,
            F.equal_null(F.col("_set").bitwiseAND(F.col("_bits")), "_bits").alias(name),
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into possible matches and definite non-matches. Each result rescans `rows`."""
        flagged_df = self.mark(rows, "_caught")
        return flagged_df.filter("_caught").drop("_caught"), flagged_df.filter(
            "NOT _caught"
        ).drop("_caught")

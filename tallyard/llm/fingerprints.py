"""Document fingerprints that keep every shingle hash below a fixed fraction of the hash range.

Unlike a fixed-size sketch, this sketch grows with its text, and the sketch of a union is the union of
the sketches. It can therefore estimate the containment of a paragraph in a book or a whole corpus as
reliably as it compares texts of similar size (Broder, 1997; Irber et al., "FracMinHash", 2022).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    filter_sequences,
    to_binary,
    to_lists,
)
from tallyard.llm.documents import store, to_struct_array, make_text_udf
from tallyard.llm.spans import let
from tallyard.llm.words import LOWERCASE_TABLE, WordBatch, code_points
from tallyard.operators.joins import lookup

# Hashes use 63 bits so that they sort correctly as Spark's signed longs.
_MAX_HASH = 2**63 - 1

# Number of positions hashed at a time, chosen to keep the intermediate arrays in the CPU cache.
_BLOCK_SIZE = 1 << 14


@dataclass(frozen=True)
class Fingerprinter:
    """Builds sketches by sampling one in `scale` of the distinct shingles of `shingle_characters` characters.

    Whitespace is collapsed and A-Z is lowercased first. A text shorter than a shingle is a single shingle,
    and a null or blank text has none. If fewer than `min_hashes` hashes fall below the threshold, the next
    smallest are kept too, because short texts would otherwise all have the same empty sketch.
    """

    shingle_characters: int = 12
    scale: int = 32
    min_hashes: int = 16

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the text's sorted `hashes` up to `limit`, with their hex encoding as `fingerprint`."""
        return make_text_udf(
            self._sketch, "hashes array<long>, limit long, fingerprint string"
        )(text)

    def scaled_hashes(self, text: Column | str) -> Column:
        """Return only the hashes below the threshold, so that every text is sampled at the same rate."""
        return replace(self, min_hashes=0).sketch(text)["hashes"]

    def _sketch(self, texts: pa.Array) -> pa.Array:
        words = WordBatch.of(texts, LOWERCASE_TABLE)
        normalized = pc.if_else(
            words.counts > 0, pc.utf8_rpad(words.texts(), self.shingle_characters), ""
        )
        hashes, bounds, limits = self._retained(*code_points(normalized))
        hex_digits = np.frombuffer(
            hashes.astype(">i8").tobytes().hex().encode(), np.uint8
        )
        fingerprints = to_binary(hex_digits, 16 * bounds).cast(pa.string())
        return to_struct_array(
            hashes=to_lists(hashes, bounds), limit=limits, fingerprint=fingerprints
        )

    def _retained(
        self, characters: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the retained hashes, their per-text bounds, and the limit up to which each sketch is complete."""
        hashes = _rolling_hashes(characters, self.shingle_characters)
        threshold = _MAX_HASH // self.scale
        in_text = np.ones(len(hashes), bool)
        in_text[bounds[bounds > 0, None] - np.arange(1, self.shingle_characters)] = (
            False
        )
        below_threshold = in_text & (hashes <= threshold)
        is_undersized = (
            np.diff(distinct(*filter_sequences(hashes, bounds, below_threshold))[1])
            < self.min_hashes
        )
        hashes, bounds = distinct(
            *filter_sequences(
                hashes,
                bounds,
                below_threshold | in_text & np.repeat(is_undersized, np.diff(bounds)),
            )
        )
        limits = np.where(is_undersized, _MAX_HASH, threshold)
        use_bottom_k = is_undersized & (np.diff(bounds) >= self.min_hashes)
        limits[use_bottom_k] = hashes[bounds[:-1][use_bottom_k] + self.min_hashes - 1]
        return (
            *filter_sequences(
                hashes, bounds, hashes <= np.repeat(limits, np.diff(bounds))
            ),
            limits,
        )


def _rolling_hashes(characters: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` characters starting at each position by applying `mix64` to their weighted sum."""
    weights = mix64(np.arange(width + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1

    def compute_weighted_sums(values: np.ndarray, window_size: int) -> np.ndarray:
        if window_size == 1:
            return values.astype(np.uint64)
        half_sums = compute_weighted_sums(values, (window_size + 1) // 2)
        shift = window_size // 2
        return half_sums[:-shift] * weights[window_size] + half_sums[shift:]

    padded = np.pad(characters, (0, width - 1))
    hashes = np.empty(len(characters), np.int64)
    for start in range(0, len(characters), _BLOCK_SIZE):
        hashes[start : start + _BLOCK_SIZE] = (
            mix64(
                compute_weighted_sums(
                    padded[start : start + _BLOCK_SIZE + width - 1], width
                )
            )
            >> 1
        )
    return hashes


def _intersection_size(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left["hashes"], right["hashes"]))


def _count_comparable_hashes(left: Column, right: Column) -> Column:
    """Count the hashes in `left` within the limit of `right`, which would keep them if its text had those shingles."""
    return F.size(F.filter(left["hashes"], lambda value: value <= right["limit"]))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Two blank texts have similarity 1."""

    def estimate(pair: Column) -> Column:
        first, second = pair[0], pair[1]
        n_comparable = _count_comparable_hashes(
            first, second
        ) + _count_comparable_hashes(second, first)
        return let(
            _intersection_size(first, second),
            lambda n_common: F.coalesce(
                F.try_divide(n_common, n_comparable - n_common), F.lit(1)
            ),
        )

    return let(F.array(left, right), estimate)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query` shingles that occur in `reference`, or return null if none are comparable."""
    return let(
        F.array(query, reference),
        lambda pair: F.try_divide(
            _intersection_size(pair[0], pair[1]),
            _count_comparable_hashes(pair[0], pair[1]),
        ),
    )


def merge_sketches(
    docs: DataFrame,
    by: Sequence[str] = (),
    fingerprinter: Fingerprinter = Fingerprinter(),
) -> DataFrame:
    """Build a combined sketch of each group's texts, with one row per `hash` to support groups of any size.

    To merge two results, union and deduplicate them.
    """
    return docs.select(
        *by, F.explode(fingerprinter.scaled_hashes("text")).alias("hash")
    ).distinct()


def estimate_containment(
    docs: DataFrame,
    corpus_sketch: DataFrame,
    fingerprinter: Fingerprinter = Fingerprinter(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_hashes` and estimated `containment` in a corpus sketched by `merge_sketches`.

    The estimate is null if no hash is below the threshold. Duplicate and null-id rows each get their own result.
    """
    sketched = docs.select(
        "doc_id", fingerprinter.scaled_hashes("text").alias("hashes")
    )
    indexed = store(sketched.withColumn("row", F.monotonically_increasing_id()))
    hashes = indexed.select("row", F.explode("hashes").alias("hash"))
    match_counts = (
        lookup(hashes, corpus_sketch.select("hash").distinct(), "hash", "left_semi")
        .groupBy("row")
        .count()
    )
    matched_fraction = F.try_divide(F.coalesce("count", F.lit(0)), F.size("hashes"))
    return indexed.join(match_counts, "row", "left").select(
        "doc_id",
        F.size("hashes").alias("n_hashes"),
        matched_fraction.alias("containment"),
    )

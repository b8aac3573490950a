"""Remove long repeated passages by compacting the corpus's De Bruijn graph.

Each word k-gram is an edge from its first k - 1 words to its last k - 1, and each document is a
walk. A node is a junction unless all walks through it share one incoming and one outgoing edge.
The graph does not branch between junctions, so such a path is traversed in full or not at all:
its edges repeat if and only if the path does. As in TwoPaCo (Minkin, Pham and Medvedev, 2017), the
graph is compacted by joining the junctions back to the walks, which takes a single join regardless
of path length.

Nodes are shuffled as short hashes. A collision only adds a spurious junction, because paths are
compared by the SHA-256 of their words in the source text.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    is_new,
    mix64,
    segment_ids,
    concat_ranges,
    shingles,
    to_binary,
    to_lists,
)
from tallyard.llm.documents import (
    ROW_OVERHEAD_BYTES,
    iter_chunks,
    store,
    store_with_metrics,
    to_struct_array,
    text_digest,
    text_chunk_slices,
)
from tallyard.llm.words import VERBATIM_TABLE, WordBatch
from tallyard.operators.expansion import repartition_for_explode
from tallyard.operators.joins import lookup
from tallyard.storage.scratch import release

# Distinct texts are hash-partitioned into blocks of about this size. A block emits at most two distinct
# visits per node, which is enough to detect a junction and keeps common passages from skewing a bucket.
BLOCK_BYTES = 4 << 20

# A node visit is packed into eight bytes: the upper half of the node's hash, then a hash of the adjacent
# words. The lower half of the node's hash selects its bucket. The bucket count equals the block count.
_HALF_BITS = 32
_LOWER_HALF_MASK = (1 << _HALF_BITS) - 1

_PATHS_SCHEMA = pa.schema(
    {
        "text_key": pa.binary(),
        "path": pa.binary(),
        "words": pa.int64(),
        "starts": pa.list_(pa.int64()),
    }
)


def remove_repeated_spans(docs: DataFrame, *, min_words: int = 50) -> DataFrame:
    """Remove repeated spans, returning `doc_id`, `n_words`, `n_removed`, `removed` and `kept_text` per row.

    Words are split on ASCII whitespace. A word is removed if it is part of `min_words` consecutive words
    that also occur elsewhere in the input, including in the same document. All copies are removed.
    `removed` holds zero-based, half-open (`start`, `end`) word spans that are neither adjacent nor overlapping.
    Remaining words are joined by single spaces. A null text has no words. Each row is a document regardless
    of its id, so duplicate rows count as repeats. Empty input returns no rows; other columns are ignored.
    """
    if min_words < 2:
        raise ValueError("a span has at least two words")
    keyed_docs = docs.select("doc_id", "text", text_digest().alias("text_key"))
    docs_with_spans = lookup(
        keyed_docs, _find_repeated_paths(keyed_docs, min_words), "text_key"
    ).drop("text_key")
    spans_type = "array<struct<start: long, end: long>>"
    schema = f"doc_id long, n_words long, n_removed long, removed {spans_type}, kept_text string"
    return docs_with_spans.withColumn(
        "doc_id", F.col("doc_id").cast("long")
    ).mapInArrow(_remove_spans, schema)


def _find_repeated_paths(keyed_docs: DataFrame, edge_words: int) -> DataFrame:
    """Return, per `text_key`, the `spans` of non-branching paths that occur more than once."""
    row_bytes = F.max(F.octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES
    copy_counts, metrics = store_with_metrics(
        keyed_docs.groupBy("text_key").agg(
            F.count("*").alias("copies"), row_bytes.alias("size")
        ),
        size=F.sum("size"),
    )
    block_count = max(math.ceil((metrics["size"] or 0) / BLOCK_BYTES), 1)

    block = F.pmod(F.xxhash64("text"), block_count).alias("block")
    blocks = keyed_docs.groupBy(block).agg(F.collect_set("text").alias("texts"))
    visits = blocks.mapInArrow(
        partial(_emit_node_visits, edge_words, block_count),
        "bucket long, block long, visits binary",
    )
    junctions = (
        repartition_for_explode(visits, "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_junctions, "block long, node long")
    )
    walks = blocks.join(
        junctions.groupBy("block").agg(F.collect_list("node").alias("junctions")),
        "block",
        "left",
    )
    schema = "text_key binary, path binary, words long, starts array<long>"
    paths = store(
        walks.mapInArrow(partial(_split_into_paths, edge_words, block_count), schema)
    )

    path_counts = (
        lookup(paths, copy_counts, "text_key")
        .groupBy("path")
        .agg(F.sum(F.col("copies") * F.size("starts")).alias("n"))
    )
    spans = F.transform(
        "starts",
        lambda start: F.struct(
            start.alias("start"), (start + F.col("words")).alias("end")
        ),
    )
    repeated_paths = lookup(paths, path_counts.filter("n > 1"), "path", "left_semi")
    spans_by_text = store(
        repeated_paths.groupBy("text_key").agg(
            F.flatten(F.collect_list(spans)).alias("spans")
        )
    )
    release(copy_counts, paths)
    return spans_by_text


def _build_nodes(
    words: WordBatch, hashes: np.ndarray, edge_words: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node ids and their bounds per walk. An id packs the upper half of the node's hash with its bucket."""
    node_hashes, bounds = shingles(hashes, words.bounds, edge_words - 1)
    return (node_hashes >> _HALF_BITS << _HALF_BITS) | (
        (node_hashes & _LOWER_HALF_MASK) * buckets >> _HALF_BITS
    ), bounds


def _iter_text_chunks(texts: pa.ListScalar) -> Iterator[pa.Array]:
    return (
        texts.values[chunk_slice] for chunk_slice in text_chunk_slices(texts.values)
    )


def _emit_node_visits(
    edge_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield up to two distinct visits per node and block, packed into one row per bucket."""
    for block, texts in (
        row for batch in batches for row in zip(batch["block"], batch["texts"])
    ):
        chunk_visits = [
            _compute_node_visits(
                WordBatch.of(chunk, VERBATIM_TABLE), edge_words, buckets
            )
            for chunk in _iter_text_chunks(texts)
        ]
        if not chunk_visits:
            continue
        bucket_ids, visits = (np.concatenate(column) for column in zip(*chunk_visits))
        order = np.argsort(visits)
        order = order[
            np.argsort(
                bucket_ids[order].astype(np.min_scalar_type(buckets)), kind="stable"
            )
        ]
        order = order[is_new(visits[order]) | is_new(bucket_ids[order])]
        is_first_visit = is_new(visits[order] >> _HALF_BITS) | is_new(bucket_ids[order])
        order = order[is_first_visit | np.roll(is_first_visit, 1)]
        bucket_ids = bucket_ids[order]
        visits = visits[order]
        bucket_starts = np.flatnonzero(is_new(bucket_ids))
        packed = to_binary(visits, np.append(bucket_starts, len(visits)))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bucket_starts],
                "block": pa.repeat(block, len(bucket_starts)),
                "visits": packed,
            }
        )


def _compute_node_visits(
    words: WordBatch, edge_words: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = words.hashes()
    nodes, bounds = _build_nodes(words, hashes, edge_words, buckets)
    # A zero sentinel between texts represents the missing neighbour at either end of a walk.
    padded = np.insert(hashes, words.bounds, 0)
    prev_indices = concat_ranges(
        words.bounds[:-1] + np.arange(len(bounds) - 1), np.diff(bounds)
    )
    context_hashes = mix64(
        padded[prev_indices] * GOLDEN_RATIO_64 + padded[prev_indices + edge_words]
    )
    return (nodes & _LOWER_HALF_MASK).view(np.int64), (
        nodes >> _HALF_BITS << _HALF_BITS
    ) | (context_hashes >> _HALF_BITS)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _find_junctions(bucket: pa.Table) -> pa.Table:
    """Return the bucket's nodes that have more than one distinct visit, once per block that visits them."""
    visits, bounds = from_binary(bucket["visits"], np.uint64)
    sorted_visits = np.sort(visits)
    nodes = sorted_visits[is_new(sorted_visits)] >> _HALF_BITS
    junction_indices = np.flatnonzero(
        _is_in(visits >> _HALF_BITS, nodes[~is_new(nodes)])
    )
    source_rows = np.searchsorted(bounds, junction_indices, "right") - 1
    junctions = (visits[junction_indices] >> _HALF_BITS << _HALF_BITS).view(
        np.int64
    ) | bucket["bucket"][0].as_py()
    dedup_mask = is_new(source_rows) | is_new(junctions)
    return pa.table(
        {
            "block": bucket["block"].take(source_rows[dedup_mask]),
            "node": junctions[dedup_mask],
        }
    )


def _split_into_paths(
    edge_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each walk at its junctions, yielding one row per text and distinct path."""
    for texts, junction_list in (
        row for batch in batches for row in zip(batch["texts"], batch["junctions"])
    ):
        junctions = np.array(junction_list.as_py() or [], np.int64).view(np.uint64)
        for chunk in _iter_text_chunks(texts):
            words = WordBatch.of(chunk, VERBATIM_TABLE)
            nodes, bounds = _build_nodes(words, words.hashes(), edge_words, buckets)
            is_split = _is_in(nodes, junctions)
            has_nodes = np.diff(bounds) > 0
            is_split[bounds[:-1][has_nodes]] = is_split[bounds[1:][has_nodes] - 1] = (
                True
            )
            split_points = np.flatnonzero(is_split)
            walk_ids = segment_ids(bounds)[split_points]
            starts_by_path = defaultdict(list)
            for (walk_id, start), (next_walk_id, stop) in pairwise(
                zip(walk_ids.tolist(), (split_points - bounds[walk_ids]).tolist())
            ):
                if walk_id == next_walk_id:
                    first_word, length = (
                        words.bounds[walk_id] + start,
                        stop - start + edge_words - 1,
                    )
                    starts_by_path[
                        walk_id,
                        hashlib.sha256(
                            words.phrase(first_word, first_word + length)
                        ).digest(),
                        length,
                    ].append(start)
            text_keys = [hashlib.sha256(text.as_buffer()).digest() for text in chunk]
            rows = [
                (text_keys[walk_id], path, length, starts)
                for (walk_id, path, length), starts in starts_by_path.items()
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), _PATHS_SCHEMA)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in iter_chunks(batches):
        words, spans = (
            WordBatch.of(docs["text"], VERBATIM_TABLE),
            docs["spans"].flatten(),
        )
        offsets = np.repeat(
            words.bounds[:-1], docs["spans"].value_lengths().fill_null(0)
        )
        start_counts, end_counts = (
            np.bincount(
                offsets + spans.field(field_name).to_numpy(),
                minlength=len(words.starts),
            )
            for field_name in ("start", "end")
        )
        is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
        remaining_words = words.only(~is_removed)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - remaining_words.counts,
                "removed": _flags_to_spans(is_removed, words.bounds),
                "kept_text": remaining_words.texts(),
            }
        )


def _flags_to_spans(flags: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return the maximal runs of flagged words in each text as spans."""
    padded_bounds = bounds + np.arange(len(bounds))
    starts, ends = (
        np.flatnonzero(np.diff(np.insert(flags, bounds, False))).reshape(-1, 2).T
    )
    text_indices = np.searchsorted(padded_bounds, starts, "right") - 1
    spans = to_struct_array(
        start=starts - padded_bounds[text_indices],
        end=ends - padded_bounds[text_indices],
    )
    return to_lists(spans, np.searchsorted(starts, padded_bounds))

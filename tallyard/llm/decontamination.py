"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A document
span that meets the overlap threshold must contain one of the window's rarest shingles (its prefix), so
only those are joined (Chaudhuri et al., 2006; Xiao et al., 2008). The benchmark is never broadcast and
full texts are never shuffled: only the context around shingles that pass a Bloom filter reaches the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyard.llm.arrays import (
    lengths_to_bounds,
    segment_ids,
    concat_ranges,
    ngram_hashes,
    shingles,
    to_lists,
)
from tallyard.llm.bloom import MAX_BLOCKS, BloomFilter
from tallyard.llm.documents import (
    iter_chunks,
    store,
    store_with_metrics,
    to_struct_array,
    make_text_udf,
)
from tallyard.llm.spans import merge_spans, span, word_shingles
from tallyard.llm.words import ALPHANUMERIC_TABLE, WordBatch
from tallyard.operators.joins import lookup
from tallyard.storage.scratch import release

_PROBES_SCHEMA = "array<struct<token: long, position: long, nearby: long, first: long, context: string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shingle_words: int = 3,
    min_percent: int | None = None,
    filter_cells: int = MAX_BLOCKS,
) -> DataFrame:
    """Return `doc_id`, `text_key`, `n_words`, matched `spans`, their word count `n_hit`, and `item_ids` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each benchmark
    item is split into sliding windows of `window_words` words; a shorter item is a single window.
    By default a window must match exactly. With `min_percent`, it matches any span of the same length
    containing at least that percentage of its distinct shingles, in any order, and a document shorter
    than the window is treated as a single span.

    Spans are (`start`, `end`) word offsets, `item_ids` are distinct, sorted strings, and `text_key` is the
    `xxhash64` of the text. A null document or item text has no words. An item with a null id still
    matches but is not listed. Duplicate rows and rows with a null id each get their own result. An empty
    benchmark matches nothing and an empty corpus returns no rows. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    item_windows = store(
        items.mapInArrow(
            partial(_extract_windows, window_words), "item_id string, window string"
        ).distinct()
    )
    tokens, metrics = store_with_metrics(
        _shingle_windows(
            item_windows.select("window").distinct(), shingle_words, min_percent or 100
        ),
        widths=F.collect_set("width"),
    )
    # A window shorter than `shingle_words` is a single narrower shingle, so it needs no surrounding context.
    context_radii = {
        width: window_words - width if width == shingle_words else 0
        for width in metrics["widths"] or [1]
    }
    scanner = _ShingleScanner(
        context_radii, BloomFilter.of(tokens, "token", filter_cells)
    )

    token_counts = docs.select("text").mapInArrow(
        scanner.count, "token long, count long"
    )
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "token"
    )
    prefixes = store(
        lookup(
            tokens,
            token_counts.groupBy("token").agg(F.sum("count").alias("count")),
            "token",
        )
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter("rank <= size - needed + 1 AND count > 0")
    )

    probe = partial(scanner.probe, BloomFilter.of(prefixes, "token", filter_cells))
    scan = make_text_udf(probe, f"n_words long, probes {_PROBES_SCHEMA}")("text").alias(
        "scan"
    )
    scanned = docs.select("doc_id", F.xxhash64("text").alias("text_key"), scan)
    indexed = store(
        scanned.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "text_key", "scan.*"
        )
    )
    matches = store(
        _find_matching_spans(
            indexed.select("row", "n_words", F.inline("probes")),
            prefixes,
            verbatim=min_percent is None,
        )
    )
    release(tokens, prefixes)

    spans = matches.groupBy("row").agg(
        merge_spans(F.collect_set("span")).alias("spans")
    )
    matched_items = lookup(
        matches.select("row", "window").distinct(), item_windows, "window"
    )
    item_ids = matched_items.groupBy("row").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )
    return (
        indexed.join(spans.join(item_ids, "row"), "row", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .select(
            "doc_id", "text_key", "n_words", "spans", n_hit.alias("n_hit"), "item_ids"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    contaminated_keys = (
        find_contamination(docs, benchmark, **options)
        .filter("n_hit > 0")
        .select("doc_id", "text_key")
        .distinct()
    )
    keyed_docs = docs.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.struct("*").alias("row")
    )
    return lookup(
        keyed_docs,
        store(contaminated_keys),
        ["doc_id", "text_key"],
        "left_anti",
        match_nulls=True,
    ).select("row.*")


def _extract_windows(
    window_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for items in iter_chunks(batches):
        words = WordBatch.of(items["text"], ALPHANUMERIC_TABLE)
        lengths = np.minimum(words.counts, window_words)
        window_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        item_idx = segment_ids(lengths_to_bounds(window_counts))
        starts = concat_ranges(words.bounds[:-1], window_counts)
        windows = words.phrases(starts, starts + lengths[item_idx])
        yield pa.record_batch(
            {"item_id": items["item_id"].take(item_idx), "window": windows}
        )


def _hash_phrases(phrases: pa.Array) -> pa.Array:
    words = WordBatch.of(phrases, ALPHANUMERIC_TABLE)
    word_hashes = words.hashes()
    hashes = np.zeros(len(phrases), np.uint64)
    for width in np.unique(words.counts).tolist():
        hashes[words.counts == width] = ngram_hashes(word_hashes, width)[
            words.bounds[:-1][words.counts == width]
        ]
    return pa.array(hashes.view(np.int64))


def _shingle_windows(
    windows: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Explode each window into distinct shingles, with their hash `token`, first `offset` and the overlap `needed`."""
    words = F.split("window", " ")
    n_distinct = F.size(F.array_distinct("shingles"))
    return (
        windows.withColumn("width", F.least(F.size(words), F.lit(shingle_words)))
        .withColumn("shingles", word_shingles(words, F.col("width")))
        .select(
            "*",
            n_distinct.alias("size"),
            F.explode(F.array_distinct("shingles")).alias("shingle"),
        )
        .select(
            "window",
            F.size(words).alias("length"),
            "width",
            "size",
            F.ceil(F.col("size") * min_percent / 100).alias("needed"),
            (F.array_position("shingles", F.col("shingle")) - 1).alias("offset"),
            make_text_udf(_hash_phrases, "long")("shingle").alias("token"),
        )
    )


@dataclass(frozen=True)
class _ShingleScanner:
    """Scans documents for `known` shingles. `reaches` maps each shingle width to its context radius in words."""

    reaches: dict[int, int]
    known: BloomFilter

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in iter_chunks(batches):
            words = WordBatch.of(docs["text"], ALPHANUMERIC_TABLE)
            word_hashes = words.hashes()
            tokens = np.concatenate(
                [
                    shingles(word_hashes, words.bounds, width)[0]
                    for width in self.reaches
                ]
            )
            tokens, counts = np.unique(
                tokens[self.known.may_hold(tokens)], return_counts=True
            )
            yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    def probe(self, prefix_filter: BloomFilter, texts: pa.Array) -> pa.Array:
        """Return each prefix token's position, its context, and the number of known shingles in that context."""
        words = WordBatch.of(texts, ALPHANUMERIC_TABLE)
        probes_by_width = []
        word_hashes = words.hashes()
        for width, radius in self.reaches.items():
            tokens, bounds = shingles(word_hashes, words.bounds, width)
            known_idx = np.flatnonzero(self.known.may_hold(tokens))
            prefix_idx = known_idx[prefix_filter.may_hold(tokens[known_idx])]
            text_idx = np.searchsorted(bounds, prefix_idx, "right") - 1
            first = np.maximum(prefix_idx - radius, bounds[text_idx])
            last = np.minimum(prefix_idx + radius, bounds[text_idx + 1] - 1)
            n_nearby = np.searchsorted(known_idx, last, "right") - np.searchsorted(
                known_idx, first
            )
            offsets = np.stack([prefix_idx, first, last + width]) - bounds[text_idx]
            probes_by_width.append(
                np.vstack(
                    [text_idx, tokens[prefix_idx].view(np.int64), n_nearby, offsets]
                )
            )
        columns = np.hstack(probes_by_width)
        text_idx, token, n_nearby, position, first, end = columns[
            :, np.argsort(columns[0], kind="stable")
        ].copy("C")
        context = words.phrases(
            words.bounds[text_idx] + first, words.bounds[text_idx] + end
        )
        probes = to_struct_array(
            token=token,
            position=position,
            nearby=n_nearby,
            first=first,
            context=context,
        )
        probe_bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return to_struct_array(
            n_words=words.counts, probes=to_lists(probes, probe_bounds)
        )


def _find_matching_spans(
    probes: DataFrame, prefixes: DataFrame, *, verbatim: bool
) -> DataFrame:
    """Join probes to window prefixes, verify the candidates, and return the (`row`, `window`, `span`) matches."""
    position, length, width, n_words, min_overlap = map(
        F.col, ("position", "length", "width", "n_words", "needed")
    )
    # A candidate span must cover the token and fit in the document; an exact match also fixes the token's offset.
    exact_start = [position - F.col("offset")] if verbatim else []
    min_start = F.greatest(position + width - length, F.lit(0), *exact_start)
    max_start = F.least(position, F.greatest(n_words - length, F.lit(0)), *exact_start)
    can_match = (
        (n_words - width + 1 >= min_overlap)
        & (F.col("nearby") >= min_overlap)
        & (min_start <= max_start)
    )

    start = F.col("start")
    candidate = F.col("stretch")
    window = F.split("window", " ")
    has_min_overlap = (
        F.size(
            F.array_intersect(
                word_shingles(candidate, width), word_shingles(window, width)
            )
        )
        >= min_overlap
    )
    return (
        lookup(probes, prefixes, "token", "inner")
        .filter(can_match)
        .withColumn("start", F.explode(F.sequence(min_start, max_start)))
        .withColumn(
            "stretch",
            F.slice(
                F.split("context", " "),
                (start - F.col("first") + 1).cast("int"),
                length,
            ),
        )
        .filter(
            has_min_overlap & (candidate == window) if verbatim else has_min_overlap
        )
        .select("row", "window", span(start, start + F.size(candidate)).alias("span"))
    )

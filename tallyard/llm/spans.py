"""Column expressions over a document's words and spans. A span is a half-open (`start`, `end`) range."""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. The stride doubles on each pass, which keeps long arrays cheap."""

    def scan_pass(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(arr: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr) + 1))), arr, scan_pass
        )

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them sorted by start."""

    def build_merged(starts: Column, max_ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(max_ends, i - 1))
        )
        merged_ends = F.filter(
            max_ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    def merge_sorted(sorted_spans: Column) -> Column:
        running_max = prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            sorted_spans["start"],
            lambda starts: let(
                running_max, lambda max_ends: build_merged(starts, max_ends)
            ),
        )

    return let(F.sort_array(spans), merge_sorted)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as (`start`, `end`, `value`), with offsets in code points."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        end_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.when(F.size(values) > 0, prefix_scan(end_deltas, add)).otherwise(
            F.array()
        )
        return F.zip_with(
            values,
            ends,
            lambda value, end: span(end - F.length(value), end).withField(
                "value", value
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge `spans`, given in code points, and replace each resulting range of `text` with `replacement`."""

    def decode_slice(utf32: Column, start: Column, end: Column) -> Column:
        # The decoder strips a leading byte-order mark, so prepend one to preserve any in the text itself.
        return F.decode(
            F.concat(
                F.lit(BOM_UTF32_BE),
                F.substring(utf32, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def rebuild_text(merged: Column) -> Column:
        starts = F.array_prepend(merged["end"], 0)
        ends = F.array_append(merged["start"], F.length(text))
        # UTF-32 uses four bytes per code point, so slicing does not have to scan the preceding text.
        segments = let(
            F.encode(text, "UTF-32"),
            lambda utf32: F.zip_with(
                starts, ends, lambda start, end: decode_slice(utf32, start, end)
            ),
        )
        return F.when(
            F.size(merged) > 0, F.array_join(segments, replacement)
        ).otherwise(text)

    return let(merge_spans(spans), rebuild_text)


def word_shingles(words: Column, width: Column | int) -> Column:
    """Return all shingles of `width` consecutive words, in order, as space-joined strings."""

    def build_shingles(arr: Column) -> Column:
        start_words = F.slice(arr, 1, F.greatest(F.size(arr) - width + 1, F.lit(0)))
        return F.transform(
            start_words, lambda _, i: F.array_join(F.slice(arr, i + 1, width), " ")
        )

    return let(words, build_shingles)

"""Find interchangeable suppliers with a set similarity join on their item portfolios."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.operators.joins import lookup
from tallyard.operators.pairs import JoinSide, tiled_join
from tallyard.operators.running import BlockedWindow
from tallyard.storage.scratch import materialize


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    """Check whether `count / total >= threshold` using exact integer arithmetic."""
    return count * threshold.denominator >= total * threshold.numerator


def _candidate_pairs(supplier_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate a superset of the similar pairs with PPJoin prefix and positional filtering (Xiao et al., 2008).

    With items sorted by ascending frequency, two similar portfolios must share an item in their
    prefixes. The most common items sort last, so they do not generate candidates.
    """
    # Minimum intersection size of a similar pair, as a fraction of the sum of its portfolio sizes.
    min_overlap = threshold / (1 + threshold)
    remaining = F.col("remaining")
    size = F.col("size")
    frequency_window = BlockedWindow(by=["supplier_id"], order=["sellers", "item_id"])
    item_frequencies = supplier_items.groupBy("item_id").agg(
        F.count("*").alias("sellers")
    )
    prefixes = materialize(
        frequency_window.sum_before(
            frequency_window.cut(lookup(supplier_items, item_frequencies, "item_id")),
            rarer=F.lit(1),
        )
        .select(
            "supplier_id", "item_id", size, (size - F.col("rarer")).alias("remaining")
        )
        .filter(_meets_threshold(remaining, threshold, size))
        .withColumn("fits_smaller", _meets_threshold(remaining, 2 * min_overlap, size))
    )
    group_sizes = (
        prefixes.groupBy("item_id")
        .agg(
            F.count_if("fits_smaller").alias("smaller_rows"),
            F.count("*").alias("larger_rows"),
        )
        .filter("smaller_rows > 0 AND larger_rows > 1")
    )
    sized_prefixes = lookup(prefixes, group_sizes, "item_id", "inner")

    def build_join_side(df: DataFrame, side: str) -> JoinSide:
        column_mapping = {
            "supplier_id": side,
            "size": f"{side}_size",
            "remaining": f"{side}_remaining",
        }
        return JoinSide(
            df.drop("fits_smaller").withColumnsRenamed(column_mapping),
            side,
            f"{side}_rows",
        )

    return (
        tiled_join(
            build_join_side(sized_prefixes.filter("fits_smaller"), "smaller"),
            build_join_side(sized_prefixes, "larger"),
            ["item_id"],
        )
        .filter("(smaller_size, smaller) < (larger_size, larger)")
        .withColumn("both_sizes", F.col("smaller_size") + F.col("larger_size"))
        .filter(
            _meets_threshold(
                F.least("smaller_remaining", "larger_remaining"),
                min_overlap,
                F.col("both_sizes"),
            )
        )
        .select("smaller", "larger", "smaller_size", "both_sizes")
        .distinct()
    )


def _expand_candidate_items(
    supplier_items: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Join each candidate pair to its smaller portfolio's items, tiling because either side can be large."""
    candidates = materialize(candidates)
    sizes = candidates.groupBy("smaller", "smaller_size").agg(
        F.count("*").alias("partners")
    )
    items = JoinSide(
        lookup(supplier_items.toDF("smaller", "item_id"), sizes, "smaller", "inner"),
        "item_id",
        "smaller_size",
    )
    pairs = JoinSide(
        lookup(candidates.drop("smaller_size"), sizes, "smaller"), "larger", "partners"
    )
    return tiled_join(items, pairs, ["smaller"])


def find_similar_portfolios(
    lines: DataFrame, threshold: Fraction = Fraction(1, 2), min_items: int = 5
) -> DataFrame:
    """Return all supplier pairs whose item sets have a Jaccard similarity of at least `threshold`."""
    supplier_items = materialize(
        lines.select("supplier_id", "item_id").dropna().distinct()
    )
    portfolio_sizes = (
        supplier_items.groupBy("supplier_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_items)
    )
    candidates = _candidate_pairs(
        lookup(supplier_items, portfolio_sizes, "supplier_id", "inner"), threshold
    )
    intersection_size = F.col("shared_items")
    union_size = F.col("both_sizes") - intersection_size
    return (
        # Semi-join the smaller portfolio's items to the larger one's to avoid collecting them into arrays.
        _expand_candidate_items(supplier_items, candidates)
        .join(supplier_items.toDF("larger", "item_id"), ["larger", "item_id"], "semi")
        .groupBy("smaller", "larger", "both_sizes")
        .agg(F.count("*").alias("shared_items"))
        .filter(_meets_threshold(intersection_size, threshold, union_size))
        .select(
            F.least("smaller", "larger").alias("supplier_a"),
            F.greatest("smaller", "larger").alias("supplier_b"),
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )

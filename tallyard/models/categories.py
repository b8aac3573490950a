"""Impute missing spend categories from item descriptions.

The classifier is naive Bayes over item name tokens and the unit of measure. Its parameters are
stored in a DataFrame and joined on the word, so the vocabulary can scale with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.functions.columns import stable_max_by
from tallyard.operators.joins import lookup
from tallyard.storage.scratch import materialize, materialize_with_metrics

# Jelinek-Mercer smoothing weight of a word's overall probability. A word scores the same in every
# category where it is unseen, so those (word, category) pairs do not need to be stored.
BACKGROUND_SHARE = 0.01

# Round scores to this precision so that floating-point summation order does not affect tie-breaking.
SCORE_DECIMALS = 6

_DESCRIPTION_COLUMNS = ["name", "uom"]


def _words() -> Column:
    """Explode a description into distinct tokens, skipping numbers (sizes and types common to all categories)."""
    unit_token = F.array_compact(F.array(F.concat(F.lit("unit "), "uom")))
    return F.explode(
        F.array_union(F.regexp_extract_all("name", F.lit(r"\p{L}+"), 0), unit_token)
    ).alias("word")


def impute_categories(lines: DataFrame) -> DataFrame:
    """Predict the most likely known category for each line that has an item name but no category.

    Descriptions are weighted by log line count so that a few common items do not dominate.
    Descriptions with only out-of-vocabulary tokens fall back to the most frequent category.
    """
    is_missing = F.isnull("category")
    # Keep unlabeled rows at line granularity; aggregate labeled rows by description and category.
    unlabeled_keys = [
        F.when(is_missing, F.col(column)).alias(column)
        for column in ("po_line_id", "item_name")
    ]
    descriptions = materialize(
        lines.dropna(subset="item_name")
        .groupBy(F.lower("item_name").alias("name"), "uom", "category", *unlabeled_keys)
        .agg(F.log1p(F.count("*")).alias("weight"))
    )
    labeled = descriptions.filter(~is_missing)
    unlabeled = descriptions.filter(is_missing)
    counts, metrics = materialize_with_metrics(
        labeled.select("category", "weight", _words())
        .groupBy("word", "category")
        .agg(F.sum("weight").alias("uses")),
        uses=F.sum("uses"),
    )
    word_frequencies = counts.groupBy("word").agg(
        (F.sum("uses") / F.lit(metrics["uses"])).alias("word_share")
    )
    category_totals = counts.groupBy("category").agg(
        F.sum("uses").alias("category_uses")
    )
    lift = F.col("uses") / F.col("category_uses") / F.col("word_share")
    word_scores = lookup(
        lookup(counts, word_frequencies, "word"), category_totals, "category"
    ).select(
        "word",
        "category",
        "category_uses",
        F.log1p(lift * (1 / BACKGROUND_SHARE - 1)).alias("evidence"),
    )
    predictions = (
        lookup(
            unlabeled.select(*_DESCRIPTION_COLUMNS).distinct().select("*", _words()),
            word_scores,
            "word",
            "inner",
        )
        .groupBy(*_DESCRIPTION_COLUMNS, "category")
        .agg(
            F.round(
                F.sum("evidence") + F.log(F.max("category_uses")), SCORE_DECIMALS
            ).alias("score")
        )
        .groupBy(*_DESCRIPTION_COLUMNS)
        .agg(stable_max_by("category", "score").alias("likeliest"))
    )
    fallback_category = category_totals.agg(
        stable_max_by("category", F.round("category_uses", SCORE_DECIMALS))
    ).scalar()
    return lookup(
        unlabeled, predictions, _DESCRIPTION_COLUMNS, match_nulls=True
    ).select(
        "po_line_id",
        "item_name",
        F.coalesce("likeliest", fallback_category).alias("predicted_category"),
    )

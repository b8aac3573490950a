"""Regression on target-encoded keys and a few numeric features.

Supplier and category have too high a cardinality for one coefficient per value. They are target
encoded instead: each is replaced by its historical mean outcome, shrunk towards the global mean
when it has few rows. The model therefore has about a dozen coefficients regardless of table size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyard.functions.measures import coalesce_zero
from tallyard.operators.joins import lookup
from tallyard.storage.scratch import materialize_with_metrics, release

# Training rows use out-of-fold target encodings to prevent target leakage.
NUM_FOLDS = 10

# Smoothing strength of each target encoding, in pseudo-observations at the global mean.
PRIOR_ROWS = {"supplier_id": 15, "category": 100}

# Half-life of an outcome's weight in the time-decayed target encoding.
HALF_LIFE_DAYS = 120

# Ridge penalty, in equivalent rows. It stabilises the fit when a feature is constant or perfectly separates outcomes.
L2_PENALTY = 1.0


def _compute_target_encodings(df: DataFrame, key: str, global_mean: float) -> DataFrame:
    """Return smoothed out-of-fold mean outcomes per key and fold: `<key>_usual` and time-decayed `<key>_recent`."""
    weight = F.col("weight")
    decayed_weight = weight * F.pow(0.5, F.col("age_days") / HALF_LIFE_DAYS)
    sums = {
        "rows": F.sum(weight),
        "total": F.sum(weight * F.col("outcome")),
        "recent_rows": F.sum(decayed_weight),
        "recent_total": F.sum(decayed_weight * F.col("outcome")),
    }
    prior_rows = PRIOR_ROWS[key]
    smoothed_mean = (F.col("total") + prior_rows * global_mean) / (
        F.col("rows") + prior_rows
    )
    decayed_mean = (F.col("recent_total") + smoothed_mean * prior_rows) / (
        F.col("recent_rows") + prior_rows
    )
    return (
        df.groupBy(key, "fold")
        .agg(*(coalesce_zero(value).alias(name) for name, value in sums.items()))
        .withColumns(
            {
                name: F.sum(name).over(Window.partitionBy(key)) - F.col(name)
                for name in sums
            }
        )
        .select(
            key,
            "fold",
            smoothed_mean.alias(f"{key}_usual"),
            decayed_mean.alias(f"{key}_recent"),
        )
    )


def predict_outcome(
    df: DataFrame,
    features: Mapping[str, Column],
    id_cols: Sequence[str],
    family: Literal["binomial", "gaussian"],
    weight: Column | float = 1.0,
) -> DataFrame:
    """Train on rows with a non-null `outcome`, and return `id_cols` and a `prediction` for the remaining rows.

    `id_cols` must uniquely identify a row. `df` also needs `supplier_id`, `category` and the outcome's `age_days`.
    `weight` is the sample weight. With fewer training rows, regularisation keeps predictions closer to the mean.
    """
    is_labelled = F.isnotnull("outcome")
    # Unlabelled rows get a separate fold so that their target encodings use all training rows.
    fold = F.when(is_labelled, F.pmod(F.xxhash64(*id_cols), NUM_FOLDS)).otherwise(
        NUM_FOLDS
    )
    training_cols = {
        "fold": fold,
        "outcome": F.col("outcome").cast("double"),
        "weight": F.when(is_labelled, weight),
    }
    base_df, label_stats = materialize_with_metrics(
        df.withColumns(features | training_cols).select(
            *dict.fromkeys([*id_cols, *PRIOR_ROWS]),
            *features,
            *training_cols,
            "age_days",
        ),
        rows=F.count("outcome"),
        average=coalesce_zero(
            F.sum(F.col("weight") * F.col("outcome")) / F.sum("weight")
        ),
        variance=F.var_pop("outcome"),
    )
    # If the outcome or all features are constant, the mean is the exact fit.
    baseline_df = base_df.filter(~is_labelled).select(
        *id_cols, F.lit(label_stats["average"]).alias("prediction")
    )
    if not label_stats["variance"]:
        return baseline_df

    def apply_link(mean_col: str) -> Column:
        return (
            F.log(F.col(mean_col) / (1 - F.col(mean_col)))
            if family == "binomial"
            else F.col(mean_col)
        )

    encoded_df = base_df
    for key in PRIOR_ROWS:
        encoded_df = lookup(
            encoded_df,
            _compute_target_encodings(base_df, key, label_stats["average"]),
            [key, "fold"],
            match_nulls=True,
        )
    encodings = {
        "supplier_level": apply_link("supplier_id_usual"),
        "supplier_drift": apply_link("supplier_id_recent")
        - apply_link("supplier_id_usual"),
        "category_level": apply_link("category_usual"),
    }
    stddev_exprs = {
        name: F.stddev_pop(F.when(is_labelled, F.col(name)))
        for name in (*encodings, *features)
    }
    encoded_df, stddevs = materialize_with_metrics(
        encoded_df.withColumns(encodings).select(
            *id_cols, *training_cols, *stddev_exprs
        ),
        **stddev_exprs,
    )
    # Drop constant features: the solver would treat their floating-point noise as variance and stall.
    if not (feature_cols := [name for name in stddev_exprs if stddevs[name] > 1e-6]):
        return baseline_df
    release(base_df)
    estimator = GeneralizedLinearRegression(
        family=family,
        labelCol="outcome",
        weightCol="weight",
        regParam=L2_PENALTY / label_stats["rows"],
        tol=1e-3,
    )
    model = estimator.fit(
        encoded_df.filter(is_labelled).withColumn(
            "features", array_to_vector(F.array(*feature_cols))
        )
    )
    score = sum(
        (
            F.col(name) * coef
            for name, coef in zip(feature_cols, model.coefficients.tolist())
        ),
        model.intercept,
    )
    prediction = 1 / (1 + F.exp(-score)) if family == "binomial" else score
    return encoded_df.filter(~is_labelled).select(
        *id_cols, prediction.alias("prediction")
    )

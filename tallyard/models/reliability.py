"""Supplier reliability scoring and segmentation based on delivery performance."""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyard.reports.delays import with_delay
from tallyard.storage.concurrency import run_concurrently
from tallyard.storage.scratch import materialize, materialize_with_metrics

SEGMENT_FEATURES = ("late_share", "reject_share", "no_contract_share")

# Number of distinct (lines_total, lines_delayed) pairs per task when fitting the mixture.
COUNT_ROWS_PER_TASK = 1_000_000


class BinomialMixture(NamedTuple):
    """Two-component binomial mixture: the share of unreliable suppliers and each component's late-line rate."""

    unreliable_share: float = 0.2
    unreliable_rate: float = 0.10
    reliable_rate: float = 0.01

    @property
    def log_odds(self) -> Column:
        """The posterior log odds that a supplier is unreliable, given `lines_delayed` and `lines_total`."""
        prior_log_odds = math.log(self.unreliable_share / (1 - self.unreliable_share))
        late_log_ratio = math.log(self.unreliable_rate / self.reliable_rate)
        on_time_log_ratio = math.log(
            (1 - self.unreliable_rate) / (1 - self.reliable_rate)
        )
        late_count = F.col("lines_delayed")
        return (
            late_count * late_log_ratio
            + (F.col("lines_total") - late_count) * on_time_log_ratio
            + prior_log_odds
        )

    def refitted(self, histogram: DataFrame) -> BinomialMixture:
        """Return the mixture after one expectation-maximisation step. Each row represents `count` suppliers."""
        posteriors = histogram.withColumn("bad", 1 / (1 + F.exp(-self.log_odds)))
        return BinomialMixture(
            *posteriors.selectExpr(
                "(sum(count * bad) + 1) / (sum(count) + 2)",
                "(sum(count * bad * lines_delayed) + 1) / (sum(count * bad * lines_total) + 2)",
                "(sum(count * (1 - bad) * lines_delayed) + 1) / (sum(count * (1 - bad) * lines_total) + 2)",
            ).first()
        )


def with_outcomes(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add the non-null flags `is_delivered`, `is_late` and `has_rejects` to each order line."""
    receipt_summary = receipts.groupBy("po_line_id").agg(
        F.lit(True).alias("is_delivered"),
        F.max("receipt_date").alias("last_receipt_date"),
        F.bool_or(F.col("qty_rejected") > 0).alias("has_rejects"),
    )
    return (
        lines.join(receipt_summary, "po_line_id", "left")
        .withColumn(
            "is_late", F.col("last_receipt_date") > F.col("promised_delivery_date")
        )
        .fillna(False, ["is_delivered", "is_late", "has_rejects"])
    )


def score_supplier_unreliability(
    lines: DataFrame,
    receipts: DataFrame,
    initial_mixture: BinomialMixture = BinomialMixture(),
    iterations: int = 20,
) -> DataFrame:
    """Return each supplier's log odds of belonging to the mixture component with the higher late rate.

    Fits a two-component binomial mixture from `initial_mixture`, so one late line in three is weaker
    evidence than thirty in ninety. Suppliers with identical counts are aggregated before iterating.
    """
    supplier_counts = materialize(
        with_delay(lines.dropna(subset="supplier_id"), receipts)
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("lines_total"),
            F.count_if(F.col("delay_days") > 0).alias("lines_delayed"),
        )
    )
    histogram, metrics = materialize_with_metrics(
        supplier_counts.groupBy("lines_total", "lines_delayed").count(),
        rows=F.count("*"),
    )
    mixture = initial_mixture
    if metrics["rows"]:
        histogram = histogram.coalesce(math.ceil(metrics["rows"] / COUNT_ROWS_PER_TASK))
        for _ in range(iterations):
            mixture = mixture.refitted(histogram)
    return supplier_counts.withColumn("log_odds", mixture.log_odds).withColumn(
        "is_unreliable", F.col("log_odds") > 0
    )


def cluster_suppliers(
    lines: DataFrame,
    receipts: DataFrame,
    num_clusters: int = 4,
    min_lines: int = 10,
    num_inits: int = 3,
) -> DataFrame:
    """Cluster suppliers by the shares of their delivered lines that were late, rejected and off contract.

    Features are scaled to unit variance. K-means can hit a local optimum, so the best of `num_inits` runs is used.
    """
    flags = (F.col("is_late"), F.col("has_rejects"), F.isnull("contract_id"))
    shares_df, stddevs = materialize_with_metrics(
        with_outcomes(lines.dropna(subset="supplier_id"), receipts)
        .filter("is_delivered")
        .groupBy("supplier_id")
        .agg(
            F.count("*").alias("lines"),
            *(
                F.avg(flag.cast("int")).alias(name)
                for flag, name in zip(flags, SEGMENT_FEATURES)
            ),
        )
        .filter(F.col("lines") >= min_lines)
        .drop("lines"),
        **{
            feature: F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
            for feature in SEGMENT_FEATURES
        },
    )
    scaled_features = [
        F.col(feature) / stddev for feature, stddev in stddevs.items() if stddev
    ]
    if not scaled_features:
        return shares_df.withColumn("segment", F.lit(0))
    features_df = shares_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    fit_jobs = {
        seed: partial(
            KMeans(k=num_clusters, seed=seed, maxIter=100, predictionCol="segment").fit,
            features_df,
        )
        for seed in range(num_inits)
    }
    best_model = min(
        run_concurrently(lines.sparkSession, fit_jobs).values(),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")

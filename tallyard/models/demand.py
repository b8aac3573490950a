"""Forecast the weekly number of order lines per category.

Per-category counts are too noisy to estimate annual seasonality, so it is pooled across categories.
A week's forecast is the smoothed total for the same week last year, multiplied by the ratio of the
category's recent line count to the total for those same weeks last year. This ratio captures both
the category's share and year-over-year growth. When prior-year data is sparse or missing, the
forecast shrinks toward the category's recent average.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.functions.measures import coalesce_zero, sum_if
from tallyard.storage.scratch import materialize

WEEKS_PER_YEAR = 52

# Lookback windows for the year-over-year level and the recent average, respectively.
LEVEL_WEEKS = 26
AVERAGE_WEEKS = 13

# Half-width of the centered window used to smooth prior-year totals.
SMOOTHING_WEEKS = 3

# Prior-year weekly line count at which the seasonal forecast and the recent average have equal weight.
SEASONALITY_PRIOR_LINES = 100


def _estimate_seasonality(
    weekly_totals: Mapping[int, int], horizon: int
) -> tuple[list[float], float]:
    """Return weekly seasonal factors relative to the `LEVEL_WEEKS` total, and their blend weight in [0, 1].

    `weekly_totals` maps week offsets (0 is the first forecast week) to line counts across all categories.
    Empty prior-year weeks, such as those before the data starts, lower the weight instead of inflating growth.
    """
    prior_year_totals = [
        weekly_totals.get(week - WEEKS_PER_YEAR, 0) for week in range(-LEVEL_WEEKS, 0)
    ]
    if not any(prior_year_totals):
        return [0.0] * horizon, 0.0

    def trimmed_mean(week: int) -> float:
        window_totals = sorted(
            weekly_totals.get(week + offset, 0)
            for offset in range(-SMOOTHING_WEEKS, SMOOTHING_WEEKS + 1)
        )
        return fmean(window_totals[1:-1])

    coverage = fmean(map(bool, prior_year_totals))
    seasonal_weight = (
        coverage
        * fmean(prior_year_totals)
        / (fmean(prior_year_totals) + SEASONALITY_PRIOR_LINES)
    )
    return [
        trimmed_mean(week - WEEKS_PER_YEAR) * coverage / sum(prior_year_totals)
        for week in range(horizon)
    ], seasonal_weight


def forecast_category_demand(
    lines: DataFrame, first_week: date, horizon: int = 13
) -> DataFrame:
    """Forecast `horizon` weeks starting on `first_week` (a Monday) from earlier lines, and include actual counts."""
    if first_week.weekday() != 0 or not 0 < horizon < WEEKS_PER_YEAR - SMOOTHING_WEEKS:
        raise ValueError("a forecast starts on a Monday and covers less than a year")
    week = F.col("week")
    weekly_counts = materialize(
        lines.dropna(subset=["category", "po_date"])
        .groupBy(
            "category",
            F.floor(F.datediff("po_date", F.lit(first_week)) / 7)
            .cast("int")
            .alias("week"),
        )
        .agg(F.count("*").alias("lines"))
    )
    history = weekly_counts.filter(week < 0)
    weekly_totals = (
        history.filter(week >= -WEEKS_PER_YEAR - LEVEL_WEEKS).groupBy(week).sum("lines")
    )
    seasonal_factors, seasonal_weight = _estimate_seasonality(
        dict(weekly_totals.collect()), horizon
    )
    forecast = F.col("level") * F.col("pattern") * seasonal_weight + F.col(
        "average"
    ) * (1 - seasonal_weight)
    return (
        history.groupBy("category")
        .agg(
            sum_if(week >= -LEVEL_WEEKS, "lines").alias("level"),
            (sum_if(week >= -AVERAGE_WEEKS, "lines") / AVERAGE_WEEKS).alias("average"),
        )
        .select("*", F.posexplode(F.lit(seasonal_factors)).alias("week", "pattern"))
        .join(weekly_counts, ["category", "week"], "left")
        .select(
            "category",
            F.date_add(F.lit(first_week), week * 7).alias("week_start"),
            coalesce_zero("lines").alias("actual_lines"),
            forecast.alias("forecast_lines"),
        )
    )

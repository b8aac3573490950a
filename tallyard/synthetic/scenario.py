"""Configuration and ID generation helpers shared by all synthetic tables."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName, as_column
from tallyard.functions.draws import RowRandomGenerator
from tallyard.operators.expansion import task_count

# Running counts use many small blocks to balance work across tasks, capped at `MAX_BLOCKS`.
MIN_BLOCK_ROWS = 2_000
MAX_BLOCKS = 200_000


@dataclass(frozen=True)
class Scenario:
    """Data generation settings. The history covers `months` 30-day months ending on `as_of`."""

    seed: int = 42
    as_of: date = date(2025, 12, 31)
    months: int = 24

    @property
    def today(self) -> Column:
        return F.lit(self.as_of)

    def draws(self, namespace: str, *key_columns: str) -> RowRandomGenerator:
        return RowRandomGenerator(self.seed, namespace, key_columns)

    def past_day(
        self, rng: RowRandomGenerator, label: str, min_age_days: int = 0
    ) -> Column:
        """Sample a date uniformly from the history, at least `min_age_days` old if the history is long enough."""
        history_days = 30 * self.months
        return F.date_sub(
            self.today,
            rng.integer(label, min(min_age_days, history_days), history_days),
        )


DEFAULT_SCENARIO = Scenario()


def generate_sequence(spark: SparkSession, count: int) -> DataFrame:
    """Return a DataFrame with a single column `n` ranging from 1 to `count`."""
    return spark.range(1, count + 1, numPartitions=task_count(spark, count)).toDF("n")


def block_id_for(sequence_column: str, count: int) -> Column:
    """Return each row's `BlockedWindow` block ID, given a `sequence_column` ranging from 1 to `count`."""
    return F.floor(
        F.col(sequence_column) / max(MIN_BLOCK_ROWS, math.ceil(count / MAX_BLOCKS))
    )


def format_serial_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Format an ID such as `SUP-00042`, zero-padded to `width` digits. Longer numbers are not truncated."""
    digits = as_column(number).cast("string")
    return F.concat(
        F.lit(f"{prefix}-"),
        F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0"),
    )

"""Deterministic random values.

Each value is derived from a hash of the seed, a label and the row key. Unlike `rand`, it does not
depend on partitioning or row order, so results are the same across task retries and cluster sizes.
Values with different labels are independent; reusing a label returns the same value.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowRandomGenerator:
    """Per-row random generator namespaced by `subject`. The `identity` columns uniquely identify a row."""

    seed: int
    subject: str
    identity: tuple[str, ...]

    def ticket(self, label: str) -> Column:
        """Return a uniform 64-bit integer, suitable as a random sort key."""
        return F.xxhash64(F.lit(f"{self.seed}/{self.subject}/{label}"), *self.identity)

    def fraction(self, label: str) -> Column:
        """Return a uniform double in the open interval (0, 1)."""
        return (F.shiftrightunsigned(self.ticket(label), 12) + 0.5) * 2.0**-52

    def uniform(self, label: str, low: float | Column, high: float | Column) -> Column:
        """Return a uniform double between `low` and `high`."""
        return self.fraction(label) * (high - low) + low

    def below(self, label: str, upper_bound: int | Column) -> Column:
        """Return a uniform bigint from 0 (inclusive) to `upper_bound` (exclusive)."""
        return F.pmod(self.ticket(label), F.lit(upper_bound))

    def integer(self, label: str, low: int | Column, high: int | Column) -> Column:
        """Return a uniform int between `low` and `high`, inclusive."""
        return (self.below(label, high - low + 1) + low).cast("int")

    def chance(self, label: str, probability: float | Column) -> Column:
        """Return true with the given probability."""
        return self.fraction(label) < probability

    def one_of(self, label: str, values: Sequence[str | int | Column]) -> Column:
        """Sample one of `values` uniformly."""
        return F.get(F.lit(list(values)), self.below(label, len(values)).cast("int"))

    def mixture(
        self, label: str, values: Sequence[str | int | Column], weights: Sequence[int]
    ) -> Column:
        """Sample one of `values` with probability proportional to its weight."""
        sample = self.below(label, sum(weights))
        return F.coalesce(
            *(
                F.when(sample < threshold, value)
                for value, threshold in zip(values, accumulate(weights))
            )
        )

    def weighted(self, label: str, weights: Mapping[str | int, int]) -> Column:
        """Sample a key of `weights` with probability proportional to its weight."""
        return self.mixture(label, list(weights), list(weights.values()))

    def digits(self, label: str, length: int) -> Column:
        """Return a zero-padded string of `length` random digits (at most 15)."""
        return F.lpad(self.below(label, 10**length).cast("string"), length, "0")

    def pareto(self, label: str, shape: float) -> Column:
        """Sample from a Pareto distribution with minimum 1."""
        return F.pow(self.fraction(label), -1 / shape)

    def log_normal(
        self, label: str, mu: float | Column, sigma: float | Column
    ) -> Column:
        """Sample from a log-normal distribution using the Box-Muller transform."""
        radius = F.sqrt(F.log(self.fraction(f"{label} radius")) * -2)
        return F.exp(
            radius * F.cos(self.fraction(f"{label} angle") * math.tau) * sigma + mu
        )

"""Deterministic random values derived from a row's key, independent of partitioning.

``F.rand(seed)`` returns different values when partitioning changes. These expressions hash the seed,
a name and the row key instead, so results are reproducible across task retries and clusters.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    floor,
    get,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class RowRandomGenerator:
    """Random generator keyed by the ``identity`` columns. Each ``name`` gives an independent sample."""

    seed: int
    identity: Sequence[Column]

    def uniform(self, name: str) -> Column:
        """Return a uniformly distributed value in [0, 1)."""
        hash_value = xxhash64(lit(self.seed), lit(name), *self.identity)
        return shiftrightunsigned(hash_value, 64 - _DOUBLE_BITS) / float(
            2**_DOUBLE_BITS
        )

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return floor(self.uniform(name) * (high - low + 1)) + low

    def normal(self, name: str, mean: float, stddev: float) -> Column:
        """Return a normally distributed value using the Box-Muller transform."""
        radius = sqrt(-2 * log(1 - self.uniform(f"{name} radius")))
        return mean + stddev * radius * cos(math.tau * self.uniform(f"{name} angle"))

    def choice(self, name: str, values: Sequence[str]) -> Column:
        """Sample one of ``values`` with equal probability."""
        return get(
            lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )

    def weighted_choice(self, name: str, probabilities: Mapping[str, float]) -> Column:
        """Sample a key from ``probabilities``, weighted by its value. The values must sum to 1."""
        sample = self.uniform(name)
        *values, last_value = probabilities
        thresholds = accumulate(probabilities.values())
        branches = (
            when(sample < threshold, value)
            for value, threshold in zip(values, thresholds)
        )
        return coalesce(*branches, lit(last_value))

"""Deterministic random sampling based on a seed, a row key and a draw name.

`rand(seed)` depends on partitioning, so its output varies between clusters. Hashing the key gives
each row the same values across runs and task retries, regardless of the other rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions.constants import constant

DEFAULT_SEED = 42


@dataclass(frozen=True)
class RandomDraws:
    """Sampler for rows identified by the `key` column. Differently named draws are independent."""

    key: str
    seed: int = DEFAULT_SEED

    def unit(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self.seed}:{name}"), self.key), 12
        )
        return (bits + 0.5) / 2.0**52

    def uniform(self, name: str, low: Column | float, high: Column | float) -> Column:
        """Sample uniformly between `low` and `high`."""
        return self.unit(name) * (high - low) + low

    def integer(self, name: str, low: int, high: Column | int) -> Column:
        """Sample an integer uniformly between `low` and `high`, inclusive."""
        return (F.floor(self.unit(name) * (high - low + 1)) + low).cast("int")

    def chance(self, name: str, probability: float) -> Column:
        """Sample a boolean that is true with the given probability."""
        return self.unit(name) < probability

    def normal(self, name: str, mean: Column | float, stddev: Column | float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(F.log(self.unit(f"{name}:radius")) * -2)
        return radius * F.cos(self.unit(f"{name}:angle") * math.tau) * stddev + mean

    def element(self, name: str, choices: Column | str) -> Column:
        """Sample an array element uniformly, or return null for an empty array."""
        return F.get(choices, self.integer(name, 0, F.array_size(choices) - 1))

    def weighted(self, name: str, weights: Mapping[str, float]) -> Column:
        """Sample a key from `weights` with probability proportional to its weight."""
        cum_weights = list(accumulate(weights.values()))
        sample = self.unit(name)
        return F.coalesce(
            *(
                F.when(sample < bound / cum_weights[-1], value)
                for value, bound in zip(weights, cum_weights)
            )
        )

    def poisson(self, name: str, means: Sequence[float], mean_index: Column) -> Column:
        """Sample from a Poisson distribution with mean `means[mean_index]` by inverting its CDF."""
        cdfs = [poisson_cdf(mean) for mean in means]
        cdf = F.get(constant(cdfs, "array<array<double>>"), mean_index)
        sample = self.unit(name)
        strides = [
            2**power for power in reversed(range(max(map(len, cdfs)).bit_length()))
        ]

        def bisect(count: Column, stride: Column) -> Column:
            return F.when(
                F.get(cdf, count + stride - 1) < sample, count + stride
            ).otherwise(count)

        return F.aggregate(F.lit(strides), F.lit(0), bisect)


def poisson_cdf(mean: float) -> list[float]:
    """Return P(X <= k) for k = 0, 1, ..., until the tail probability is below double precision."""
    counts = range(math.ceil(mean + 9 * math.sqrt(mean) + 10))
    pmf = [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in counts]
    return list(accumulate(pmf))

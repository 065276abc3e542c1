"""Exact percentiles of monetary amounts, for groups of any size.

No group is sorted or collected in a single task. The first pass builds a fine-grained histogram per
group to locate the bucket containing each target rank. The second pass counts the occurrences of
each distinct amount in those buckets only.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.joins import skew_safe_join, with_size_stats

_BUCKETS_PER_DOUBLING = 32


def _band(amount_col: str) -> Column:
    """Return a monotonic log-scale bucket index. All monetary amounts fit in 3,500 buckets."""
    log2_amount = F.log2(F.abs(amount_col).cast("double") + 1)
    return (F.signum(amount_col) * log2_amount * _BUCKETS_PER_DOUBLING).cast("int")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    percentiles: Mapping[str, int],
    min_rows: int = 1,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the count `n` and each named percentile for groups with at least `min_rows` rows.

    Uses the nearest-rank method: the amount at rank ceil(n * percent / 100) in ascending order,
    without interpolation. Percentile 0 is the minimum and 100 the maximum. `weight_col` names an
    optional column of frequency weights.
    """
    weighted = df.select(
        *keys,
        amount_col,
        (F.col(weight_col) if weight_col else F.lit(1)).alias("_times"),
    )
    bucketed = weighted.dropna().withColumn("_band", _band(amount_col))
    weighted_count = F.sum("_times")

    group_window = Window.partitionBy(*keys)
    histogram = bucketed.groupBy(*keys, "_band").agg(weighted_count.alias("count"))
    histogram = histogram.withColumns(
        {
            "n": F.sum("count").over(group_window),
            "_below": F.sum("count").over(group_window.orderBy("_band"))
            - F.col("count"),
        }
    )
    target_ranks = {
        name: F.expr(f"greatest((n * {percent} + 99) div 100, 1)")
        for name, percent in percentiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (rank - F.col("_below")).between(1, F.col("count"))

    has_target_rank = F.array_contains(
        F.array(*map(contains_rank, target_ranks.values())), True
    )
    target_buckets = histogram.filter((F.col("n") >= min_rows) & has_target_rank).drop(
        "count"
    )

    value_counts = skew_safe_join(
        bucketed, with_size_stats(target_buckets), [*keys, "_band"]
    )
    value_counts = value_counts.groupBy(*keys, "_band", "n", "_below", amount_col).agg(
        weighted_count.alias("count")
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_band").orderBy(amount_col)
    )
    value_counts = value_counts.withColumn(
        "_below", F.col("_below") + running_count - F.col("count")
    )
    percentile_aggs = [
        F.max(F.when(contains_rank(rank), F.col(amount_col))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return value_counts.groupBy(*keys, "n").agg(*percentile_aggs)

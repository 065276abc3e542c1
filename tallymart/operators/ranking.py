"""Distributed row numbering, running totals and top-k.

An unpartitioned window would move the whole table into one task. These operators use range
partitioning instead, and collect only one summary row per shuffle partition.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.constants import constant
from tallymart.sources.scratch import stage

SortOrder = Sequence[Column | str]

_TOP_K_BUCKETS = 256


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort `df`. `_serial` is consecutive within each partition (`_range`).

    Partition bounds are sampled, so the result is staged to keep them consistent for every reader
    and for retries after executor loss.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return stage(partitioned.withColumns(position_cols))


def number_rows(
    df: DataFrame,
    order_by: SortOrder,
    name: str,
    within: str | None = None,
    first: int = 1,
) -> DataFrame:
    """Add consecutive row numbers as column `name`, ordered by `order_by` and starting at `first`.

    `within` names a low-cardinality string column. Numbering restarts for each of its values.
    """
    group_col = F.col(within) if within else F.lit("")
    partitioned = _range_partition_and_sort(
        df, [within, *order_by] if within else order_by
    )
    partition_stats = (
        partitioned.groupBy(group_col, "_range")
        .agg(F.min("_serial"), F.count("*"))
        .collect()
    )

    num_partitions = max((row["_range"] for row in partition_stats), default=0) + 1
    offsets = defaultdict(lambda: [None] * num_partitions)
    running_counts = Counter()
    for group, partition_id, first_serial, row_count in sorted(partition_stats):
        offsets[group][partition_id] = first + running_counts[group] - first_serial
        running_counts[group] += row_count
    offset = constant(offsets, "map<string, array<bigint>>")[group_col][F.col("_range")]
    return partitioned.select(*df.columns, (F.col("_serial") + offset).alias(name))


def running_totals(df: DataFrame, order_by: SortOrder, **amounts: Column) -> DataFrame:
    """Add an inclusive cumulative sum of each named amount, ordered by `order_by`."""
    partitioned = _range_partition_and_sort(df, order_by)
    sums = partitioned.groupBy("_range").agg(
        *(F.sum(x).alias(name) for name, x in amounts.items())
    )
    sums_by_partition = {row["_range"]: row.asDict() for row in sums.collect()}
    summaries = [
        sums_by_partition.get(index, {})
        for index in range(max(sums_by_partition, default=0))
    ]

    def cumulative_sum(name: str, amount: Column) -> Column:
        prefix_sums = list(
            accumulate((summary.get(name) or 0 for summary in summaries), initial=0)
        )
        offsets = constant(
            prefix_sums, f"array<{sums.schema[name].dataType.simpleString()}>"
        )
        local_sum = F.sum(amount).over(Window.partitionBy("_range").orderBy("_serial"))
        return (offsets[F.col("_range")] + local_sum).alias(name)

    return partitioned.select(
        *df.columns, *(cumulative_sum(*item) for item in amounts.items())
    )


def top_k(
    df: DataFrame, within: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top `k` rows per group, ranked in `sort_order`. `order_by` must break all ties.

    Each task keeps its local top `k`, these are merged into a fixed number of buckets, and only
    each bucket's top `k` are shuffled to one task for the final ranking.
    """
    bucket_window = Window.partitionBy(*within, "_lane").orderBy(*order_by)
    candidates = (
        df.withColumn("_lane", F.spark_partition_id() % _TOP_K_BUCKETS)
        .withColumn("_place", F.row_number().over(bucket_window))
        .filter(F.col("_place") <= k)
        .drop("_lane", "_place")
    )
    return with_sort_order(candidates, order_by, within).filter(
        F.col("sort_order") <= k
    )


def with_sort_order(
    df: DataFrame, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add `sort_order` to a small result, such as a report with one row per month or member."""
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("sort_order", row_number)

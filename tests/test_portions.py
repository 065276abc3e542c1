"""Test repartitioning and full-row deduplication with a bounded row count per task."""

import pytest
from pyspark.sql import functions as F

from tallymart.operators import portions
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize("count", [4_000, 24_000])
def test_partition_size_stays_bounded_as_row_count_grows(spark, monkeypatch, count):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 500)
    shuffled = portions.in_portions(spark.range(count), "id")
    sizes = [
        size
        for _, size in collect_rows(shuffled.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(sizes) == count and max(sizes) < 600


def test_deduplicate_keeps_distinct_rows_with_same_or_null_key(spark):
    distinct_rows = [(1, "a"), (1, "b"), (2, "a"), (None, "a"), (None, None)]
    df = spark.createDataFrame(distinct_rows * 2, "id bigint, value string")
    assert_same_rows(portions.deduplicate_rows(df, "id"), distinct_rows)


def test_heavily_duplicated_row_does_not_skew_partitions(spark, monkeypatch):
    row_counts = []
    original_in_portions = portions.in_portions

    def spy_in_portions(df, key):
        row_counts.append(df.count())
        return original_in_portions(df, key)

    monkeypatch.setattr(portions, "in_portions", spy_in_portions)
    skewed_df = spark.range(20_000).select(F.least("id", F.lit(100)).alias("id"))
    assert_same_rows(
        portions.deduplicate_rows(skewed_df, "id"), [(n,) for n in range(101)]
    )
    assert row_counts == [100]

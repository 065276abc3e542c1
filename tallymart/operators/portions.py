"""Repartition and deduplicate rows by a high-cardinality key, with bounded partition sizes.

Spark partially aggregates rows before a shuffle, using a hash table or a sort. When keys rarely
repeat, this saves nothing, and each task buffers its entire input partition uncompressed.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import has_hot_key

# About 60 MB of orders in memory.
ROWS_PER_TASK = 250_000


def in_portions(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the number of partitions with the row count.

    A later aggregation or window on those keys needs no extra shuffle. Triggers an eager count.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(math.ceil(rows.count() / ROWS_PER_TASK), parallelism), *keys
    )


def deduplicate_rows(rows: DataFrame, key: str) -> DataFrame:
    """Remove exact duplicate rows. `key` is a high-cardinality column to partition by.

    Hot keys are deduplicated map-side, so their duplicates are not all shuffled to one task.
    """
    is_hot = has_hot_key(rows, key)
    return (
        in_portions(rows.filter(~is_hot), key)
        .distinct()
        .union(rows.filter(is_hot).distinct())
    )

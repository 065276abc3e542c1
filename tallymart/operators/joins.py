"""Skew-safe joins to lookup tables of any size.

The date, region, channel, segment and category dimensions use plain joins, which Spark broadcasts
automatically based on their size. `skew_safe_join` is for tables that grow with the data, such as
the product dimension.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.sources.scratch import stage

# Minimum fraction of rows that makes a key hot, so there are at most 1 / HOT_KEY_THRESHOLD of them.
HOT_KEY_THRESHOLD = 0.001
_SAMPLE_FRACTION = 0.01
# Every key has a large share of a small sample, so hot keys must also reach this count.
_MIN_SAMPLE_COUNT = 3
_MAX_SALTS = 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def with_size_stats(df: DataFrame) -> DataFrame:
    """Return `df` with a size estimate that is reliable for join planning.

    The planner assumes an aggregate is as large as its input, and would shuffle every order to join
    to a small aggregate. `df` is staged unless its estimate already fits the broadcast threshold.
    """
    return df if fits_broadcast(df) else stage(df)


def _hot_hashes(rows: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of keys that account for a large share of the rows.

    Key frequencies are estimated from a sample. They only affect how a join is partitioned, never
    its result.
    """
    sample = rows.select(key_hash.alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    counts = (
        sample.rollup("key").count().orderBy(F.desc("count"), F.asc_nulls_first("key"))
    )
    top_counts = counts.take(round(1 / HOT_KEY_THRESHOLD) + 1)
    sample_size = top_counts[0]["count"] if top_counts else 0
    min_count = max(HOT_KEY_THRESHOLD * sample_size, _MIN_SAMPLE_COUNT)
    return [row["key"] for row in top_counts[1:] if row["count"] >= min_count]


def has_hot_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate that is true if the row's `key` is a hot key. It is never null."""
    key_hash = F.xxhash64(key)
    return key_hash.isin(_hot_hashes(rows, key_hash))


def skew_safe_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left equi-join of `rows` to `lookup_table`, mitigating key skew.

    A small lookup table is broadcast. Otherwise both sides are shuffled: hot keys are salted across
    tasks, and only their lookup rows are replicated. `like` is a cheaper or static DataFrame with
    the same key distribution as `rows`, sampled in its place to detect hot keys.
    """
    keys = list(keys)
    if fits_broadcast(lookup_table):
        return rows.join(F.broadcast(lookup_table), keys, how)
    # Equal keys must have the same hash on both sides, even if one side uses a wider type.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    hot_hashes = _hot_hashes(rows if like is None else like, key_hash)
    if not hot_hashes:
        return rows.join(lookup_table, keys, how)

    num_salts = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4, _MAX_SALTS
    )
    is_hot = key_hash.isin(hot_hashes)
    # Salting by input partition also spreads exact duplicates and is deterministic on task retry.
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        rows.withColumn("_salt", row_salt)
        .join(lookup_table.withColumn("_salt", lookup_salt), [*keys, "_salt"], how)
        .drop("_salt")
    )

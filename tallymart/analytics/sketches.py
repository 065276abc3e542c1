"""Approximate counts over the raw feed, using compact sketches that can be stored and merged."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.dates import month_label, month_start, year_label
from tallymart.operators.feed import has_any_null

_PRODUCT = ["category", "product_name"]

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
_HLL_BITS = 14

# Partial sketches are first merged into this many shards, so no single task has to read them all.
_SKETCH_SHARDS = 64


def lane() -> Column:
    """Return the shard key `lane`, derived from the partition id, for two-stage sketch merging."""
    return (F.spark_partition_id() % _SKETCH_SHARDS).alias("lane")


def monthly_summaries(feed: DataFrame) -> DataFrame:
    """Return the exact row count and HyperLogLog order and product sketches per order month."""
    product_hash = F.when(~has_any_null(_PRODUCT), F.xxhash64(*_PRODUCT))
    shard_summaries = (
        feed.dropna(subset="order_date")
        .withColumns({"month": month_start("order_date"), "product": product_hash})
        .select("month", lane(), "order_id", "product")
        .groupBy("month", "lane")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("order_id", _HLL_BITS).alias("orders"),
            F.hll_sketch_agg("product", _HLL_BITS).alias("products"),
        )
    )
    return combine_summaries(shard_summaries, "month")


def combine_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge summaries by `keys`. The sketch union counts overlapping orders and products once."""
    return summaries.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_union_agg("orders").alias("orders"),
        F.hll_union_agg("products").alias("products"),
    )


def distinct_counts(summaries: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct orders and products by month, year and overall."""
    labels = {
        "month": month_label("month"),
        "year": year_label("month"),
        "all": F.lit("all"),
    }
    periods = F.map_from_arrays(F.lit(list(labels)), F.array(*labels.values()))
    exploded = summaries.select("*", F.explode(periods).alias("level", "period"))
    return combine_summaries(exploded, "level", "period").select(
        "level",
        "period",
        "row_count",
        F.hll_sketch_estimate("orders").alias("distinct_orders"),
        F.hll_sketch_estimate("products").alias("distinct_products"),
    )


def frequent_products(
    feed: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find all products with at least `min_share` of rows, and none below `min_share - tolerance`.

    A frequent-items sketch with m entries has an error bound of 3.5 / m of the row count. It is
    sized to keep the error within half the tolerance, and the cutoff is `min_share - tolerance / 2`.
    """
    sketch_size = math.ceil(7 / tolerance)
    max_items = math.ceil(1 / (min_share - tolerance))
    shard_sketches = (
        feed.dropna(subset=_PRODUCT)
        .select(
            lane(), F.concat_ws(":", F.length("category"), *_PRODUCT).alias("product")
        )
        .groupBy("lane")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(product, {sketch_size}) AS top"),
        )
    )
    merged = shard_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(top, {sketch_size}) AS top"),
    )
    # Items are encoded as "<category length>:<category>:<product name>".
    category_length = F.substring_index("item", ":", 1)
    product_key = F.substr("item", F.length(category_length) + 2)
    return (
        merged.select(
            "total_rows", F.inline(F.expr(f"approx_top_k_estimate(top, {max_items})"))
        )
        .filter(F.col("count") >= F.col("total_rows") * (min_share - tolerance / 2))
        .select(
            F.left(product_key, category_length.cast("int")).alias("category"),
            F.substr(product_key, category_length.cast("int") + 2).alias(
                "product_name"
            ),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )

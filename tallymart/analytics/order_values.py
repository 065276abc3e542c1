"""Order value distributions: exact percentiles, approximate quantiles and stratified sampling."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.analytics.sketches import lane
from tallymart.functions.dates import order_month
from tallymart.functions.draws import DEFAULT_SEED, RandomDraws
from tallymart.operators.joins import skew_safe_join, with_size_stats
from tallymart.operators.quantiles import exact_percentiles
from tallymart.operators.star import join_dimensions, with_category_ids
from tallymart.schemas import CATEGORY, CHANNEL, DATE, MONEY, REGION
from tallymart.sources.warehouse import Warehouse

_PERCENTILES = {
    "min_value": 0,
    **{f"p{p}": p for p in (25, 50, 75, 90, 99)},
    "max_value": 100,
}
_SAMPLING_BUCKETS = 2048

# A KLL sketch of this size has a rank error of at most 0.15%, with 99% confidence.
_SKETCH_SIZE = 2048


def order_value_percentiles(warehouse: Warehouse) -> DataFrame:
    """Return the exact min, max and percentiles of order value per region and channel."""
    keys = [REGION.key, CHANNEL.key]
    percentiles = exact_percentiles(warehouse.fact, keys, "net_revenue", _PERCENTILES)
    enriched = join_dimensions(percentiles, warehouse, REGION, CHANNEL)
    return enriched.select(
        "region", "channel", F.col("n").alias("orders"), *_PERCENTILES
    )


def approximate_quantiles(
    warehouse: Warehouse, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per category and month in a single pass.

    The sketch stores integer cents, so every estimate is the value of an actual order.
    """
    cents = (F.col("net_revenue") * 100).cast("long")
    sketches = (
        join_dimensions(with_category_ids(warehouse.fact, warehouse), warehouse, DATE)
        .select("*", lane())
        .groupBy("category_id", order_month(), "lane")
        .agg(
            F.count("*").alias("orders"),
            F.kll_sketch_agg_bigint(cents, _SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("category_id", "month")
        .agg(
            F.sum("orders").alias("orders"),
            F.kll_merge_agg_bigint("sketch", _SKETCH_SIZE).alias("sketch"),
        )
    )
    values = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), values)).alias(
        "percent", "cents"
    )
    enriched = join_dimensions(sketches, warehouse, CATEGORY).select("*", quantiles)
    order_value = (F.col("cents") * Decimal("0.01")).cast(MONEY).alias("order_value")
    return enriched.select("category", "month", "percent", "orders", order_value)


def stratified_sample(
    fact: DataFrame,
    strata: Sequence[str] = (REGION.key, CHANNEL.key),
    one_in_n: int = 100,
    min_samples: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly 1 / `one_in_n` of each stratum's orders and add a sampling `weight`.

    The sample size is rounded up, raised to at least `min_samples` and capped at the stratum size.

    Each order gets a random key, and the orders with the smallest keys are selected. Keys are first
    counted per bucket to find the buckets containing sampled rows, so only those buckets' orders
    are shuffled and no stratum needs a full sort.
    """
    # The buckets span twice the sampling fraction. All larger keys go to a final overflow bucket,
    # which is only used by strata small enough to need `min_samples`.
    bucket = F.least(
        F.floor(F.col("_ticket") * (one_in_n / 2 * _SAMPLING_BUCKETS)),
        F.lit(_SAMPLING_BUCKETS),
    )
    random_key = RandomDraws("order_id", seed).unit("sample")
    bucketed = fact.withColumn("_ticket", random_key).withColumn("_lot", bucket)

    stratum_window = Window.partitionBy(*strata)
    sample_size = F.expr(
        f"least(_size, greatest({min_samples}, (_size + {one_in_n - 1}) div {one_in_n}))"
    )
    selected_buckets = (
        bucketed.groupBy(*strata, "_lot")
        .count()
        .withColumn("_size", F.sum("count").over(stratum_window))
        .withColumn(
            "_open",
            sample_size
            - F.sum("count").over(stratum_window.orderBy("_lot"))
            + F.col("count"),
        )
        .filter(F.col("_open") > 0)
        .select(
            *strata, "_lot", "_open", (F.col("_size") / sample_size).alias("weight")
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*strata, "_lot").orderBy("_ticket", "order_id")
    )
    return (
        skew_safe_join(bucketed, with_size_stats(selected_buckets), [*strata, "_lot"])
        .withColumn("_place", rank)
        .filter(F.col("_place") <= F.col("_open"))
        .select(*fact.columns, "weight")
    )

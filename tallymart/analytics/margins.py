"""Margin analysis: discount bands, shortfall drivers and bootstrap confidence intervals."""

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.draws import DEFAULT_SEED, poisson_cdf
from tallymart.functions.money import margin_pct, ratio, total
from tallymart.operators.ranking import with_sort_order
from tallymart.operators.star import (
    join_dimensions,
    build_period_cube,
    with_category_ids,
)
from tallymart.operators.totals import sum_measures, aggregate_totals
from tallymart.schemas import (
    CATEGORY,
    CHANNEL,
    FILTER_COLUMNS,
    MONEY,
    REGION,
    SEGMENT,
    TOTAL,
)
from tallymart.sources.warehouse import Warehouse


def discount_band_margin(
    warehouse: Warehouse, band_width: Decimal = Decimal("0.05")
) -> DataFrame:
    """Return order size and margin per discount band, channel and customer segment."""
    discount = F.col("discount_pct")
    band = (
        (discount - F.pmod(discount, F.lit(band_width))).cast(MONEY).alias("band_start")
    )
    keys = (CHANNEL.key, SEGMENT.key)
    # Discounts have low cardinality, so pre-aggregate before doing the decimal arithmetic.
    discount_totals = aggregate_totals(
        warehouse.fact, *keys, discount, gross_revenue=total("gross_revenue")
    )
    discount_given = total(F.col("gross_revenue") - F.col("net_revenue"))
    band_totals = aggregate_totals(
        discount_totals, *keys, band, discount_given=discount_given
    )
    enriched = join_dimensions(band_totals, warehouse, CHANNEL, SEGMENT)
    return enriched.select(
        "channel", "customer_segment", *band_totals.columns[2:], margin_pct()
    )


def _profit_shortfall(*amounts: Column) -> Column:
    """Compute revenue * (overall profit / overall revenue) - profit, rounding only once.

    Returns null if overall revenue is zero. The product of two totals can overflow Spark's 38-digit
    decimal precision, so a UDF computes it with Python integers. The input has one row per
    combination of dimension members, regardless of order volume.
    """

    @F.udf(TOTAL)
    def exact_shortfall(*totals: Decimal) -> Decimal | None:
        revenue, profit, overall_revenue, overall_profit = (
            int(amount * 100) for amount in totals
        )
        if not overall_revenue:
            return None
        cents = Fraction(revenue * overall_profit, overall_revenue) - profit
        return Decimal(int(cents + Fraction(1 if cents > 0 else -1, 2))).scaleb(-2)

    return exact_shortfall(*amounts)


def margin_driver_search(warehouse: Warehouse, k: int = 20) -> DataFrame:
    """Return the top `k` filter combinations by profit shortfall against the overall margin.

    A null filter value means the row is aggregated over all members of that dimension.
    """
    base_cube = build_period_cube(warehouse)
    is_overall = (F.grouping_id() == 2 ** len(FILTER_COLUMNS) - 1).alias("is_overall")
    cube = base_cube.cube(*FILTER_COLUMNS).agg(*sum_measures(base_cube), is_overall)
    overall = F.max(F.when(F.col("is_overall"), F.struct("net_revenue", "profit")))
    candidates = cube.withColumn("overall", overall.over(Window.partitionBy()))

    revenue = F.col("net_revenue")
    profit = F.col("profit")
    overall_revenue = F.col("overall.net_revenue")
    overall_profit = F.col("overall.profit")
    shortfall = _profit_shortfall(revenue, profit, overall_revenue, overall_profit)
    underperformers = candidates.select(
        *FILTER_COLUMNS,
        "orders",
        revenue.alias("revenue"),
        profit,
        shortfall.alias("shortfall"),
    ).where(F.col("shortfall") > 0)
    ranked = with_sort_order(underperformers, [F.desc("shortfall"), *FILTER_COLUMNS])
    return ranked.where(F.col("sort_order") <= k).select(
        "sort_order", *underperformers.columns
    )


def _bootstrap_totals(
    orders: DataFrame, keys: list[str], resamples: int, seed: int
) -> DataFrame:
    """Sum orders, revenue and profit per group and resample. Resample 0 is the original data.

    Uses a Poisson bootstrap, where each order gets an independent Poisson(1) weight per resample.
    Each task accumulates partial sums, so order rows are never replicated or shuffled.
    """
    quantiles = (np.arange(2**16) + 0.5) / 2**16
    poisson_lookup = np.searchsorted(poisson_cdf(1), quantiles).astype(float)
    measures = ["orders", "revenue", "profit"]

    def draw_weights(seeds: np.ndarray) -> np.ndarray:
        # SplitMix64, seeded per order. Each output provides four 16-bit draws.
        steps = np.arange(1, resamples // 4 + 2, dtype=np.uint64) * np.uint64(
            0x9E3779B97F4A7C15
        )
        bits = seeds.view(np.uint64)[:, None] + steps
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
        weights = poisson_lookup[bits.view(np.uint16)[:, : resamples + 1]]
        weights[:, 0] = 1
        return weights

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            seeds = batch["seed"].to_numpy()
            values = batch[measures].to_numpy()
            for group, indices in batch.groupby(keys).indices.items():
                sums[group] = (
                    sums.get(group, 0)
                    + draw_weights(seeds[indices]).T @ values[indices]
                )
        if sums:
            frames = {
                group: pd.DataFrame(sums[group], columns=measures) for group in sums
            }
            yield pd.concat(frames, names=[*keys, "resample"]).reset_index()

    # Doubles represent whole cents exactly, so the sums don't depend on partitioning.
    cents = orders.select(
        *keys,
        F.xxhash64(F.lit(seed), "order_id").alias("seed"),
        F.lit(1.0).alias("orders"),
        F.rint(F.col("net_revenue").cast("double") * 100).alias("revenue"),
        F.rint(F.col("profit").cast("double") * 100).alias("profit"),
    )
    partial_sums = cents.mapInPandas(
        resample, cents.withColumnRenamed("seed", "resample").schema
    )
    exact_sums = [
        F.sum(F.col(name).cast("decimal(28,0)")).alias(name) for name in measures
    ]
    return partial_sums.groupBy(*keys, "resample").agg(*exact_sums)


def margin_intervals(
    warehouse: Warehouse,
    resamples: int = 400,
    min_orders: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return paid-order margin and its 95% bootstrap interval per region and category."""
    keys = ["region_id", "category_id"]
    paid_orders = with_category_ids(
        warehouse.fact.where(F.col("net_revenue") > 0), warehouse
    )
    margin = ratio("profit", "revenue") * 100
    is_original = F.col("resample") == 0
    intervals = (
        _bootstrap_totals(paid_orders, keys, resamples, seed)
        .groupBy(*keys)
        .agg(
            F.max(F.when(is_original, F.col("orders"))).cast("long").alias("orders"),
            F.max(F.when(is_original, margin)).alias("margin_pct"),
            F.percentile(F.when(~is_original, margin), 0.025).alias("low_pct"),
            F.percentile(F.when(~is_original, margin), 0.975).alias("high_pct"),
        )
        .where(F.col("orders") >= min_orders)
    )
    enriched = join_dimensions(intervals, warehouse, REGION, CATEGORY)
    return enriched.select(
        "region", "category", "orders", "margin_pct", "low_pct", "high_pct"
    )

"""Outlier detection for months, days and orders, with driver analysis."""

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.analytics.trends import monthly_product_totals
from tallymart.functions.dates import order_month
from tallymart.functions.money import or_zero, ratio, total
from tallymart.functions.zscores import squared_threshold
from tallymart.operators.joins import skew_safe_join
from tallymart.operators.quantiles import exact_percentiles
from tallymart.operators.ranking import with_sort_order
from tallymart.operators.series import (
    OUTLIER_THRESHOLD,
    fill_missing_months,
    find_outliers,
)
from tallymart.operators.star import build_daily_cube, build_period_cube
from tallymart.sources.scratch import discard, stage
from tallymart.sources.warehouse import Warehouse


def product_monthly_outliers(
    warehouse: Warehouse, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Find outlier months in each product's zero-filled series. `months` is the series length."""
    series = fill_missing_months(
        monthly_product_totals(warehouse), ["product_id"], ["net_revenue"]
    )
    month_count = F.count("*").over(Window.partitionBy("product_id")).cast("int")
    return find_outliers(
        series.withColumn("months", month_count),
        ["product_id"],
        "net_revenue",
        threshold,
    )


def order_outliers(
    fact: DataFrame, min_orders: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Find orders more than `iqr_multiplier` IQRs outside their product and segment's quartiles.

    The fact table is scanned twice: once for each group's value counts, and once to select the
    outlier orders.
    """
    keys = ["product_id", "segment_id"]
    percentiles = {"least": 0, "q1": 25, "q3": 75, "most": 100}
    counts = stage(fact.groupBy(*keys, "net_revenue").agg(F.count("*").alias("orders")))
    quartiles = exact_percentiles(
        counts, keys, "net_revenue", percentiles, min_orders, "orders"
    )
    value = F.col("net_revenue")
    q1 = F.col("q1")
    q3 = F.col("q3")
    lower_bound = q1 - (q3 - q1) * iqr_multiplier
    upper_bound = q3 + (q3 - q1) * iqr_multiplier
    flagged_groups = quartiles.where(
        (F.col("least") < lower_bound) | (F.col("most") > upper_bound)
    )
    flagged_quartiles = stage(flagged_groups.select(*keys, q1, q3))
    discard(counts)
    side = F.when(value > upper_bound, "high").when(value < lower_bound, "low")
    outliers = skew_safe_join(fact, flagged_quartiles, keys).where(side.isNotNull())
    return outliers.select("order_id", *keys, value, q1, q3, side.alias("side"))


def outlier_month_drivers(
    warehouse: Warehouse, k: int = 5, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return the `k` region and category pairs that contributed most to each outlier month."""
    keys = ["region", "category"]
    monthly_pair_totals = stage(
        build_period_cube(warehouse, order_month())
        .groupBy("month", *keys)
        .agg(total("net_revenue").alias("revenue"))
    )
    # Deviations from the mean are scaled by the month count so that ties compare exactly.
    global_window = Window.partitionBy()
    month_count = F.count("*").over(global_window).cast("int")
    monthly_totals = monthly_pair_totals.groupBy("month").agg(
        total("revenue").alias("revenue")
    )
    monthly_totals = monthly_totals.withColumns(
        {
            "months": month_count,
            "excess": F.col("revenue") * month_count
            - F.sum("revenue").over(global_window),
        }
    )
    outliers = find_outliers(monthly_totals, [], "revenue", threshold).select(
        "month", "months", "excess"
    )
    outlier_months = [row["month"] for row in outliers.collect()]

    scaled_deviation = F.col("revenue") * F.col("months") - F.col("pair_total")
    candidates = (
        monthly_pair_totals.groupBy(*keys)
        .agg(total("revenue").alias("pair_total"))
        .withColumn("month", F.explode(F.lit(outlier_months).cast("array<date>")))
        .join(outliers, "month")
        .join(monthly_pair_totals, ["month", *keys], "left")
        .withColumn("revenue", or_zero("revenue"))
    )
    contribution = F.when(F.col("excess") > 0, scaled_deviation).otherwise(
        -scaled_deviation
    )
    ranked = with_sort_order(candidates, [contribution.desc(), *keys], ["month"])
    return ranked.where(F.col("sort_order") <= k).select(
        "month",
        *keys,
        "revenue",
        ratio(scaled_deviation, "months").alias("deviation"),
        ratio(scaled_deviation, "excess").alias("share"),
        "sort_order",
    )


def find_outliers_iteratively(
    daily: DataFrame, keys: list[str], threshold: float = 3.0
) -> DataFrame:
    """Repeatedly remove each series' `revenue` outliers and recompute z-scores until none remain.

    Returns the removed rows with their `round_no` and `z_score` at removal. A series has at most
    one row per calendar day, so all its iterations run within a single task, using integer cents.
    """
    threshold_sq_num, threshold_sq_den = squared_threshold(threshold).as_integer_ratio()

    def extract_outliers(series: pd.DataFrame) -> pd.DataFrame:
        remaining = {
            idx: int(amount.scaleb(2)) for idx, amount in enumerate(series["revenue"])
        }
        outlier_indices = []
        round_numbers = []
        z_scores = []
        for round_no in range(1, len(remaining) + 1):
            n, total_cents = len(remaining), sum(remaining.values())
            scaled_variance = (
                n * sum(cents * cents for cents in remaining.values())
                - total_cents * total_cents
            )
            scaled_deviations = {
                idx: n * cents - total_cents for idx, cents in remaining.items()
            }
            flagged = [
                i
                for i, d in scaled_deviations.items()
                if d * d * threshold_sq_den >= threshold_sq_num * scaled_variance > 0
            ]
            if not flagged:
                break
            outlier_indices += flagged
            round_numbers += [round_no] * len(flagged)
            z_scores += [
                scaled_deviations[idx] / math.sqrt(scaled_variance) for idx in flagged
            ]
            for idx in flagged:
                del remaining[idx]
        return series.iloc[outlier_indices].assign(
            round_no=round_numbers, z_score=z_scores
        )

    schema = daily.withColumns({"round_no": F.lit(0), "z_score": F.lit(0.0)}).schema
    return daily.groupBy(*keys).applyInPandas(extract_outliers, schema)


def iterative_daily_outliers(warehouse: Warehouse, threshold: float = 3.0) -> DataFrame:
    """Find outlier days per region and category, including those masked by larger outliers."""
    keys = ["region", "category"]
    grouped = build_daily_cube(warehouse).groupBy(*keys, "order_date")
    return find_outliers_iteratively(
        grouped.agg(total("net_revenue").alias("revenue")), keys, threshold
    )

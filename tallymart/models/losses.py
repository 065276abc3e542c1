"""Predict which orders will lose money before their cost is known.

An order makes a loss when its discount exceeds its break-even discount. That threshold depends on
cost, but varies little between orders of the same product. The model estimates the mean and
standard deviation of each product's break-even discount. Estimates for sparse products are shrunk
towards their category, and those for sparse categories towards the global estimate.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.money import ratio
from tallymart.operators.joins import skew_safe_join
from tallymart.operators.star import join_dimensions, with_product_names
from tallymart.schemas import CHANNEL, DATE, REGION, SEGMENT
from tallymart.sources.scratch import stage
from tallymart.sources.warehouse import Warehouse

# Discounts use integer basis points so that sums are exact and reruns are deterministic.
_BASIS_POINTS = 10_000
# Prior for the break-even discount: mean 40%, standard deviation 15 percentage points.
_PRIOR_MEAN, _PRIOR_VARIANCE = 4000.0, 1500.0**2
# Weight of the parent group's estimate, as a pseudo-count of orders.
_PRIOR_ORDERS = 2

_SUM_COLUMNS = ("n", "points", "squares")


def _smoothed_mean(total: Column, count: Column, prior: Column | float) -> Column:
    """Return `total / count`, shrunk towards `prior` when `count` is small."""
    return (total + prior * _PRIOR_ORDERS) / (count + _PRIOR_ORDERS)


def _fit_break_even_model(product_stats: DataFrame) -> DataFrame:
    """Estimate each product's break-even discount and predictive standard deviation (`spread`)."""
    n, sum_bps = F.col("n"), F.col("points")
    sum_sq_dev = F.col("squares") - F.try_divide(sum_bps.cast("double") ** 2, n).cast(
        "long"
    )
    category_stats = product_stats.groupBy("category").agg(
        F.sum(n).alias("n"),
        F.sum(sum_bps).alias("points"),
        F.sum(F.greatest(sum_sq_dev, F.lit(0)).cast("decimal(20,0)"))
        .cast("double")
        .alias("scatter"),
        F.sum(F.greatest(n - 1, F.lit(0))).alias("freedom"),
    )

    def smoothed_estimate(total_col: str, count_col: str, prior: float) -> Column:
        global_sums = [
            F.sum(name).over(Window.partitionBy()) for name in (total_col, count_col)
        ]
        return _smoothed_mean(
            F.col(total_col), F.col(count_col), _smoothed_mean(*global_sums, prior)
        )

    category_stats = category_stats.select(
        "category",
        smoothed_estimate("points", "n", _PRIOR_MEAN).alias("usual"),
        smoothed_estimate("scatter", "freedom", _PRIOR_VARIANCE).alias("variance"),
    )
    return product_stats.join(category_stats, "category").select(
        "product_id",
        _smoothed_mean(sum_bps, n, F.col("usual")).alias("break_even"),
        F.sqrt(F.col("variance") * (1 + 1 / (n + _PRIOR_ORDERS))).alias("spread"),
    )


def score_latest_year(warehouse: Warehouse) -> DataFrame:
    """Predict `loss_probability` for each sale in the latest year, training on earlier years."""
    sales = warehouse.fact.filter(F.col("units_sold") > 0)
    sales = join_dimensions(sales, warehouse, DATE, REGION, CHANNEL, SEGMENT)
    sales = sales.withColumn("year", F.year("order_date"))

    break_even = F.col("discount_pct") + ratio("profit", "gross_revenue")
    # Clamp outliers so that one mistyped amount cannot distort a product's estimate.
    clamped = F.greatest(F.least(break_even, F.lit(1.0)), F.lit(-0.1))
    bps = F.when(
        F.col("gross_revenue") > 0, F.rint(clamped * _BASIS_POINTS).cast("long")
    )
    yearly_stats = sales.groupBy("product_id", "year").agg(
        F.count(bps).alias("n"),
        F.sum(bps).alias("points"),
        F.sum((bps * bps).cast("double")).alias("squares"),
    )
    yearly_stats = stage(
        with_product_names(yearly_stats, warehouse).select(
            "category", *yearly_stats.columns
        )
    )
    latest_year = yearly_stats.agg(F.max("year")).first()[0]

    training_sums = [
        F.sum(F.when(F.col("year") < latest_year, F.col(name))).alias(name)
        for name in _SUM_COLUMNS
    ]
    model = _fit_break_even_model(
        yearly_stats.groupBy("category", "product_id").agg(*training_sums).fillna(0)
    )

    # Evaluate the logistic CDF with the model's mean and standard deviation.
    z_score = (F.col("discount_pct") * _BASIS_POINTS - F.col("break_even")) / F.col(
        "spread"
    )
    probability = 1 / (1 + F.exp(z_score * (-math.pi / math.sqrt(3))))
    return skew_safe_join(
        sales.filter(F.col("year") == latest_year), stage(model), ["product_id"]
    ).select(
        "order_id",
        (F.col("profit") < 0).alias("is_loss"),
        probability.alias("loss_probability"),
    )

"""Anomaly detection that ranks outlier orders for review.

Each order is described by the deviations of four features from their peer group means: units and
discount against orders of the same channel, segment and season, and price and cost ratio against
orders of the same product. The score is the Mahalanobis distance of those deviations from typical
orders, so it also rises for values that are plausible individually but not in combination.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.money import ratio
from tallymart.operators.joins import skew_safe_join
from tallymart.operators.ranking import number_rows
from tallymart.operators.star import join_dimensions, with_product_names
from tallymart.policy import RETAILER_POLICY
from tallymart.schemas import CHANNEL, DATE, MEASURES, REGION, SEGMENT
from tallymart.sources.scratch import discard, stage
from tallymart.sources.warehouse import Warehouse

# 0.1% of normally distributed orders would score above this (chi-squared, 4 degrees of freedom).
REVIEW_THRESHOLD = 18.47**0.5

_BUYER_FEATURES = ("units", "discount")
_PRODUCT_FEATURES = ("price", "cost")
_FEATURES = (*_BUYER_FEATURES, *_PRODUCT_FEATURES)
_BUYER_KEYS = ["channel_id", "segment_id", "holidays"]
_OUTPUT_COLUMNS = ["order_id", "order_date", "product_id", *MEASURES]

# Deviations below this are never anomalous, even when all other orders are identical.
_RESOLUTION = 0.005
_REFITS = 2


def _signed_log(value: Column) -> Column:
    """Apply a sign-preserving log transform, which is also defined for returns and free items."""
    return F.signum(value) * F.log1p(F.signum(value) * value)


def _peer_deviations(warehouse: Warehouse) -> DataFrame:
    """Return the orders with an `off` struct of feature deviations from their peer group means."""
    features = F.struct(
        _signed_log(F.col("units_sold")).alias("units"),
        F.col("discount_pct").cast("double").alias("discount"),
        _signed_log(F.col("unit_price")).alias("price"),
        _signed_log(ratio("cost", "gross_revenue")).alias("cost"),
    )
    orders = join_dimensions(warehouse.fact, warehouse, DATE, REGION, CHANNEL, SEGMENT)
    orders = orders.withColumns(
        {"own": features, "holidays": RETAILER_POLICY.in_holidays()}
    )

    def compute_peer_stats(
        group_keys: list[str], feature_names: tuple[str, ...]
    ) -> DataFrame:
        agg_exprs = [
            f"struct(avg(own.{x}) AS mean, count(own.{x}) AS n) AS usual_{x}"
            for x in feature_names
        ]
        return orders.groupBy(*group_keys).agg(*map(F.expr, agg_exprs))

    def compute_deviation(name: str) -> Column:
        stats = F.col(f"usual_{name}")
        # Correct for an order biasing its group's mean towards itself, most of all in small groups.
        correction = F.sqrt(F.try_divide(stats["n"], stats["n"] - 1))
        return F.coalesce(
            (F.col("own")[name] - stats["mean"]) * correction, F.lit(0.0)
        ).alias(name)

    product_stats = stage(
        with_product_names(
            compute_peer_stats(["product_id"], _PRODUCT_FEATURES), warehouse
        )
    )
    buyer_stats = stage(compute_peer_stats(_BUYER_KEYS, _BUYER_FEATURES))
    joined = skew_safe_join(
        orders, product_stats, ["product_id"], like=warehouse.fact
    ).join(buyer_stats, _BUYER_KEYS)
    return joined.select(
        *_OUTPUT_COLUMNS, F.struct(*map(compute_deviation, _FEATURES)).alias("off")
    )


def _fit(orders: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and covariance of the deviations."""
    mean_exprs = [f"avg(off.{a})" for a in _FEATURES]
    cross_exprs = [f"avg(off.{a} * off.{b})" for a in _FEATURES for b in _FEATURES]
    moments = np.array(
        [value or 0.0 for value in orders.selectExpr(*mean_exprs, *cross_exprs).first()]
    )
    mean = moments[: len(mean_exprs)]
    second_moments = moments[len(mean_exprs) :].reshape(len(mean_exprs), -1)
    return (
        mean,
        second_moments
        - np.outer(mean, mean)
        + np.eye(len(mean_exprs)) * _RESOLUTION**2,
    )


def _score(mean: np.ndarray, covariance: np.ndarray) -> Column:
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    centred = [
        f"(off.{name} - {feature_mean:.17e})"
        for name, feature_mean in zip(_FEATURES, mean)
    ]
    axes = [
        " + ".join(f"{w:.17e} * {x}" for w, x in zip(row, centred)) for row in whitening
    ]
    return F.sqrt(F.expr(" + ".join(f"pow({axis}, 2)" for axis in axes)))


def unusual_orders(
    warehouse: Warehouse, min_score: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return the orders with an `anomaly_score` of at least `min_score`, ranked highest first.

    `main_reason` names the feature with the largest absolute z-score.
    """
    orders = stage(_peer_deviations(warehouse))
    mean, covariance = _fit(orders)
    for _ in range(_REFITS):
        # Extreme outliers inflate the covariance and mask smaller ones, so refit without them.
        mean, covariance = _fit(
            orders.filter(_score(mean, covariance) < REVIEW_THRESHOLD)
        )

    z_scores = [
        F.struct(
            F.abs((F.col("off")[name] - feature_mean) / stddev).alias("z"),
            F.lit(name).alias("name"),
        )
        for name, feature_mean, stddev in zip(
            _FEATURES, mean, np.sqrt(covariance.diagonal())
        )
    ]
    scored = orders.withColumns(
        {
            "anomaly_score": F.round(_score(mean, covariance), 4),
            "main_reason": F.greatest(*z_scores)["name"],
        }
    )
    anomalies = scored.filter(F.col("anomaly_score") >= min_score).drop("off")
    ranked = number_rows(anomalies, [F.desc("anomaly_score"), "order_id"], "sort_order")
    discard(orders)
    return ranked

"""Entry points that run the models on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.models import (
    anomalies,
    clusters,
    elasticity,
    factors,
    forecast,
    losses,
    segments,
)
from tallymart.sources.tables import read_feed
from tallymart.sources.warehouse import open_warehouse


def price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the elasticity of units sold with respect to the price paid, per category."""
    return elasticity.price_elasticity(open_warehouse(spark, tables_dir))


def revenue_driver_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the effect of each region, channel, segment, category and month on order value."""
    return factors.revenue_factors(open_warehouse(spark, tables_dir))


def product_season_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group products into five clusters by sales seasonality."""
    return clusters.cluster_by_seasonality(open_warehouse(spark, tables_dir))


def forecast_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per category for the last 91 days."""
    return forecast.backtest_daily_revenue(open_warehouse(spark, tables_dir))


def loss_order_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability of a loss for each sale in the latest year."""
    return losses.score_latest_year(open_warehouse(spark, tables_dir))


def impute_customer_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict segments for messages that lack one or were received in the last 90 days."""
    return segments.impute_segments(read_feed(spark, tables_dir))


def order_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank orders that are multivariate outliers in units, price, discount and cost."""
    return anomalies.unusual_orders(open_warehouse(spark, tables_dir))

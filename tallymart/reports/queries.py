"""Entry points for running the standard reports on a stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.reports import charts, standard
from tallymart.sources.warehouse import open_warehouse


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return overall order count, revenue, profit, average order value and margin."""
    return standard.kpi_summary(open_warehouse(spark, tables_dir))


def monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return revenue, profit, margin and order count for each month with sales."""
    return standard.monthly_performance(open_warehouse(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return revenue, profit and order count for each month with sales, omitting the margin."""
    return monthly_performance(spark, tables_dir).drop("margin_pct")


def region_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank regions by revenue."""
    return standard.region_performance(open_warehouse(spark, tables_dir))


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank categories by revenue."""
    return standard.category_performance(open_warehouse(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return revenue for each day with sales."""
    return standard.daily_revenue(open_warehouse(spark, tables_dir))


def seasonality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return average daily revenue for each month of the year."""
    return standard.seasonality_profile(open_warehouse(spark, tables_dir))


def monthly_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return months whose revenue is at least two standard deviations from the monthly mean."""
    return standard.monthly_outliers(open_warehouse(spark, tables_dir))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the data points for all seven charts in long format."""
    return charts.chart_series(open_warehouse(spark, tables_dir))

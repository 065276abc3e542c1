"""Query entry points that run the exploratory analyses on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.analytics import (
    margins,
    order_values,
    outliers,
    products,
    sketches,
    trends,
)
from tallymart.schemas import FACT_KEYS
from tallymart.sources.publishing import publish_tables
from tallymart.sources.scratch import create_scratch_folder
from tallymart.sources.tables import read_feed
from tallymart.sources.warehouse import open_warehouse


def calendar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return totals and margins by month, with quarter, year and grand totals."""
    return trends.calendar_rollup(open_warehouse(spark, tables_dir))


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return month-over-month growth, year-over-year growth and YTD revenue per category."""
    return trends.monthly_growth(open_warehouse(spark, tables_dir))


def rolling_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each product's trailing 7-day and 28-day revenue."""
    return trends.rolling_daily_revenue(open_warehouse(spark, tables_dir))


def category_seasonal_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each category's seasonal index by month and by weekday, where 1 is average."""
    return trends.seasonal_index(open_warehouse(spark, tables_dir))


def seasonal_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose each category's monthly revenue into trend, seasonal and remainder components."""
    return trends.seasonal_decomposition(open_warehouse(spark, tables_dir))


def product_monthly_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the outlier months for each product."""
    return outliers.product_monthly_outliers(open_warehouse(spark, tables_dir))


def order_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find orders whose value is an outlier for their product and customer segment."""
    return outliers.order_outliers(open_warehouse(spark, tables_dir).fact)


def outlier_month_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five region and category pairs that contributed most to each outlier month."""
    return outliers.outlier_month_drivers(open_warehouse(spark, tables_dir))


def iterative_daily_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find outlier days per region and category using an iterative z-score test."""
    return outliers.iterative_daily_outliers(open_warehouse(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten products by revenue per category and year."""
    return products.top_products(open_warehouse(spark, tables_dir))


def product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes."""
    return products.classify_abc(open_warehouse(spark, tables_dir).fact)


def price_volume_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split each category's yearly revenue change into volume, price, new and dropped products."""
    return products.price_volume_bridge(open_warehouse(spark, tables_dir))


def loss_making_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return products with at least one loss-making order."""
    return products.loss_making_products(open_warehouse(spark, tables_dir))


def discount_band_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return order size and margin by discount band."""
    return margins.discount_band_margin(open_warehouse(spark, tables_dir))


def margin_driver_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the twenty filter combinations that reduce the overall margin most."""
    return margins.margin_driver_search(open_warehouse(spark, tables_dir))


def margin_confidence_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a 95% confidence interval for the margin of each region and category."""
    return margins.margin_intervals(open_warehouse(spark, tables_dir))


def order_value_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return exact order value percentiles per region and channel."""
    return order_values.order_value_percentiles(open_warehouse(spark, tables_dir))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of order value per category and month."""
    return order_values.approximate_quantiles(open_warehouse(spark, tables_dir))


def stratified_order_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a weighted 1% sample of orders, stratified by region and channel."""
    fact = open_warehouse(spark, tables_dir).fact
    orders = fact.select("order_id", *FACT_KEYS, "net_revenue", "profit")
    return order_values.stratified_sample(orders)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the feed's distinct order and product counts from stored monthly sketches."""
    summaries = sketches.monthly_summaries(read_feed(spark, tables_dir))
    published = publish_tables(
        spark, create_scratch_folder(spark, "summaries"), summaries=summaries
    )
    return sketches.distinct_counts(published.read("summaries"))


def approx_frequent_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate which products account for at least 0.5% of the feed's rows."""
    return sketches.frequent_products(read_feed(spark, tables_dir))

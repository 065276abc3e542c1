"""Standard reports. Revenue means net revenue, and margins are computed as a ratio of sums.

Each report joins only the dimensions it needs, so a fact with an unknown region is still included
in monthly totals. Rows are ordered by `sort_order`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.money import margin_pct, rounded_ratio, total
from tallymart.operators.ranking import SortOrder, with_sort_order
from tallymart.operators.series import OUTLIER_THRESHOLD, find_outliers
from tallymart.operators.star import aggregate_by_dimensions
from tallymart.operators.totals import aggregate_totals
from tallymart.schemas import CATEGORY, DATE, REGION
from tallymart.sources.warehouse import Warehouse

_MONTH_COLUMNS = ("year", "month", "month_name")


def _sort_report(report: DataFrame, order_by: SortOrder) -> DataFrame:
    return with_sort_order(report, order_by).orderBy("sort_order")


def kpi_summary(warehouse: Warehouse) -> DataFrame:
    """Aggregate the fact table into a single row of KPIs."""
    return aggregate_totals(warehouse.fact).select(
        F.col("orders").alias("total_orders"),
        F.col("net_revenue").alias("total_revenue"),
        F.col("profit").alias("total_profit"),
        rounded_ratio("net_revenue", "orders").alias("avg_order_value"),
        margin_pct().alias("profit_margin_pct"),
    )


def _aggregate_by_month(warehouse: Warehouse) -> DataFrame:
    months = aggregate_totals(aggregate_by_dimensions(warehouse, DATE), *_MONTH_COLUMNS)
    return months.select(
        *_MONTH_COLUMNS, "net_revenue", "profit", margin_pct(), "orders"
    )


def monthly_performance(warehouse: Warehouse) -> DataFrame:
    """Return monthly revenue, profit, margin and order count, omitting months without sales."""
    return _sort_report(_aggregate_by_month(warehouse), _MONTH_COLUMNS)


def monthly_outliers(
    warehouse: Warehouse, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return revenue outliers by z-score among months with sales, highest revenue first."""
    outliers = find_outliers(
        _aggregate_by_month(warehouse), [], "net_revenue", threshold
    )
    return _sort_report(outliers, [F.desc("net_revenue"), *_MONTH_COLUMNS])


def region_performance(warehouse: Warehouse) -> DataFrame:
    """Return revenue, profit and margin per region, highest revenue first."""
    regions = aggregate_by_dimensions(warehouse, REGION).select(
        "region", F.col("net_revenue").alias("revenue"), "profit", margin_pct()
    )
    return _sort_report(regions, [F.desc("revenue"), "region"])


def category_performance(warehouse: Warehouse) -> DataFrame:
    """Return revenue, profit and units sold per category, highest revenue first."""
    categories = aggregate_by_dimensions(warehouse, CATEGORY).select(
        "category", F.col("net_revenue").alias("revenue"), "profit", "units_sold"
    )
    return _sort_report(categories, [F.desc("revenue"), "category"])


def daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Sum revenue for each `date_id` in the fact table."""
    return warehouse.fact.groupBy("date_id").agg(
        total("net_revenue").alias("daily_revenue")
    )


def average_daily_revenue(warehouse: Warehouse, *calendar_columns: str) -> DataFrame:
    """Return average revenue over days with sales, grouped by `calendar_columns`."""
    average = rounded_ratio(total("net_revenue"), F.count("*")).alias(
        "avg_daily_revenue"
    )
    return (
        aggregate_by_dimensions(warehouse, DATE).groupBy(*calendar_columns).agg(average)
    )


def seasonality_profile(warehouse: Warehouse) -> DataFrame:
    """Return average daily revenue for each month of the year, across all years."""
    month_columns = ("month", "month_name")
    return _sort_report(average_daily_revenue(warehouse, *month_columns), month_columns)

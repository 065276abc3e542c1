"""Data series for the report and dashboard charts, usable with any plotting tool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.dates import order_month
from tallymart.functions.money import margin_pct
from tallymart.operators.series import fill_missing_months
from tallymart.operators.star import (
    CUBE_DIMENSIONS,
    aggregate_by_dimensions,
    build_period_cube,
    preaggregate_warehouse,
)
from tallymart.operators.totals import union_all, aggregate_totals
from tallymart.reports.standard import average_daily_revenue
from tallymart.schemas import CATEGORY, REGION
from tallymart.sources.scratch import stage
from tallymart.sources.warehouse import Warehouse


def _to_chart_points(
    chart: str, df: DataFrame, x_column: str, series: dict[str, Column | str]
) -> DataFrame:
    series_map = F.create_map(
        *(part for name, y in series.items() for part in (F.lit(name), y))
    )
    return df.select(
        F.lit(chart).alias("chart"),
        F.col(x_column).cast("string").alias("x"),
        F.explode(series_map).alias("series", "y"),
    )


def chart_series(warehouse: Warehouse) -> DataFrame:
    """Return one row per data point for the four report charts and three dashboard charts.

    Each report chart includes facts that match the dimension it plots. Dashboard charts include
    only facts that match all six dimensions, and zero-fill months without sales.
    """
    summary = preaggregate_warehouse(warehouse, *CUBE_DIMENSIONS)
    months = aggregate_by_dimensions(summary, per=[order_month()])
    regions = aggregate_by_dimensions(summary, REGION)
    categories = aggregate_by_dimensions(summary, CATEGORY)
    seasonality = average_daily_revenue(summary, "month_name")
    dashboard_cube = stage(build_period_cube(summary, order_month()))
    trend = fill_missing_months(
        aggregate_totals(dashboard_cube, "month"), [], ["net_revenue", "profit"]
    )

    revenue_series = {"value": "net_revenue"}
    charts = {
        "report_trend": (months, "month", revenue_series),
        "report_region_margin": (regions, "region", {"value": margin_pct()}),
        "report_category": (categories, "category", revenue_series),
        "report_seasonality": (
            seasonality,
            "month_name",
            {"value": "avg_daily_revenue"},
        ),
        "dashboard_trend": (
            trend,
            "month",
            {"Net Revenue": "net_revenue", "Profit": "profit"},
        ),
        "dashboard_region": (
            aggregate_totals(dashboard_cube, "region"),
            "region",
            revenue_series,
        ),
        "dashboard_category": (
            aggregate_totals(dashboard_cube, "category"),
            "category",
            revenue_series,
        ),
    }
    points = union_all(_to_chart_points(name, *chart) for name, chart in charts.items())
    return points.select("chart", "series", "x", "y")

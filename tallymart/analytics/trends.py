"""Revenue trends and seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import (
    month_label,
    order_month,
    quarter_label,
    year_label,
)
from tallymart.functions.money import margin_pct, percent, ratio, rounded_ratio, total
from tallymart.operators.series import fill_missing_months
from tallymart.operators.star import aggregate_by_dimensions, join_dimensions
from tallymart.operators.totals import aggregate_totals
from tallymart.schemas import CATEGORY, DATE, TOTAL
from tallymart.sources.warehouse import Warehouse


def monthly_product_totals(warehouse: Warehouse) -> DataFrame:
    """Return totals per product and `month`, omitting months without sales."""
    with_dates = join_dimensions(warehouse.fact, warehouse, DATE)
    return aggregate_totals(with_dates, "product_id", order_month())


def calendar_rollup(warehouse: Warehouse) -> DataFrame:
    """Roll up orders, distinct products, revenue, profit and margin by calendar period.

    The levels are month, quarter, year and overall. Within a period, a product is counted only in
    its first month with sales. This makes the distinct counts additive, so every level can be
    derived from the monthly totals.
    """
    previous_month = F.lag("month").over(
        Window.partitionBy("product_id").orderBy("month")
    )

    def count_first_sales(unit: str) -> Column:
        return F.count_if(
            F.isnull("previous") | (F.col("previous") < F.trunc("month", unit))
        )

    levels = {
        "month": (month_label("month"), F.count("*")),
        "quarter": (quarter_label("month"), count_first_sales("quarter")),
        "year": (year_label("month"), count_first_sales("year")),
        "all": (F.lit("all"), F.count_if(F.isnull("previous"))),
    }
    periods = [
        F.struct(
            F.lit(level).alias("level"),
            label.alias("period"),
            product_count.alias("products"),
        )
        for level, (label, product_count) in levels.items()
    ]
    product_months = monthly_product_totals(warehouse).withColumn(
        "previous", previous_month
    )
    monthly_totals = aggregate_totals(
        product_months, "month", periods=F.array(*periods)
    ).select("*", F.inline("periods"))
    return aggregate_totals(
        monthly_totals, "level", "period", products=F.sum("products")
    ).select(
        "level", "period", "orders", "products", "net_revenue", "profit", margin_pct()
    )


def rolling_daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Return daily, trailing 7-day and trailing 28-day revenue per product and day with sales."""
    daily_totals = (
        join_dimensions(warehouse.fact, warehouse, DATE)
        .groupBy("product_id", "order_date")
        .agg(total("net_revenue").alias("revenue"))
        .withColumn("day", F.unix_date("order_date"))
    )
    product_window = Window.partitionBy("product_id").orderBy("day")
    window_7d = product_window.rangeBetween(-6, 0)
    window_28d = product_window.rangeBetween(-27, 0)
    return daily_totals.select(
        "product_id",
        "order_date",
        "revenue",
        F.sum("revenue").over(window_7d).cast(TOTAL).alias("revenue_7d"),
        F.sum("revenue").over(window_28d).cast(TOTAL).alias("revenue_28d"),
        F.count("*").over(window_28d).cast("int").alias("selling_days_28d"),
    )


def _monthly_category_totals(warehouse: Warehouse) -> DataFrame:
    monthly_totals = aggregate_by_dimensions(warehouse, CATEGORY, per=[order_month()])
    filled = fill_missing_months(monthly_totals, ["category"], ["net_revenue"])
    return filled.withColumnRenamed("net_revenue", "revenue")


def monthly_growth(warehouse: Warehouse) -> DataFrame:
    """Return month-over-month growth, year-over-year growth and YTD revenue per category."""
    series_window = Window.partitionBy("category").orderBy("month")
    ytd_window = Window.partitionBy("category", F.year("month")).orderBy("month")

    def growth_pct(lag_months: int) -> Column:
        prior_revenue = F.lag("revenue", lag_months).over(series_window)
        return percent(F.col("revenue") - prior_revenue, F.abs(prior_revenue))

    return _monthly_category_totals(warehouse).select(
        "*",
        growth_pct(1).alias("mom_pct"),
        growth_pct(12).alias("yoy_pct"),
        F.sum("revenue").over(ytd_window).cast(TOTAL).alias("ytd_revenue"),
    )


def seasonal_index(warehouse: Warehouse) -> DataFrame:
    """Return mean daily revenue by month and by weekday, relative to each category's overall mean.

    Only days with sales are included.
    """
    cycle_positions = F.create_map(
        F.lit("month"),
        F.month("order_date"),
        F.lit("weekday"),
        F.weekday("order_date") + 1,
    )
    position_totals = (
        aggregate_by_dimensions(warehouse, DATE, CATEGORY)
        .select(
            "category",
            "net_revenue",
            F.explode(cycle_positions).alias("cycle", "position"),
        )
        .groupBy("category", "cycle", "position")
        .agg(F.count("*").alias("days"), total("net_revenue").alias("revenue"))
    )
    cycle_window = Window.partitionBy("category", "cycle")
    baseline = ratio(
        F.sum("revenue").over(cycle_window), F.sum("days").over(cycle_window)
    )
    return position_totals.select(
        "*",
        rounded_ratio("revenue", "days").alias("avg_daily_revenue"),
        ratio(ratio("revenue", "days"), baseline).alias("seasonal_index"),
    ).drop("revenue")


def seasonal_decomposition(warehouse: Warehouse) -> DataFrame:
    """Decompose each category's monthly revenue into trend, seasonal and remainder components.

    Uses classical additive decomposition with a centred 12-month moving average as the trend. The
    seasonal component requires two full years, so that every calendar month has a trend value.
    """
    category_window = Window.partitionBy("category")
    series_window = category_window.orderBy("month")
    calendar_month_window = Window.partitionBy("category", F.month("month"))
    revenue = F.col("revenue")
    trend = F.col("trend")
    seasonal = F.col("seasonal")

    inner_sum = F.sum("revenue").over(series_window.rowsBetween(-5, 5))
    endpoint_sum = F.lag("revenue", 6).over(series_window) + F.lead("revenue", 6).over(
        series_window
    )
    has_two_years = F.count("*").over(category_window) >= 24
    mean_effect = F.avg(F.when(F.col("place") <= 12, F.col("effect"))).over(
        category_window
    )
    return (
        _monthly_category_totals(warehouse)
        .withColumn("trend", ratio(inner_sum * 2 + endpoint_sum, F.lit(24)))
        .withColumn("place", F.row_number().over(series_window))
        .withColumn("effect", F.avg(revenue - trend).over(calendar_month_window))
        .withColumn("seasonal", F.when(has_two_years, F.col("effect") - mean_effect))
        .withColumns(
            {"remainder": revenue - trend - seasonal, "adjusted": revenue - seasonal}
        )
        .drop("place", "effect")
    )

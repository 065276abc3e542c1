"""Daily revenue forecasting per category, backtested on the most recent days.

The forecast is growth * month of the year * weekday * the category's share in that month. The first
three are estimated from total revenue, which is far less noisy than that of any single category.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymart.functions.money import or_zero, ratio, total
from tallymart.operators.series import date_spine
from tallymart.operators.star import aggregate_by_dimensions
from tallymart.schemas import CATEGORY, DATE
from tallymart.sources.scratch import stage
from tallymart.sources.warehouse import Warehouse

TEST_DAYS = 91
BASELINE_DAYS = 364

# A longer gap between sales is treated as a shutdown rather than as zero demand.
_MAX_GAP_DAYS = 14
# Weight of the neutral prior, in days, so that a few observations can't move a factor far.
_PRIOR_DAYS = 5


def _group_window(*keys: Column | str) -> WindowSpec:
    """Return an unbounded window per group, ordered by day so that float sums are deterministic."""
    frame_bounds = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Window.partitionBy(*keys).orderBy("day").rowsBetween(*frame_bounds)


def _clip_revenue(revenue_col: str) -> Column:
    """Clip daily revenue for training: days with no sales or negative net revenue count as 0."""
    return F.greatest(F.col(revenue_col).cast("double"), F.lit(0.0))


def _rescale_expected(
    days: DataFrame, *keys: Column | str, prior_days: int = _PRIOR_DAYS
) -> DataFrame:
    """Scale `expected` by each group's smoothed ratio of `observed` to `expected` revenue."""
    window = _group_window(*keys)
    num_observed = F.count("observed").over(window)
    expected = F.sum(F.when(F.isnotnull("observed"), F.col("expected"))).over(window)
    raw_factor = F.try_divide(F.sum("observed").over(window), expected)
    factor = F.coalesce(
        F.try_divide(raw_factor * num_observed + prior_days, num_observed + prior_days),
        F.lit(1.0),
    )
    return days.withColumn("expected", F.col("expected") * factor)


def _build_daily_series(history: DataFrame, last_day: date) -> DataFrame:
    """Return one row per `day` from the first sale, with total `observed` revenue.

    `observed` is null during a shutdown and after the last sale.
    """
    next_sale_day = F.lead("day").over(Window.orderBy("day"))
    trading_days = history.groupBy("day").agg(total("actual").alias("sold"))
    intervals = trading_days.select(
        "sold",
        F.col("day").alias("start_date"),
        F.coalesce(F.date_sub(next_sale_day, 1), F.lit(last_day)).alias("end_date"),
        (F.datediff(next_sale_day, "day") - 1 <= _MAX_GAP_DAYS).alias("is_lull"),
    )
    observed = F.when(F.col("day_number") == 1, _clip_revenue("sold")).when(
        F.col("is_lull"), 0.0
    )
    return date_spine(intervals).select("day", observed.alias("observed"))


def _with_growth(days: DataFrame, last_day: date) -> DataFrame:
    """Add `growth`, from the slope of log revenue among days of the same month and weekday."""
    years = F.datediff("day", F.lit(last_day)) / 365.25
    log_revenue = F.log("observed")
    time = F.when(log_revenue.isNotNull(), years)
    seasonal_window = _group_window(F.month("day"), F.weekday("day"))
    days = days.withColumn("apart", time - F.avg(time).over(seasonal_window))
    sxy = F.sum(F.col("apart") * log_revenue).over(_group_window())
    sxx = F.sum(F.col("apart") ** 2).over(_group_window())
    slope = F.coalesce(sxy / (sxx + _PRIOR_DAYS), F.lit(0.0))
    return days.withColumn("growth", F.exp(slope * years))


def _estimate_daily_revenue(history: DataFrame, last_day: date) -> DataFrame:
    """Estimate `expected` revenue per `day` from the first sale; `teaches` flags training days."""
    calendar_day_window = _group_window(F.month("day"), F.dayofmonth("day"))
    never_sold = F.max("observed").over(calendar_day_window) == 0
    is_holiday = never_sold & (F.count("observed").over(calendar_day_window) >= 2)

    days = _with_growth(_build_daily_series(history, last_day), last_day)
    days = days.withColumn(
        "expected", F.when(is_holiday, 0.0).otherwise(F.col("growth"))
    )
    days = _rescale_expected(days, prior_days=0)
    days = _rescale_expected(days, F.month("day"))
    days = _rescale_expected(days, F.weekday("day"))
    return days.select("day", "expected", F.isnotnull("observed").alias("teaches"))


def backtest_daily_revenue(
    warehouse: Warehouse, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return `forecast`, flat `baseline` and `actual` revenue per category and holdout day.

    The holdout period is the last `test_days` days. Only earlier facts are used for training.
    """
    totals = aggregate_by_dimensions(warehouse, DATE, CATEGORY)
    daily = stage(
        totals.selectExpr("category", "order_date AS day", "net_revenue AS actual")
    )
    last_day = daily.agg(F.max("day")).first()[0] or date.max
    first_test_day = last_day - timedelta(test_days - 1)
    history = daily.filter(F.col("day") < first_test_day)

    in_last_year = F.col("day") >= F.date_sub(F.lit(first_test_day), BASELINE_DAYS)
    last_year_revenue = or_zero(F.sum(F.when(in_last_year, F.col("actual"))))
    categories = history.groupBy("category").agg(
        F.min("day").alias("start_date"),
        F.lit(last_day).alias("end_date"),
        ratio(last_year_revenue, F.lit(BASELINE_DAYS)).alias("baseline"),
    )
    days = (
        date_spine(categories)
        .join(_estimate_daily_revenue(history, last_day), "day")
        .join(daily, ["category", "day"], "left")
        .withColumn("observed", F.when(F.col("teaches"), _clip_revenue("actual")))
    )
    days = _rescale_expected(days, "category", prior_days=0)
    days = _rescale_expected(days, "category", F.month("day"))
    return days.filter(F.col("day") >= first_test_day).select(
        "category",
        F.col("day").alias("order_date"),
        or_zero("actual").alias("actual"),
        "baseline",
        F.col("expected").alias("forecast"),
    )

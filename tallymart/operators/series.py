"""Operators for aggregated time series, whose length is bounded by the date range they cover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions import zscores
from tallymart.functions.dates import month_number

OUTLIER_THRESHOLD = 2.0


def date_spine(
    ranges: DataFrame, start_col: str = "start_date", end_col: str = "end_date"
) -> DataFrame:
    """Explode each inclusive date range into one row per `day`, with a 1-based `day_number`.

    A range with reversed or null bounds produces no rows.
    """
    day_numbers = F.sequence(F.lit(1), F.datediff(end_col, start_col) + 1)
    return (
        ranges.filter(F.col(start_col) <= F.col(end_col))
        .withColumn("day_number", F.explode(day_numbers))
        .withColumn("day", F.date_add(start_col, F.col("day_number") - 1))
    )


def fill_missing_months(
    monthly: DataFrame, keys: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """Zero-fill missing months between the first and last `month` of each series."""
    next_month = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    gap_months = F.coalesce(
        month_number(next_month) - month_number("month") - 1, F.lit(0)
    )
    exploded = monthly.withColumn("_skipped", gap_months).withColumn(
        "_step", F.explode(F.sequence(F.lit(0), "_skipped"))
    )
    return exploded.select(
        *keys,
        F.add_months("month", "_step").alias("month"),
        *(
            F.when(F.col("_step") == 0, F.col(name)).otherwise(0).alias(name)
            for name in amount_cols
        ),
    )


def find_outliers(
    series: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Add a per-series `z_score` and keep rows where its absolute value is at least `threshold`."""
    with_moments = series.withColumn(
        "_series", zscores.moments(amount_col, Window.partitionBy(*keys))
    )
    return with_moments.filter(
        zscores.is_outlier(amount_col, "_series", threshold)
    ).select(*series.columns, zscores.z_score(amount_col, "_series").alias("z_score"))

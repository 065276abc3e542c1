"""Calendar attributes of an order date."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date).cast("long") * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def order_month() -> Column:
    """Return `order_date` truncated to the month, aliased as `month`."""
    return month_start("order_date").alias("month")


def month_number(date: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def year_label(date: Column | str) -> Column:
    """Format the year, e.g. 2024."""
    return F.format_string("%04d", F.year(date))


def month_label(date: Column | str) -> Column:
    """Format the year and month, e.g. 2024-03."""
    return F.format_string("%04d-%02d", F.year(date), F.month(date))


def quarter_name(date: Column | str) -> Column:
    """Format the calendar quarter as Q1 to Q4."""
    return F.concat(F.lit("Q"), F.quarter(date).cast("string"))


def quarter_label(date: Column | str) -> Column:
    """Format the year and quarter, e.g. 2024-Q1."""
    return F.concat_ws("-", year_label(date), quarter_name(date))

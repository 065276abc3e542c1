"""Number formatting for dashboard KPI cards, using half-even rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_dollars(amount: Column | str, scale: int = 0) -> Column:
    """Format an amount as dollars, e.g. $1,234 or $-1,234.50.

    The amount is rounded first to avoid displaying negative zero.
    """
    return F.concat(F.lit("$"), F.format_number(F.bround(amount, scale), scale))


def format_count(count: Column | str) -> Column:
    """Format a count with thousands separators, e.g. 1,234."""
    return F.format_number(count, 0)


def format_percent(percentage: Column | str) -> Column:
    """Format a percentage without thousands separators, e.g. 12.34%."""
    return F.concat(F.bround(percentage, 2).cast("string"), F.lit("%"))

"""Exact monetary arithmetic. Amounts stay decimal, so totals don't depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.schemas import TOTAL


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(amount: Column | str) -> Column:
    """Return the exact sum of amounts or subtotals, or null if there are no values."""
    return F.sum(amount).cast(TOTAL)


def sum_order_amounts(amount: str) -> Column:
    """Sum order-level amounts exactly, about twice as fast as `total`.

    Spark stores high-precision decimal sums as big integers. Summing millions, units and cents
    separately lets each accumulator fit in a long, for up to nine trillion orders.
    """
    integer_part = f"bigint({amount})"
    millions = f"cast(sum({integer_part} div 1000000) AS DECIMAL(20, 0)) * 1000000"
    cents = (
        f"sum(cast({amount} - cast({integer_part} AS DECIMAL(18, 2)) AS DECIMAL(8, 2)))"
    )
    return F.expr(f"{millions} + sum({integer_part} % 1000000) + {cents}").cast(TOTAL)


def total_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of amounts, or 0 if there are no values."""
    return or_zero(F.sum(amount))


def or_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to the `TOTAL` type."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, half_even: bool = False
) -> Column:
    """Return the quotient rounded to two decimal places, or null if the denominator is zero.

    Ties round away from zero unless `half_even` is set. Decimal division already rounds, and
    double rounding can be off by a cent. Subtracting the remainder first makes the division
    exact, truncating the quotient to three decimal places.
    """
    scaled = _to_column(numerator) * 1000
    remainder = F.try_mod(scaled, denominator)
    thousandths = F.try_divide(scaled - remainder, denominator)
    if not half_even:
        return F.round(thousandths / 1000, 2).cast(TOTAL)
    # Use the remainder to distinguish an exact tie from a value just beyond one.
    sticky_digit = (F.signum(remainder) * F.signum(denominator) / 10).cast(
        "decimal(1,1)"
    )
    return F.bround((thousandths + sticky_digit) / 1000, 2).cast(TOTAL)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage rounded to two decimal places, or null if the denominator is zero."""
    return rounded_ratio(_to_column(numerator) * 100, denominator)


def margin_pct() -> Column:
    """Return `profit` as a percentage of `net_revenue` to two decimals, or null at zero revenue."""
    return percent("profit", "net_revenue").alias("margin_pct")

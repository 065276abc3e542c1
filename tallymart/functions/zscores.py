"""Z-scores of monetary amounts, using the population standard deviation.

A series such as 100, 100, 100, 100, 600 scores exactly 2, which floating point turns into
1.9999999999999998 for some row orders. The threshold is therefore tested on integer cents:

    (n * x - sum)^2 >= threshold^2 * (n * sum of squares - sum^2)

Where those products exceed 38 digits, the test falls back to floating point, or to wide integers
for borderline cases. `amount` and `stats` are column names; `stats` is a struct built by `moments`.
"""

from fractions import Fraction

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tallymart.functions.wide_integers import sum_is_negative

# While count * largest amount in cents stays below this, every square fits in 38 digits.
_EXACT_BELOW = 1e18
# Cents are squared as upper * _SPLIT_BASE + lower, in three sums that each fit in 38 digits.
_SPLIT_BASE = 10**12
# Floating point is used only if the margin to the threshold and the relative stddev exceed this.
_TOLERANCE = 1e-5


def _to_cents(amount: str) -> str:
    return f"cast({amount} * 100 AS DECIMAL(28, 0))"


def moments(amount: str, window: WindowSpec | None = None) -> Column:
    """Return a struct of the statistics needed for z-scores, as an aggregate or over `window`."""
    upper = f"cast({_to_cents(amount)} div {_SPLIT_BASE} AS DECIMAL(16, 0))"
    lower = f"({_to_cents(amount)} % {_SPLIT_BASE})"
    agg_exprs = {
        "n": f"count({amount})",
        "total": f"sum({_to_cents(amount)})",
        "uppers": f"sum({upper} * {upper})",
        "mixed": f"sum({upper} * {lower})",
        "lowers": f"sum({lower} * {lower})",
        "low": f"min({amount})",
        "high": f"max({amount})",
        "deviation": f"stddev_pop({amount})",
    }
    columns = {name: F.expr(expr) for name, expr in agg_exprs.items()}
    return F.struct(
        *((c.over(window) if window else c).alias(name) for name, c in columns.items())
    )


def mean(stats: str) -> Column:
    """Return the mean amount of a series."""
    return F.expr(f"double({stats}.total) / {stats}.n / 100")


def has_variance(stats: str) -> Column:
    """Return whether a series has at least two distinct amounts."""
    return F.expr(f"{stats}.low < {stats}.high")


def _max_abs_value(stats: str) -> Column:
    return F.expr(f"double(greatest({stats}.high, -{stats}.low))")


def _scaled_deviation(amount: str, stats: str) -> Column:
    """Return n times the amount's deviation from the mean, in cents."""
    return F.expr(f"{stats}.n * {_to_cents(amount)} - {stats}.total")


def _scaled_variance(stats: str) -> Column:
    """Return n squared times the variance of the cent amounts, or null if it could overflow."""
    sum_squares = f"({stats}.uppers * {_SPLIT_BASE} + 2 * {stats}.mixed) * {_SPLIT_BASE} + {stats}.lowers"
    exact = F.expr(f"{stats}.n * ({sum_squares}) - {stats}.total * {stats}.total")
    return F.when(
        _max_abs_value(stats) * 100 * F.col(f"{stats}.n") < _EXACT_BELOW, exact
    )


def z_score(amount: str, stats: str) -> Column:
    """Return the amount's z-score within its series, or 0 if the series has no variance."""
    scaled_stddev = F.coalesce(
        F.sqrt(_scaled_variance(stats)), F.expr(f"{stats}.deviation * {stats}.n * 100")
    )
    score = F.try_divide(_scaled_deviation(amount, stats).cast("double"), scaled_stddev)
    return F.when(has_variance(stats), score).otherwise(0.0)


def squared_threshold(threshold: float) -> Fraction:
    """Return the square of a z-score threshold's decimal value as an exact fraction."""
    return Fraction(max(threshold, 0)).limit_denominator(10**6) ** 2


def is_outlier(amount: str, stats: str, threshold: float) -> Column:
    """Return whether the absolute z-score is greater than or equal to `threshold`."""
    numerator, denominator = squared_threshold(threshold).as_integer_ratio()
    deviation = _scaled_deviation(amount, stats)
    lhs = F.try_multiply(F.try_multiply(deviation, deviation), F.lit(denominator))
    decimal_result = lhs >= F.try_multiply(_scaled_variance(stats), F.lit(numerator))

    margin = F.abs(z_score(amount, stats)) - threshold
    is_float_safe = (F.abs(margin) > _TOLERANCE) & (
        F.col(f"{stats}.deviation") > _TOLERANCE * _max_abs_value(stats)
    )

    n, total = f"{stats}.n", f"{stats}.total"
    deviation_sql = f"{n} * {_to_cents(amount)} - {total}"
    is_below_threshold = sum_is_negative(
        [
            (denominator, deviation_sql, deviation_sql),
            (numerator, total, total),
            (-numerator, n, f"{stats}.uppers", _SPLIT_BASE**2),
            (-numerator, n, f"{stats}.mixed", 2 * _SPLIT_BASE),
            (-numerator, n, f"{stats}.lowers"),
        ]
    )
    meets_threshold = F.coalesce(
        decimal_result, F.when(is_float_safe, margin > 0), ~is_below_threshold
    )
    return F.when(has_variance(stats), meets_threshold).otherwise(threshold <= 0)

"""Exact comparisons of products that exceed Spark's 38-digit decimal precision."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numbers are little-endian arrays of base-100 digits. Carry propagation is deferred to the end,
# which cannot overflow a long for up to five factors. Such a product has at most 95 digits.
_DIGITS = """
    transform(sequence(1, 95), place ->
        bigint(sign(factor))
        * bigint(substr(lpad(replace(string(factor), '-'), 190, '0'), -2 * place, 2)))
"""
_PRODUCT = f"""
    aggregate(
        transform(factors, factor -> {_DIGITS}),
        array_prepend(array_repeat(0L, 94), 1L),
        (a, b) -> transform(a, (_, place) ->
            aggregate(sequence(0, place), 0L, (digit, i) -> digit + a[i] * b[place - i])))
"""
_LAST_CARRY = """
    aggregate(total, 0L, (carry, digit) -> (carry + digit - pmod(carry + digit, 100)) div 100)
"""


def sum_is_negative(products: Sequence[Sequence[object]]) -> Column:
    """Return whether a sum of products, each of up to five integer SQL expressions, is negative.

    This takes milliseconds per row, so use it only where decimal arithmetic would overflow.
    """
    factor_lists = (
        ", ".join(f"cast({f} AS DECIMAL(38, 0))" for f in factors)
        for factors in products
    )
    return F.expr(f"""aggregate(
            array({", ".join(f"array({factors})" for factors in factor_lists)}),
            array_repeat(0L, 95),
            (total, factors) -> zip_with(total, {_PRODUCT}, (x, y) -> x + y),
            total -> {_LAST_CARRY} < 0)""")

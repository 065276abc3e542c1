"""Derive measures and assign order ids for draft orders."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.ranking import number_rows
from tallymart.schemas import MONEY

FIRST_ORDER_ID = 100000

# Minimum and maximum order cost, as a fraction of gross revenue.
COST_RATIO_BOUNDS = (Decimal("0.35"), Decimal("0.90"))


def _round_to_cents(amount: Column) -> Column:
    return F.round(amount, 2).try_cast(MONEY)


def derive_measures(drafts: DataFrame) -> DataFrame:
    """Add gross revenue, net revenue, cost and profit from units, price, discount and `cost_ratio`.

    Each amount is rounded to cents before the next one uses it, and is null on a null input or
    overflow. Cost is based on gross revenue, so a deep discount results in a loss.
    """
    lower, upper = COST_RATIO_BOUNDS
    raw_ratio = F.col("cost_ratio")
    cost_ratio = (
        F.when(raw_ratio < lower, lower)
        .when(raw_ratio > upper, upper)
        .otherwise(raw_ratio)
    )
    gross = F.col("gross_revenue")
    return (
        drafts.withColumn(
            "gross_revenue", _round_to_cents(F.col("units_sold") * F.col("unit_price"))
        )
        .withColumn("net_revenue", _round_to_cents(gross * (1 - F.col("discount_pct"))))
        .withColumn("cost", _round_to_cents(gross * cost_ratio))
        .withColumn("profit", _round_to_cents(F.col("net_revenue") - F.col("cost")))
    )


def assign_sequential_ids(
    drafts: DataFrame, key: str = "draft_id", first_id: int = FIRST_ORDER_ID
) -> DataFrame:
    """Assign consecutive `order_id`s, ordered by date and then `key`. Null dates sort last."""
    return number_rows(
        drafts, [F.asc_nulls_last("order_date"), key], "order_id", first=first_id
    )

"""Audits of stored orders, covering values that are not validated at load time."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import order_month
from tallymart.functions.money import or_zero
from tallymart.operators.id_sets import find_id_runs
from tallymart.operators.star import join_dimensions
from tallymart.operators.totals import union_all
from tallymart.policy import RETAILER_POLICY, DiscountPolicy, rate_literal
from tallymart.schemas import CHANNEL, DATE
from tallymart.sources.warehouse import Warehouse

# Gap detection runs within blocks of 2^20 ids, then within blocks of 2^42, then globally.
_BLOCK_BITS = (20, 42)


def find_inconsistent_measures(
    fact: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return stored amounts that differ from their recomputed values by more than `tolerance`."""
    expected_values = {
        "gross_revenue": F.col("units_sold") * F.col("unit_price"),
        "net_revenue": F.round(F.col("gross_revenue") * (1 - F.col("discount_pct")), 2),
        "profit": F.col("net_revenue") - F.col("cost"),
    }
    mismatches = [
        F.when(
            F.abs(F.col(measure) - expected) > tolerance,
            F.struct(
                F.lit(measure).alias("measure"),
                F.col(measure).alias("stored"),
                expected.cast("decimal(38,2)").alias("expected"),
                (F.col(measure) - expected).cast("decimal(38,2)").alias("difference"),
            ),
        )
        for measure, expected in expected_values.items()
    ]
    return fact.select("order_id", F.inline(F.array(*mismatches))).dropna(
        subset="measure"
    )


def discount_compliance(
    warehouse: Warehouse, policy: DiscountPolicy = RETAILER_POLICY
) -> DataFrame:
    """Count orders outside the discount band and sum the excess discount, by channel and month."""
    low, high = policy.band()
    high = high + F.when(
        policy.in_holidays(), rate_literal(policy.holiday_extra[1])
    ).otherwise(rate_literal(0))
    orders = (
        join_dimensions(warehouse.fact, warehouse, CHANNEL, DATE)
        .filter(F.col("channel").isin(*policy.bands))
        .withColumns({"low": low, "excess": F.col("discount_pct") - high})
    )
    is_above_band = F.col("excess") > 0
    excess_discount = F.sum(
        F.when(is_above_band, F.col("gross_revenue") * F.col("excess"))
    )
    return orders.groupBy("channel", order_month()).agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("discount_pct") < F.col("low")).alias("below_band"),
        F.count_if(is_above_band).alias("above_band"),
        or_zero(F.round(excess_discount, 2)).alias("excess_discount"),
    )


def find_id_gaps(orders: DataFrame) -> DataFrame:
    """Return the ranges of missing order ids between the minimum and maximum id.

    Gaps are detected between adjacent runs of consecutive ids within a block. Each block is then
    collapsed into one run for the next level, limiting window partitions to about four million rows.
    """
    runs = find_id_runs(orders)
    levels = []
    for block in [*(F.shiftright("first", bits) for bits in _BLOCK_BITS), F.lit("all")]:
        previous_end = F.lag("last").over(Window.partitionBy("block").orderBy("first"))
        runs = runs.withColumn("block", block)
        levels.append(runs.select("first", previous_end.alias("previous")))
        runs = runs.groupBy("block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
    start = F.col("previous") + 1
    end = F.col("first") - 1
    return (
        union_all(levels)
        .filter(start < F.col("first"))
        .select(start.alias("gap_start"), end.alias("gap_end"))
        .withColumn("missing_ids", F.col("gap_end") - F.col("gap_start") + 1)
    )

"""Aggregation helpers for orders and pre-aggregated order totals."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.money import total, sum_order_amounts
from tallymart.schemas import MONEY


def sum_measures(sales: DataFrame) -> list[Column]:
    """Return aggregates for `orders` and any units, revenue and profit columns in `sales`.

    Input with an `orders` column is treated as pre-aggregated, so its order counts are summed.
    """
    columns = sales.columns
    order_count = (
        F.coalesce(F.sum("orders"), F.lit(0)) if "orders" in columns else F.count("*")
    )

    def sum_amounts(name: str) -> Column:
        return (
            sum_order_amounts(name)
            if sales.schema[name].dataType == MONEY
            else total(name)
        )

    agg_funcs = {"units_sold": F.sum, "net_revenue": sum_amounts, "profit": sum_amounts}
    sums = [
        func(name).alias(name) for name, func in agg_funcs.items() if name in columns
    ]
    return [order_count.alias("orders"), *sums]


def aggregate_totals(
    sales: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate orders, units, revenue and profit by `keys`, plus any extra named aggregates."""
    aliased_aggs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return sales.groupBy(*keys).agg(*sum_measures(sales), *aliased_aggs)


def weighted_mode(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the value with the highest count. Ties go to the smallest value."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

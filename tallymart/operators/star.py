"""Query the star schema by joining the fact table to its dimensions and aggregating it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import skew_safe_join, with_size_stats
from tallymart.operators.totals import union_all, aggregate_totals
from tallymart.schemas import CATEGORY, DATE, NAMED_DIMENSIONS, PRODUCT, Dimension
from tallymart.sources.scratch import stage
from tallymart.sources.warehouse import Warehouse

CUBE_DIMENSIONS = (DATE, *NAMED_DIMENSIONS)

WIDE_COLUMNS = (
    "order_id",
    "order_date",
    "year",
    "month",
    "region",
    "channel",
    "customer_segment",
    "category",
    "product_name",
    "units_sold",
    "unit_price",
    "discount_pct",
    "net_revenue",
    "profit",
)


def members(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return a dimension table with its label column renamed to match the flat order schema."""
    return warehouse[dimension.table].withColumnRenamed(
        dimension.label, dimension.column
    )


def join_dimensions(
    sales: DataFrame, warehouse: Warehouse, *dimensions: Dimension, how: str = "inner"
) -> DataFrame:
    """Join dimension attributes by surrogate key. An inner join drops unmatched sales.

    The category is joined through the product, so pass `PRODUCT` before `CATEGORY`.
    """
    for dimension in dimensions:
        dim_table = members(warehouse, dimension)
        if dimension is PRODUCT:
            sales = skew_safe_join(sales, dim_table, [dimension.key], how)
        else:
            sales = sales.join(dim_table, dimension.key, how)
    return sales


def with_category_ids(
    sales: DataFrame, warehouse: Warehouse, how: str = "inner"
) -> DataFrame:
    """Add `category_id`. Selecting only the keys lets far more products fit in a broadcast."""
    category_lookup = warehouse[PRODUCT.table].select(PRODUCT.key, CATEGORY.key)
    return skew_safe_join(sales, with_size_stats(category_lookup), [PRODUCT.key], how)


def with_product_names(totals: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add product name and category to totals. With few rows per product, there is no key skew."""
    return join_dimensions(
        totals.join(warehouse[PRODUCT.table], PRODUCT.key), warehouse, CATEGORY
    )


def denormalize_orders(warehouse: Warehouse) -> DataFrame:
    """Inner-join the fact table to all six dimensions, keeping every key, attribute and measure."""
    return join_dimensions(warehouse.fact, warehouse, PRODUCT, *CUBE_DIMENSIONS)


def sales_wide(warehouse: Warehouse) -> DataFrame:
    """Return the denormalized sales view that the dashboard filters."""
    return denormalize_orders(warehouse).select(*WIDE_COLUMNS)


def aggregate_by_dimensions(
    warehouse: Warehouse,
    *dimensions: Dimension,
    per: Sequence[Column] | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate the fact table by the given dimensions, excluding unmatched rows.

    Facts are aggregated by their narrow surrogate keys before dates and names are joined. Use `per`
    instead of `DATE` when daily grain isn't needed: facts must still match the date dimension, and
    are grouped by these expressions over its columns.
    """
    sales = warehouse.fact
    keys = [dimension.key for dimension in dimensions]
    if CATEGORY in dimensions and CATEGORY.key not in sales.columns:
        if len(dimensions) == 1 and per is None and not extra_aggs:
            sales = aggregate_totals(sales, PRODUCT.key).join(
                warehouse[PRODUCT.table], PRODUCT.key
            )
        else:
            sales = with_category_ids(sales, warehouse)
    if per is not None:
        sales = join_dimensions(sales, warehouse, DATE)
        keys = [*per, *keys]
    return join_dimensions(
        aggregate_totals(sales, *keys, **extra_aggs), warehouse, *dimensions
    )


def build_daily_cube(warehouse: Warehouse, **extra_aggs: Column) -> DataFrame:
    """Aggregate by day, region, channel, segment and category, the finest grain filters need.

    The row count is bounded by the dimensions' cardinality, regardless of order volume.
    """
    return aggregate_by_dimensions(warehouse, *CUBE_DIMENSIONS, **extra_aggs)


def build_period_cube(
    warehouse: Warehouse, *periods: Column, **extra_aggs: Column
) -> DataFrame:
    """Aggregate like `build_daily_cube`, but by coarser `periods`, or over all time if omitted."""
    return aggregate_by_dimensions(
        warehouse, *NAMED_DIMENSIONS, per=periods, **extra_aggs
    )


def preaggregate_warehouse(warehouse: Warehouse, *dimensions: Dimension) -> Warehouse:
    """Return the warehouse with its fact table pre-aggregated by `dimensions` in a single pass.

    Reports over those dimensions can then run without rescanning the fact table. Unmatched fact
    rows are kept, so report results are unchanged.
    """
    sales = warehouse.fact
    if CATEGORY in dimensions:
        sales = with_category_ids(sales, warehouse, "left")
    totals = aggregate_totals(sales, *(dimension.key for dimension in dimensions))
    return warehouse.replacing(fact_sales=stage(totals))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    return union_all(
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in tables.items()
    )

"""Build the star schema's dimension and fact tables from flat orders.

Names are compared exactly and sorted by code point. A member's surrogate key is its position in
that order, so a full build must always replace the fact and dimension tables together.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import date_key, quarter_name
from tallymart.operators.feed import has_any_null
from tallymart.operators.joins import skew_safe_join, with_size_stats
from tallymart.operators.ranking import number_rows
from tallymart.operators.star import members
from tallymart.operators.totals import union_all
from tallymart.schemas import (
    CATEGORY,
    CHANNEL,
    DATE,
    DIMENSIONS,
    FACT_COLUMNS,
    NAMED_DIMENSIONS,
    PRODUCT,
    REGION,
    SEGMENT,
    WAREHOUSE_TABLES,
    Dimension,
)
from tallymart.session import run_concurrently
from tallymart.sources.scratch import stage
from tallymart.sources.warehouse import Warehouse

_SURROGATE_KEY_DIMENSIONS = (*NAMED_DIMENSIONS, PRODUCT)
_MEMBER_KEY = ["dimension", "parent", "member_name"]


def _with_calendar_attributes(dates: DataFrame) -> DataFrame:
    return dates.select(
        date_key("order_date").alias("date_id"),
        "order_date",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.monthname("order_date").alias("month_name"),
        quarter_name("order_date").alias("quarter"),
    )


def date_dimension(orders: DataFrame) -> DataFrame:
    """Build the date dimension with one row per order date. Days without orders are omitted."""
    return _with_calendar_attributes(orders.select("order_date").dropna().distinct())


def _extract_members(df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Unpivot dimension columns into member rows. Only products have a `parent`: their category.

    A date's `member_name` is its number of days since the Unix epoch.
    """
    name_overrides = {DATE: F.unix_date(DATE.column).cast("string")}
    member_structs = [
        F.struct(
            F.lit(dimension.column).alias("dimension"),
            (F.col("category") if dimension is PRODUCT else F.lit("")).alias("parent"),
            name_overrides.get(dimension, F.col(dimension.column)).alias("member_name"),
        )
        for dimension in dimensions
    ]
    return df.select(F.inline(F.array(*member_structs))).dropna()


def _assign_member_ids(distinct_members: DataFrame) -> DataFrame:
    return number_rows(
        distinct_members, ["parent", "member_name"], "member_id", "dimension"
    )


def build_dimension_members(
    orders: DataFrame, dimensions: Sequence[Dimension] = _SURROGATE_KEY_DIMENSIONS
) -> DataFrame:
    """Extract distinct members in a single pass and assign ids from 1 within each dimension."""
    return _assign_member_ids(_extract_members(orders, dimensions).distinct())


def _select_named_dimension(
    keyed_members: DataFrame, dimension: Dimension
) -> DataFrame:
    return keyed_members.filter(F.col("dimension") == dimension.column).select(
        F.col("member_id").alias(dimension.key),
        F.col("member_name").alias(dimension.label),
    )


def _select_product_dimension(
    keyed_members: DataFrame, dim_category: DataFrame
) -> DataFrame:
    products = keyed_members.filter(F.col("dimension") == PRODUCT.column).select(
        F.col("member_id").alias("product_id"),
        F.col("member_name").alias("product_name"),
        F.col("parent").alias("category_name"),
    )
    joined = skew_safe_join(products, with_size_stats(dim_category), ["category_name"])
    return joined.select("product_id", "product_name", "category_id")


def product_dimension(orders: DataFrame) -> DataFrame:
    """Build the product dimension, numbering distinct (category, product name) pairs in order."""
    keyed_members = build_dimension_members(orders, (CATEGORY, PRODUCT))
    return _select_product_dimension(
        keyed_members, _select_named_dimension(keyed_members, CATEGORY)
    )


def build_dimensions(orders: DataFrame) -> dict[str, DataFrame]:
    """Build all six dimensions in a single pass over the orders, keyed by table name."""
    keyed_members = build_dimension_members(orders, DIMENSIONS)
    tables = {
        d.table: _select_named_dimension(keyed_members, d) for d in NAMED_DIMENSIONS
    }
    tables[PRODUCT.table] = _select_product_dimension(
        keyed_members, tables[CATEGORY.table]
    )
    date_members = keyed_members.filter(F.col("dimension") == DATE.column)
    order_date = F.date_from_unix_date(F.col("member_name").try_cast("int"))
    tables[DATE.table] = _with_calendar_attributes(
        date_members.select(order_date.alias("order_date"))
    )
    return tables


def _find_new_dates(
    orders: DataFrame, dim_date: DataFrame, max_existing_id: int | None
) -> DataFrame:
    """Find new dates, reassigning colliding yyyyMMdd ids above the maximum id in date order."""
    dates = date_dimension(orders)
    existing_ids = dim_date.select("date_id", F.lit(True).alias("taken"))
    new_dates = dates.join(dim_date, "order_date", "left_anti").join(
        existing_ids, "date_id", "left"
    )
    max_id = F.greatest(
        F.max("date_id").over(Window.partitionBy()), F.lit(max_existing_id)
    )
    fallback_id = max_id + F.count("taken").over(Window.orderBy("order_date"))
    date_id = F.when(F.col("taken"), fallback_id).otherwise(F.col("date_id"))
    return new_dates.withColumn("date_id", date_id).select(*dates.columns)


def find_new_dimension_rows(
    orders: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Return the rows to insert into each dimension for these orders, keyed by table name.

    New surrogate keys start after the maximum in any warehouse table, so an orphaned fact row never
    matches a new member by accident.
    """
    products = warehouse[PRODUCT.table].join(
        members(warehouse, CATEGORY), "category_id"
    )
    existing_members = [
        _extract_members(members(warehouse, d), [d]) for d in NAMED_DIMENSIONS
    ]
    existing_members = union_all(
        [*existing_members, _extract_members(products, [PRODUCT])]
    )
    new_members = (
        _extract_members(orders, _SURROGATE_KEY_DIMENSIONS)
        .distinct()
        .join(existing_members, _MEMBER_KEY, "left_anti")
    )

    warehouse_rows = union_all(warehouse[name] for name in WAREHOUSE_TABLES)
    max_ids_df = warehouse_rows.agg(*(F.max(d.key).alias(d.column) for d in DIMENSIONS))
    keyed_members, max_ids = run_concurrently(
        orders.sparkSession, [lambda: _assign_member_ids(new_members), max_ids_df.first]
    )
    id_offset = F.coalesce(
        *(
            F.when(F.col("dimension") == d.column, max_ids[d.column] or 0)
            for d in _SURROGATE_KEY_DIMENSIONS
        )
    )
    keyed_members = keyed_members.withColumn(
        "member_id", F.col("member_id") + id_offset
    )

    tables = {
        d.table: _select_named_dimension(keyed_members, d) for d in NAMED_DIMENSIONS
    }
    categories = warehouse[CATEGORY.table].unionByName(tables[CATEGORY.table])
    tables[PRODUCT.table] = _select_product_dimension(keyed_members, categories)
    tables[DATE.table] = _find_new_dates(
        orders, warehouse[DATE.table], max_ids[DATE.column]
    )
    return tables


def _with_surrogate_keys(
    orders: DataFrame, warehouse: Warehouse, *dimensions: Dimension
) -> DataFrame:
    for dimension in dimensions:
        key_lookup = members(warehouse, dimension).select(
            dimension.column, dimension.key
        )
        orders = orders.join(key_lookup, dimension.column, "left")
    return orders


def lookup_surrogate_keys(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the date, region, channel and segment ids. `resolved` is true if none is null."""
    keyed_orders = _with_surrogate_keys(orders, warehouse, REGION, CHANNEL, SEGMENT)
    keyed_orders = keyed_orders.withColumn("date_id", date_key("order_date"))
    has_missing_key = has_any_null(["date_id", "region_id", "channel_id", "segment_id"])
    return keyed_orders.withColumn("resolved", ~has_missing_key)


def lookup_product_key(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add `category_id` and `product_id`, null if unmatched. Names match within their category."""
    with_category = _with_surrogate_keys(orders, warehouse, CATEGORY)
    return skew_safe_join(
        with_category, warehouse[PRODUCT.table], ["category_id", "product_name"], "left"
    )


def build_fact(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Build the fact table from orders, keeping every row and copying measures unchanged."""
    keyed_orders = _with_surrogate_keys(
        orders, warehouse, DATE, REGION, CHANNEL, SEGMENT
    )
    return lookup_product_key(keyed_orders, warehouse).select(*FACT_COLUMNS)


def build_star_schema(orders: DataFrame) -> Warehouse:
    """Build the fact table and six dimensions from orders, without publishing them."""
    dimensions = build_dimensions(orders)
    staged = run_concurrently(
        orders.sparkSession, [partial(stage, t) for t in dimensions.values()]
    )
    tables = dict(zip(dimensions, staged))
    return Warehouse.of(fact_sales=build_fact(orders, Warehouse.of(**tables)), **tables)

"""Entry points that run the dimensional modelling operators on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators import dimensions, orders, star
from tallymart.operators.feed import get_latest_valid_orders
from tallymart.schemas import (
    CATEGORY,
    DATE,
    FACT_KEYS,
    FEED,
    NAMED_DIMENSIONS,
    ORDER_COLUMNS,
    PRODUCT,
    REGION,
)
from tallymart.sources.scratch import stage
from tallymart.sources.tables import read_feed, read_table
from tallymart.sources.warehouse import open_warehouse


def build_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the feed's regions, channels, segments and categories, each sorted with ids from 1."""
    keyed_members = dimensions.build_dimension_members(
        read_feed(spark, tables_dir), NAMED_DIMENSIONS
    )
    return keyed_members.select("dimension", "member_id", "member_name")


def build_date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the date dimension from the feed's order dates."""
    return dimensions.date_dimension(read_feed(spark, tables_dir))


def build_product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the product dimension from the feed, with product and category ids."""
    return dimensions.product_dimension(read_feed(spark, tables_dir))


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the star schema from valid orders and return it denormalized, with ids and names."""
    valid_orders = stage(
        get_latest_valid_orders(read_feed(spark, tables_dir)).select(*ORDER_COLUMNS)
    )
    warehouse = dimensions.build_star_schema(valid_orders)
    return star.denormalize_orders(warehouse).select(
        *ORDER_COLUMNS, *FACT_KEYS, "category_id"
    )


def lookup_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up each feed row's date, region, channel and segment ids, and flag if all resolved."""
    feed = read_feed(spark, tables_dir)
    warehouse = open_warehouse(spark, tables_dir)
    return dimensions.lookup_surrogate_keys(feed, warehouse).select(
        "feed_seq",
        "order_id",
        "date_id",
        "region_id",
        "channel_id",
        "segment_id",
        "resolved",
    )


def lookup_product_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up each feed row's category and product ids, null if not found in the warehouse."""
    feed = read_feed(spark, tables_dir)
    warehouse = open_warehouse(spark, tables_dir)
    keyed_feed = dimensions.lookup_product_key(feed, warehouse)
    return keyed_feed.select("feed_seq", "order_id", "category_id", "product_id")


def join_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join fact rows to their calendar attributes and region name."""
    warehouse = open_warehouse(spark, tables_dir)
    date_columns = ("order_date", "year", "month", "month_name", "quarter")
    joined = star.join_dimensions(warehouse.fact, warehouse, DATE, REGION)
    return joined.select("order_id", *date_columns, "region", "net_revenue", "profit")


def join_product_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join fact rows to their product name and category."""
    warehouse = open_warehouse(spark, tables_dir)
    return star.join_dimensions(warehouse.fact, warehouse, PRODUCT, CATEGORY).select(
        "order_id",
        "product_id",
        "product_name",
        "category",
        "units_sold",
        "net_revenue",
        "profit",
    )


def sales_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one denormalized row per fact row that matches all six dimensions."""
    return star.sales_wide(open_warehouse(spark, tables_dir))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return row counts for the feed and the seven warehouse tables."""
    warehouse = open_warehouse(spark, tables_dir)
    return star.row_counts({FEED: read_feed(spark, tables_dir), **warehouse.tables()})


def derive_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute gross revenue, net revenue, cost and profit for each draft order."""
    with_measures = orders.derive_measures(
        read_table(spark, tables_dir, "order_drafts")
    )
    return with_measures.select(
        "draft_id", "gross_revenue", "net_revenue", "cost", "profit"
    )


def assign_sequential_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign consecutive order ids to draft orders in date order."""
    drafts = read_table(spark, tables_dir, "order_drafts").select(
        "draft_id", "order_date"
    )
    return orders.assign_sequential_ids(drafts)

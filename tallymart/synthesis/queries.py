"""Run the synthesis steps on the order drafts, catalog and date ranges in a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.functions.draws import RandomDraws
from tallymart.operators import series
from tallymart.policy import RETAILER_POLICY
from tallymart.sources.scratch import create_scratch_folder
from tallymart.sources.tables import read_table
from tallymart.sources.warehouse import open_warehouse
from tallymart.synthesis import columns, transactions

_DRAWS = RandomDraws("draft_id")


def _read_drafts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_drafts")


def _read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "category_catalog")


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per calendar day in each saved selection's date range."""
    days = series.date_spine(read_table(spark, tables_dir, "saved_slices"))
    return days.select("slice_id", "day", "day_number")


def expand_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replicate each dated draft by a sampled seasonal volume."""
    drafts = _read_drafts(spark, tables_dir).select("draft_id", "order_date")
    return columns.expand_by_volume(drafts, _DRAWS)


def assign_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each draft a region, channel, segment and category by weighted random sampling."""
    generated = columns.assign_weighted(
        _read_drafts(spark, tables_dir).select("draft_id"), _DRAWS
    )
    return columns.assign_category(generated, _read_catalog(spark, tables_dir), _DRAWS)


def attach_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each draft's catalog price and cost ratio, and a random product from its category."""
    drafts = _read_drafts(spark, tables_dir)
    catalog = _read_catalog(spark, tables_dir)
    enriched = columns.attach_catalog(drafts, catalog, _DRAWS)
    return enriched.select(
        "draft_id", "category", "base_price", "cost_ratio", "product_name"
    )


def synthesize_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample units, price and cost ratio for each draft whose category is in the catalog."""
    drafts = _read_drafts(spark, tables_dir)
    catalog = _read_catalog(spark, tables_dir)
    enriched = columns.attach_catalog(drafts, catalog, _DRAWS, "inner")
    generated = columns.synthesize_numeric_columns(enriched, _DRAWS)
    return generated.select(
        "draft_id", "category", "units_sold", "unit_price", "cost_ratio"
    )


def apply_discount_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample a discount for each draft from its channel's band."""
    generated = columns.apply_discount_policy(
        _read_drafts(spark, tables_dir), RETAILER_POLICY, _DRAWS
    )
    return generated.select("draft_id", "channel", "base_discount", "discount_pct")


def generate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate three years of orders from the catalog, write them as CSV and read them back."""
    output_dir = create_scratch_folder(spark, "generated")
    return transactions.publish_generated_orders(
        _read_catalog(spark, tables_dir), output_dir
    )


def generate_matching_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate synthetic orders from the catalog, matching the warehouse's daily order counts."""
    warehouse = open_warehouse(spark, tables_dir)
    return transactions.generate_matching_orders(
        warehouse, _read_catalog(spark, tables_dir)
    )

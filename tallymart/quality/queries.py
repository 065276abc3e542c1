"""Entry points for running data quality checks on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.feed import get_latest_valid_orders
from tallymart.quality import audits, changes, constraints, profiles
from tallymart.schemas import ORDER_COLUMNS
from tallymart.sources.tables import read_feed
from tallymart.sources.warehouse import open_warehouse


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count nulls in each order column of the feed."""
    return constraints.null_counts(read_feed(spark, tables_dir), ORDER_COLUMNS)


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate order ids in the feed that would violate the fact table's primary key."""
    return constraints.find_duplicate_order_ids(read_feed(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count orphaned rows for each of the warehouse's six foreign keys."""
    return constraints.orphan_counts(open_warehouse(spark, tables_dir))


def check_measure_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find stored amounts that differ from their recomputed values by more than a cent."""
    return audits.find_inconsistent_measures(open_warehouse(spark, tables_dir).fact)


def check_discount_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count orders discounted outside their channel's band, by channel and month."""
    return audits.discount_compliance(open_warehouse(spark, tables_dir))


def order_id_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ranges of order ids missing from the warehouse."""
    return audits.find_id_gaps(open_warehouse(spark, tables_dir).fact)


def profile_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute summary statistics for the feed's seven measures."""
    return profiles.profile_measures(read_feed(spark, tables_dir))


def member_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find names in the feed that differ only in case, whitespace or Unicode form."""
    return profiles.find_spelling_variants(read_feed(spark, tables_dir))


def reconcile_feed_with_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the inserts and updates from loading the feed's latest valid orders."""
    valid_orders = get_latest_valid_orders(read_feed(spark, tables_dir))
    return changes.reconcile(valid_orders, open_warehouse(spark, tables_dir))


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how late-arriving and corrected orders changed each month after it closed."""
    return changes.restated_months(read_feed(spark, tables_dir))

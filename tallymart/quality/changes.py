"""Reconcile incoming corrections with stored orders and compute restatements of closed months."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.dates import month_start, order_month
from tallymart.functions.money import or_zero, total_or_zero
from tallymart.operators.id_sets import semi_join_batch
from tallymart.operators.star import CUBE_DIMENSIONS, join_dimensions
from tallymart.schemas import ORDER_COLUMNS, PRODUCT, TOTAL
from tallymart.sources.scratch import stage
from tallymart.sources.warehouse import Warehouse


def reconcile(orders: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Classify each incoming order as new, same or changed, and list the changed columns.

    A stored value that can't be resolved because its dimension row is missing counts as changed.
    """
    # Only facts that appear in the incoming batch need the dimension joins.
    matched_facts = stage(semi_join_batch(warehouse.fact, orders))
    stored = join_dimensions(
        matched_facts, warehouse, PRODUCT, *CUBE_DIMENSIONS, how="left"
    )
    stored = stored.select("order_id", F.struct(*ORDER_COLUMNS[1:]).alias("stored"))

    is_new = F.col("stored").isNull()
    column_diffs = [
        F.when(~F.col(c).eqNullSafe(F.col("stored")[c]), c) for c in ORDER_COLUMNS[1:]
    ]
    compared = orders.join(stored, "order_id", "left").withColumn(
        "changed_columns",
        F.when(~is_new, F.nullif(F.concat_ws(",", *column_diffs), F.lit(""))),
    )
    status = (
        F.when(is_new, "new")
        .when(F.isnull("changed_columns"), "same")
        .otherwise("changed")
    )
    revenue_change = F.col("net_revenue") - or_zero("stored.net_revenue")
    return compared.select(
        "order_id",
        status.alias("status"),
        "changed_columns",
        revenue_change.cast(TOTAL).alias("revenue_change"),
    )


def restated_months(feed: DataFrame) -> DataFrame:
    """Compare each month's order count and revenue at month-end close with their current values."""
    version = F.struct("feed_seq", order_month(), "net_revenue")
    # Only the latest version received in a month can be current at a month-end close, so
    # deduplicate to at most one row per order and calendar month.
    monthly_versions = (
        feed.dropna()
        .groupBy(
            "order_id", month_start(F.col("received_at").cast("date")).alias("received")
        )
        .agg(F.max_by(version, "feed_seq").alias("version"))
    )
    order_window = Window.partitionBy("order_id").orderBy("received")
    validity_intervals = monthly_versions.select(
        "received",
        F.lead("received").over(order_window).alias("until"),
        F.max("version").over(order_window).alias("current"),
    )
    month = F.col("current.month")
    revenue = F.col("current.net_revenue")
    is_latest = F.col("until").isNull()
    is_valid_at_close = (F.col("received") <= month) & (
        is_latest | (month < F.col("until"))
    )
    totals = (
        validity_intervals.filter(is_valid_at_close | is_latest)
        .groupBy(month.alias("month"))
        .agg(
            F.count_if(is_valid_at_close).alias("orders_at_close"),
            total_or_zero(F.when(is_valid_at_close, revenue)).alias("revenue_at_close"),
            F.count_if(is_latest).alias("final_orders"),
            total_or_zero(F.when(is_latest, revenue)).alias("final_revenue"),
        )
    )
    restatement = F.col("final_revenue") - F.col("revenue_at_close")
    return totals.withColumn("restatement", restatement.cast(TOTAL))

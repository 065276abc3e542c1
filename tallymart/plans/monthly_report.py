"""A materialized monthly report, updated incrementally with new and corrected orders.

An order book with each order's month and amounts is stored alongside the report. Updates therefore
never read the warehouse and can run before or after the warehouse merge.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.dates import order_month
from tallymart.operators.star import join_dimensions
from tallymart.operators.totals import aggregate_totals
from tallymart.plans import order_book
from tallymart.schemas import DATE
from tallymart.session import run_concurrently
from tallymart.sources.publishing import PendingSnapshot, Release, require_snapshot
from tallymart.sources.warehouse import Warehouse

REPORT = "monthly_report"


def _select_report_inputs(orders: DataFrame, *extra_cols: str) -> DataFrame:
    return orders.select(
        "order_id", order_month(), "net_revenue", "profit", *extra_cols
    )


def create_report(warehouse: Warehouse, root: str) -> Release:
    """Publish monthly order counts, revenue and profit, partitioned by month."""
    orders = _select_report_inputs(join_dimensions(warehouse.fact, warehouse, DATE))
    monthly_totals = aggregate_totals(orders, "month")
    draft = PendingSnapshot(orders.sparkSession, root, empty=True)
    run_concurrently(
        draft.spark,
        [
            partial(draft.write, REPORT, monthly_totals, "month"),
            partial(order_book.open_book, draft, orders),
        ],
    )
    return draft.publish()


def update_report(feed: DataFrame, root: str) -> Release:
    """Apply the feed's complete rows, rewriting only the affected month partitions."""
    require_snapshot(feed.sparkSession, root, "monthly report")
    draft = PendingSnapshot(feed.sparkSession, root)

    def rewrite_months(deltas: DataFrame) -> list[str]:
        months = deltas.select(F.col("month").cast("string")).distinct()
        affected_months = sorted(row["month"] for row in months.collect())
        updated_totals = order_book.apply_deltas(
            draft.read(REPORT, affected_months), deltas, ["month"]
        )
        draft.replace_partitions(REPORT, updated_totals, "month", affected_months)
        return affected_months

    (rewritten_months,) = order_book.upsert(
        draft, _select_report_inputs(feed.dropna(), "feed_seq"), rewrite_months
    )
    return draft.publish(touched_months=rewritten_months)


def compare_reports(before: Release, after: Release) -> DataFrame:
    """Compare monthly totals before and after an update, flagging rewritten months as `touched`."""
    previous_totals = before.read(REPORT).select(
        "month",
        F.col("orders").alias("orders_before"),
        F.col("net_revenue").alias("revenue_before"),
    )
    is_touched = F.col("month").cast("string").isin(after.notes["touched_months"])
    comparison = previous_totals.join(after.read(REPORT), "month", "full")
    return comparison.fillna(0).withColumn("touched", is_touched)

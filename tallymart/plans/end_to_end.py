"""End-to-end batch pipeline: stage feed orders as CSV, load the warehouse and export reports."""

from pyspark.sql import DataFrame

from tallymart.operators.feed import get_latest_valid_orders
from tallymart.plans.load import load_orders
from tallymart.plans.report_export import export_reports
from tallymart.sources.order_csv import read_orders_csv, write_orders_csv
from tallymart.sources.publishing import PendingSnapshot, get_latest_snapshot

# Each stage reads the previous stage's output and publishes to a folder named after itself.
STAGES = ("raw", "warehouse", "reports")


def run_stages(
    feed: DataFrame, root: str, run_id: str, through: str = STAGES[-1]
) -> list[str]:
    """Run the stages up to and including `through`, and return the names of those executed.

    Each stage records `run_id` in its snapshot metadata. Rerunning with the same id skips
    completed stages, while a new id runs them all.
    """
    spark = feed.sparkSession
    raw_path, warehouse_path, reports_path = (f"{root}/{name}" for name in STAGES)

    def read_staged_orders() -> DataFrame:
        # Only complete orders were written, so a name read back as null was an empty string.
        return read_orders_csv(spark, raw_path).fillna("")

    def publish_reports() -> None:
        export_reports(spark, warehouse_path, reports_path)
        PendingSnapshot(spark, reports_path).publish(run_id=run_id)

    steps = {
        "raw": lambda: write_orders_csv(
            get_latest_valid_orders(feed), raw_path, run_id=run_id
        ),
        "warehouse": lambda: load_orders(
            read_staged_orders(), warehouse_path, run_id=run_id
        ),
        "reports": publish_reports,
    }
    executed_stages = []
    for name in STAGES[: STAGES.index(through) + 1]:
        snapshot = get_latest_snapshot(spark, f"{root}/{name}")
        if (
            executed_stages
            or snapshot is None
            or snapshot.notes.get("run_id") != run_id
        ):
            steps[name]()
            executed_stages.append(name)
    return executed_stages

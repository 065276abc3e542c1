"""Trial runs of the batch jobs against a folder of tables.

Each function runs a job in its own scratch folder and returns the output written there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.feed import get_latest_valid_orders
from tallymart.operators.star import row_counts
from tallymart.operators.totals import union_all
from tallymart.plans import (
    dashboard_export,
    end_to_end,
    history,
    ingest,
    load,
    merge,
    monthly_report,
    repair,
    report_export,
    sql_scripts,
)
from tallymart.quality.constraints import DUPLICATE_IDS, ROWS_WITH_NULL, ConstraintError
from tallymart.sources.exports import invalid_records, restore_exports
from tallymart.sources.fixed_csv import read_saved_csv
from tallymart.sources.order_csv import read_orders_csv, write_orders_csv
from tallymart.sources.publishing import publish_tables
from tallymart.sources.scratch import create_scratch_folder, stage
from tallymart.sources.tables import read_feed, read_table
from tallymart.sources.warehouse import open_warehouse


def read_transactions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore and ingest the archived CSV exports, and return the valid, typed records."""
    work_dir = create_scratch_folder(spark, "import")
    landing_dir = restore_exports(
        read_table(spark, tables_dir, "export_lines"), f"{work_dir}/landing"
    )
    return ingest.import_exports(spark, landing_dir, f"{work_dir}/imported").read(
        "orders"
    )


def check_csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the invalid archived CSV records and read them back."""
    rejected = invalid_records(read_table(spark, tables_dir, "export_lines"))
    snapshot = publish_tables(
        spark, create_scratch_folder(spark, "refused"), quarantine=rejected
    )
    return snapshot.read("quarantine")


def write_transactions_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the feed's order columns as CSV and read them back."""
    folder = create_scratch_folder(spark, "export")
    write_orders_csv(read_feed(spark, tables_dir), folder)
    return read_orders_csv(spark, folder)


def load_warehouse_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load a warehouse from the archived CSV exports and return its row counts."""
    work_dir = create_scratch_folder(spark, "load")
    landing_dir = restore_exports(
        read_table(spark, tables_dir, "export_lines"), f"{work_dir}/landing"
    )
    return load.export_load_counts(
        load.load_exports(spark, landing_dir, f"{work_dir}/warehouse")
    )


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the warehouse from the feed and return its fact table."""
    root = create_scratch_folder(spark, "warehouse")
    load.load_feed(read_feed(spark, tables_dir), root)
    return open_warehouse(spark, root).fact


def refresh_warehouse_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt a strict load of the raw feed, then of its latest valid orders.

    Returns the published row counts, load status and violation counts after each attempt.
    """
    root = create_scratch_folder(spark, "warehouse")
    load.import_warehouse(open_warehouse(spark, tables_dir), root)
    feed = read_feed(spark, tables_dir)

    def try_load(attempt: int, batch: DataFrame) -> DataFrame:
        violations = {}
        try:
            load.load_untrusted_orders(batch, root)
        except ConstraintError as error:
            violations = error.violations
        return row_counts(open_warehouse(spark, root).tables()).select(
            F.lit(attempt).alias("attempt"),
            "*",
            F.lit("refused" if violations else "loaded").alias("status"),
            F.lit(violations.get(ROWS_WITH_NULL, 0)).cast("long").alias("null_rows"),
            F.lit(violations.get(DUPLICATE_IDS, 0)).cast("long").alias("repeated_ids"),
        )

    return union_all([try_load(1, feed), try_load(2, get_latest_valid_orders(feed))])


def merge_into_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into a copy of the warehouse and return each fact row with its action."""
    root = create_scratch_folder(spark, "warehouse")
    load.import_warehouse(open_warehouse(spark, tables_dir), root)
    return merge.fact_with_actions(merge.merge_feed(read_feed(spark, tables_dir), root))


def update_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the warehouse's monthly report before and after applying the feed."""
    root = create_scratch_folder(spark, "monthly")
    before = monthly_report.create_report(open_warehouse(spark, tables_dir), root)
    after = monthly_report.update_report(read_feed(spark, tables_dir), root)
    return monthly_report.compare_reports(before, after)


def export_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the six CSV reports and return the row counts and revenue read from their files."""
    reports = report_export.export_reports(
        spark, tables_dir, create_scratch_folder(spark, "reports")
    )
    return report_export.control_totals(reports)


def warehouse_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the four standard SQL queries and return their results."""
    return sql_scripts.run_standard_queries(spark, tables_dir)


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh all dashboard panels and return the published KPI cards."""
    warehouse = open_warehouse(spark, tables_dir)
    selections = read_table(spark, tables_dir, "saved_slices")
    output = create_scratch_folder(spark, "dashboard")
    return dashboard_export.refresh_dashboard(warehouse, selections, output).read(
        "cards"
    )


def dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish and return monthly totals for every combination of the dashboard's filters."""
    warehouse = open_warehouse(spark, tables_dir)
    return dashboard_export.refresh_cube(
        warehouse, create_scratch_folder(spark, "cube")
    ).read("cube")


def transactions_to_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the pipeline through the warehouse load, resume it, and return the monthly report."""
    feed = read_feed(spark, tables_dir)
    root = create_scratch_folder(spark, "run")
    end_to_end.run_stages(feed, root, "trial", through="warehouse")
    end_to_end.run_stages(feed, root, "trial")
    return report_export.flag_outlier_months(
        report_export.Reports(spark, f"{root}/reports")
    )


def republish_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare revenue in the six reports before and after merging the feed into the warehouse."""
    root = create_scratch_folder(spark, "warehouse")
    output = create_scratch_folder(spark, "reports")

    def export_and_read_revenue() -> DataFrame:
        reports = report_export.export_reports(spark, root, output)
        return stage(report_export.read_report_revenue(reports))

    load.import_warehouse(open_warehouse(spark, tables_dir), root)
    before = export_and_read_revenue()
    merge.merge_feed(read_feed(spark, tables_dir), root)
    return report_export.compare_report_versions(before, export_and_read_revenue())


def dashboard_first_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a warehouse from the feed and return the overview of the default dashboard view."""
    feed = read_feed(spark, tables_dir)
    root = create_scratch_folder(spark, "warehouse")
    warehouse = dashboard_export.open_or_build(
        spark, root, lambda: get_latest_valid_orders(feed)
    )
    snapshot = dashboard_export.publish_default_view(
        warehouse, create_scratch_folder(spark, "dashboard")
    )
    return snapshot.read("overview").drop("slice_id")


def save_sql_answer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the monthly product sales query, save the result as CSV and read it back."""
    output = create_scratch_folder(spark, "answer")
    statement = sql_scripts.load_standard_script("monthly_product_sales")
    return read_saved_csv(
        spark,
        output,
        sql_scripts.save_query_result(spark, tables_dir, statement, output),
    )


def repair_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize names, derive missing amounts and return each message with its changes."""
    output = create_scratch_folder(spark, "repaired")
    return repair.repair_report(
        repair.repair_feed(read_feed(spark, tables_dir), output)
    )


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record the pre-2025 messages, then the rest, and return every version of each order."""
    feed = read_feed(spark, tables_dir)
    root = create_scratch_folder(spark, "history")
    is_before_cutoff = F.expr("received_at < TIMESTAMP_NTZ '2025-01-01'")
    history.record_delivery(feed.filter(is_before_cutoff), root)
    return history.read_history(
        history.record_delivery(feed.filter(~is_before_cutoff), root)
    )

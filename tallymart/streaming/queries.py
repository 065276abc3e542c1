"""Backfills of the streaming jobs from a folder of tables.

Each backfill writes the archived input to a scratch landing zone, runs its job over it in several
micro-batches, and returns the job's final output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymart.sources.exports import read_lines, restore_exports
from tallymart.sources.scratch import create_scratch_folder
from tallymart.sources.tables import read_feed, read_table
from tallymart.sources.warehouse import open_warehouse
from tallymart.streaming import csv_ingest, monitors, orders
from tallymart.streaming.runner import Landing, make_batched_landing_zone, replay_feed

BACKFILL_BATCHES = 3


def _prepare_backfill(spark: SparkSession, tables_dir: str) -> tuple[Landing, str]:
    scratch_dir = create_scratch_folder(spark, "stream")
    landing = replay_feed(
        read_feed(spark, tables_dir), f"{scratch_dir}/landing", BACKFILL_BATCHES
    )
    return landing, f"{scratch_dir}/output"


def stream_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all archived CSV exports and return the ingestion ledger."""
    scratch_dir = create_scratch_folder(spark, "stream")
    landing_dir = restore_exports(
        read_table(spark, tables_dir, "export_lines"), f"{scratch_dir}/landing"
    )
    landing = make_batched_landing_zone(
        read_lines(spark.read, landing_dir), landing_dir, BACKFILL_BATCHES
    )
    csv_ingest.start_csv_ingest(landing, f"{scratch_dir}/output").awaitTermination()
    return csv_ingest.read_ledger(spark, f"{scratch_dir}/output").drop(
        "missing_columns"
    )


def stream_upsert_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest complete version of each order."""
    landing, root = _prepare_backfill(spark, tables_dir)
    orders.start_order_upsert(landing, root).awaitTermination()
    return orders.read_current_orders(spark, root)


def stream_monthly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the count, revenue, profit and margin of current orders per month and region."""
    landing, root = _prepare_backfill(spark, tables_dir)
    orders.start_monthly_performance(landing, root).awaitTermination()
    return orders.read_monthly_performance(spark, root)


def stream_slice_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the KPIs of each saved selection over the current orders."""
    landing, root = _prepare_backfill(spark, tables_dir)
    selections = read_table(spark, tables_dir, "saved_slices")
    orders.start_selection_kpis(landing, selections, root).awaitTermination()
    return orders.read_selection_kpis(spark, root)


def stream_sliding_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return message counts and revenue per category over a seven-day sliding window."""
    landing, root = _prepare_backfill(spark, tables_dir)
    monitors.start_sliding_revenue(landing, root).awaitTermination()
    return monitors.read_sliding_revenue(spark, root)


def stream_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return metrics on duplicates, nulls, late rows and unknown products per received date."""
    landing, root = _prepare_backfill(spark, tables_dir)
    warehouse = open_warehouse(spark, tables_dir)
    monitors.start_quality_monitor(landing, warehouse, root).awaitTermination()
    return monitors.read_quality_counts(spark, root)


def stream_order_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return alerts for messages whose revenue is an outlier against their product's history."""
    landing, root = _prepare_backfill(spark, tables_dir)
    warehouse = open_warehouse(spark, tables_dir)
    monitors.start_order_alerts(landing, warehouse, root).awaitTermination()
    return monitors.read_order_alerts(spark, root)

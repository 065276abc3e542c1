"""Streaming ingestion of CSV exports from the landing zone, processing each file exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymart.session import run_concurrently
from tallymart.sources import files
from tallymart.sources.exports import aggregate_ledger, parse_lines, read_lines
from tallymart.sources.publishing import PendingSnapshot, get_latest_snapshot
from tallymart.sources.tables import literal_table
from tallymart.streaming.runner import Landing, publish_batches

_LEDGER_SCHEMA = """
    file_name string, valid_records bigint, invalid_records bigint, revenue decimal(28,2),
    missing_columns array<string>
"""


def start_csv_ingest(
    landing: Landing, root: str, every: str | None = None
) -> StreamingQuery:
    """Append each new file's records to `orders` or `quarantine`, and its counts to `ledger`."""

    def process_batch(lines: DataFrame, pending: PendingSnapshot) -> None:
        tables = parse_lines(lines, landing.folder).tables()
        run_concurrently(
            pending.spark, [partial(pending.append, *table) for table in tables.items()]
        )

    return publish_batches(
        read_lines(landing.reader(), landing.folder), root, process_batch, every
    )


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per ingested export, even if its parts arrived in different micro-batches."""
    snapshot = get_latest_snapshot(
        spark, files.require_path(spark, root, "CSV ingest job")
    )
    entries = (
        snapshot.read("ledger")
        if snapshot
        else literal_table(spark, [], _LEDGER_SCHEMA)
    )
    return aggregate_ledger(entries)

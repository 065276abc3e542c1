"""Ingest a folder of CSV exports into typed orders, rejected records and a per-file ledger."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.sources.exports import read_exports
from tallymart.sources.publishing import Release, publish_tables
from tallymart.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

_MAX_LOGGED_FILES = 20


def warn_of_missing_columns(ledger: DataFrame) -> None:
    """Warn about up to `_MAX_LOGGED_FILES` files missing order columns. The ledger lists all."""
    incomplete_files = ledger.filter(F.size("missing_columns") > 0).orderBy("file_name")
    for file in incomplete_files.take(_MAX_LOGGED_FILES):
        log.warning(
            "%s lacks the columns: %s", file.file_name, ", ".join(file.missing_columns)
        )


@scratch_scope()
def import_exports(spark: SparkSession, folder: str, output: str) -> Release:
    """Publish the `orders`, `quarantine` and `ledger` tables for the CSV files under `folder`."""
    snapshot = publish_tables(spark, output, **read_exports(spark, folder).tables())
    warn_of_missing_columns(snapshot.read("ledger"))
    return snapshot

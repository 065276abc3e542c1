"""The library's native CSV format for orders and reports, designed for lossless round trips.

Files are UTF-8 with a header. Nulls are empty fields. Fields containing commas, quotes or line
breaks are quoted, with embedded quotes doubled. For files from external sources, see `exports`.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymart.functions.parsing import parse_value
from tallymart.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from tallymart.sources import files
from tallymart.sources.publishing import PendingSnapshot, Release, require_snapshot

ORDERS_TABLE = "orders"

CSV_STORAGE = {
    "format": "csv",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "enforceSchema": False,
}

# Multiline CSV files are not splittable, so cap their size.
ROWS_PER_FILE = 1_000_000


def write_orders_csv(orders: DataFrame, root: str, **notes) -> Release:
    """Publish the fourteen order columns as CSV files, replacing the previous export at `root`."""
    pending = PendingSnapshot(orders.sparkSession, root)
    output_df = orders.select(*ORDER_COLUMNS)
    pending.write(
        ORDERS_TABLE, output_df, maxRecordsPerFile=ROWS_PER_FILE, **CSV_STORAGE
    )
    return pending.publish(**notes)


def read_orders_csv(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest orders published at `root`. Empty names are read as null."""
    return require_snapshot(spark, root, "order export").read(ORDERS_TABLE)


def read_headed_csv(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read orders from CSV files that share a header, resolving columns by name.

    Extra columns are dropped, and unparseable values become null. With `multi_line`, names can
    contain line breaks, but each file is then read by a single task.
    """
    reader = spark.read.options(
        header=True, enforceSchema=False, escape='"', mode="FAILFAST"
    )
    raw_df = reader.csv(
        files.require_path(spark, path, "CSV input"), multiLine=multi_line
    )
    if missing := [name for name in ORDER_COLUMNS if name not in raw_df.columns]:
        raise ValueError(f"{path} lacks the columns: {', '.join(missing)}")
    return raw_df.select(
        *(parse_value(raw_df[c.name], c.dataType).alias(c.name) for c in ORDER_SCHEMA)
    )

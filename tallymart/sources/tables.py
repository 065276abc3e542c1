"""Read input tables from a folder containing one `<name>.parquet` file or folder per table."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymart.schemas import FEED, SCHEMAS
from tallymart.sources import files


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of a table in `tables_dir`."""
    return f"{tables_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read `path` with the declared schema of the table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.require_path(spark, path, f"{name} table")
    )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table from `tables_dir`."""
    return read_parquet(spark, table_path(tables_dir, name), name)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw, denormalized order feed, including duplicates, corrections and nulls."""
    return read_table(spark, tables_dir, FEED)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of config or summary rows, with size statistics for the planner."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

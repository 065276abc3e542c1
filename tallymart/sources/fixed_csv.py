"""CSV output at fixed paths, for spreadsheets and other consumers that don't read manifests.

All output is first written to a hidden, job-specific staging folder, then each file is renamed into
place. A failed write leaves the existing files unchanged, and readers never see a partially written
file.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tallymart.session import run_concurrently
from tallymart.sources import files
from tallymart.sources.order_csv import CSV_STORAGE, ROWS_PER_FILE

_PART_DIGITS = 6


@contextmanager
def _pending(spark: SparkSession, folder: str) -> Iterator[str]:
    temp_folder = files.TempFolder(spark, folder, "_pending")
    try:
        yield temp_folder.path
    finally:
        temp_folder.remove()


def _write(frame: DataFrame, folder: str, rows_per_file: int = 0) -> list[str]:
    """Write CSV part files with headers and return their paths in row order."""
    frame.write.save(folder, maxRecordsPerFile=rows_per_file, **CSV_STORAGE)
    names = files.names(frame.sparkSession, f"{folder}/part-*")
    names.sort(key=lambda name: (int(name.split("-")[1]), len(name), name))
    return [f"{folder}/{name}" for name in names]


def save_small_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each table to `<folder>/<name>.csv`. Each must fit in a single partition."""
    with _pending(spark, folder) as staging_dir:
        writes = [
            partial(_write, df.coalesce(1), f"{staging_dir}/{n}")
            for n, df in tables.items()
        ]
        for name, (staged_path,) in zip(tables, run_concurrently(spark, writes)):
            files.replace(spark, staged_path, f"{folder}/{name}.csv")


def _to_csv_compatible(df: DataFrame) -> DataFrame:
    """Convert all columns to strings and make their names unique.

    The CSV writer rejects nested types and duplicate names, and skips single-column null rows.
    """

    def format_column(index: int, data_type: DataType) -> Column:
        column = F.col(f"_{index}")
        is_nested = isinstance(data_type, ArrayType | MapType | StructType)
        text = F.to_json(column) if is_nested else column.cast("string")
        return text if len(df.columns) > 1 else F.coalesce(text, F.lit(""))

    names = []
    for name in df.columns:
        while name.lower() in map(str.lower, names):
            name += "_"
        names.append(name)
    positional_df = df.toDF(*(f"_{index}" for index in range(len(names))))
    columns = (
        format_column(index, field.dataType) for index, field in enumerate(df.schema)
    )
    return positional_df.select(*columns).toDF(*names)


def save_table(df: DataFrame, folder: str) -> None:
    """Write a table of any size, in order, as `<folder>/rows-000000.csv` and so on.

    If an earlier table took more files, the rest are left with just the header. Nested values are
    written as JSON, and a repeated column name gets an underscore.
    """
    spark = df.sparkSession
    df = _to_csv_compatible(df)
    with _pending(spark, folder) as staging_dir:
        parts = _write(df, f"{staging_dir}/rows", ROWS_PER_FILE)
        existing_files = files.names(
            spark, f"{folder}/rows-{'[0-9]' * _PART_DIGITS}.csv"
        )
        if len(existing_files) > len(parts):
            header = files.read_text(
                spark, *_write(df.limit(0), f"{staging_dir}/header")
            )
            while len(parts) < len(existing_files):
                parts.append(f"{staging_dir}/{len(parts)}.csv")
                files.create_text(spark, parts[-1], header)
        for index, part in enumerate(parts):
            files.replace(spark, part, f"{folder}/rows-{index:0{_PART_DIGITS}d}.csv")


def read_saved_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a saved CSV file or folder. Empty strings are read as null."""
    return spark.read.schema(schema).load(
        files.require_path(spark, path, "CSV output"), **CSV_STORAGE
    )

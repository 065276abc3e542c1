"""The warehouse: one fact table and six dimensions."""

from collections.abc import Callable, Iterable
from functools import cache, partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.schemas import FACT, FACT_COLUMNS, WAREHOUSE_TABLES
from tallymart.sources import files
from tallymart.sources.publishing import get_latest_snapshot
from tallymart.sources.tables import read_table, table_path

FACT_PARTITION = "order_month"


class Warehouse:
    """Warehouse tables keyed by name, each loaded lazily on first access."""

    def __init__(
        self,
        loader: Callable[[str], DataFrame],
        names: Iterable[str] = WAREHOUSE_TABLES,
    ):
        self._read = cache(loader)
        self.names = tuple(names)

    @classmethod
    def of(cls, **tables: DataFrame) -> "Warehouse":
        """Create a warehouse from the given DataFrames."""
        return cls(tables.__getitem__, tables)

    def __getitem__(self, name: str) -> DataFrame:
        df = self._read(name)
        return df.drop(FACT_PARTITION) if name == FACT else df

    @property
    def fact(self) -> DataFrame:
        """The fact table: one row per order."""
        return self[FACT]

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables, keyed by name."""
        return {name: self[name] for name in self.names}

    def replacing(self, **tables: DataFrame) -> "Warehouse":
        """Return a copy of the warehouse with the given tables replaced."""
        return Warehouse(
            lambda name: tables[name] if name in tables else self[name], self.names
        )

    def between_date_ids(self, start_id: int, end_id: int) -> "Warehouse":
        """Filter facts to an inclusive date id range, pruning other partitions and row groups."""
        fact = self._read(FACT).filter(F.col("date_id").between(start_id, end_id))
        if FACT_PARTITION in fact.columns:
            month_bounds = fact_partition(F.lit(start_id)), fact_partition(
                F.lit(end_id)
            )
            fact = fact.filter(F.col(FACT_PARTITION).between(*month_bounds))
        return self.replacing(fact_sales=fact)


def fact_partition(date_id: Column) -> Column:
    """Return the yyyyMM partition value for a yyyyMMdd date id."""
    return F.floor(date_id / 100)


def lay_out_fact(fact: DataFrame) -> DataFrame:
    """Add the month partition column and cluster facts by date, so date filters can skip files.

    Rebalancing splits dates that are too large for one file and coalesces small ones.
    """
    return (
        fact.select(
            *FACT_COLUMNS, fact_partition(F.col("date_id")).alias(FACT_PARTITION)
        )
        .hint("rebalance", "date_id")
        .sortWithinPartitions(FACT_PARTITION, "date_id", "order_id")
    )


def _is_committed(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether a plain Parquet table has files, all readable, and no uncommitted output."""
    location = table_path(path, name)
    if not files.exists(spark, location) or files.exists(
        spark, f"{location}/_temporary"
    ):
        return False
    df = read_table(spark, path, name)
    try:
        df.count()
    except Py4JJavaError as exc:
        # Other errors may be transient and must not trigger a rebuild of the tables.
        if "is not a Parquet file" in str(exc):
            return False
        raise
    return bool(df.inputFiles()) and files.size(spark, location) > 0


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether all seven tables that `open_warehouse` would read are fully written."""
    snapshot = get_latest_snapshot(spark, path)
    if snapshot is None:
        return all(_is_committed(spark, path, name) for name in WAREHOUSE_TABLES)
    folders = [folder for name in WAREHOUSE_TABLES for folder in snapshot.folders(name)]
    has_all_tables = set(WAREHOUSE_TABLES) <= set(snapshot.tables)
    return has_all_tables and all(files.exists(spark, folder) for folder in folders)


def open_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """Open a warehouse from its latest snapshot or a plain folder of `<table>.parquet` files."""
    snapshot = get_latest_snapshot(spark, path)
    if snapshot is not None and FACT in snapshot.tables:
        return Warehouse(snapshot.read)
    if not files.exists(spark, table_path(path, FACT)):
        raise FileNotFoundError(
            f"No warehouse at {path}: {FACT} is missing. Load one first."
        )
    dim_files = set(files.names(spark, table_path(path, "dim_*")))
    names = [
        name
        for name in WAREHOUSE_TABLES
        if name == FACT or f"{name}.parquet" in dim_files
    ]
    return Warehouse(partial(read_table, spark, path), names)

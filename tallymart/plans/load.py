"""Full loads that atomically replace all seven warehouse tables from denormalized orders.

Loads follow write-audit-publish: write a pending snapshot, validate constraints on the written
data, then publish it. A rejected or interrupted load leaves the existing warehouse unchanged.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.operators.dimensions import build_dimensions, build_fact
from tallymart.operators.feed import get_latest_valid_orders, get_incomplete_rows
from tallymart.operators.joins import skew_safe_join
from tallymart.operators.star import row_counts
from tallymart.operators.totals import union_all
from tallymart.plans.ingest import warn_of_missing_columns
from tallymart.quality.constraints import (
    batch_violations,
    raise_on_violations,
    repeated_keys,
    warehouse_violations,
)
from tallymart.schemas import FACT, ORDER_COLUMNS
from tallymart.session import run_concurrently
from tallymart.sources.exports import read_exports
from tallymart.sources.publishing import PendingSnapshot, Release
from tallymart.sources.scratch import scratch_scope, stage
from tallymart.sources.warehouse import (
    FACT_PARTITION,
    Warehouse,
    is_complete,
    lay_out_fact,
)


def _publish_star_schema(
    orders: DataFrame, root: str, extra_tables: dict[str, DataFrame], **notes
) -> Release:
    """Write, validate and publish the star schema, along with `extra_tables`.

    `orders` is read several times, so it should be materialized first.
    """
    draft = PendingSnapshot(orders.sparkSession, root, empty=True)

    def write_star_schema() -> None:
        draft.write_all(build_dimensions(orders))
        draft.write(
            FACT,
            lay_out_fact(build_fact(orders, Warehouse(draft.read))),
            FACT_PARTITION,
        )

    run_concurrently(
        draft.spark, [write_star_schema, partial(draft.write_all, extra_tables)]
    )
    raise_on_violations(warehouse_violations(Warehouse(draft.read)))
    return draft.publish(**notes)


@scratch_scope()
def load_orders(orders: DataFrame, root: str, **notes) -> Release:
    """Load denormalized orders atomically.

    Raises `ConstraintError` if any row contains a null or any order id is duplicated.
    """
    return _publish_star_schema(stage(orders.select(*ORDER_COLUMNS)), root, {}, **notes)


@scratch_scope()
def load_untrusted_orders(orders: DataFrame, root: str) -> Release:
    """Like `load_orders`, but validate each column and reject a bad batch before building."""
    batch = stage(orders.select(*ORDER_COLUMNS))
    raise_on_violations(batch_violations(batch))
    return _publish_star_schema(batch, root, {})


@scratch_scope()
def load_feed(feed: DataFrame, root: str) -> Release:
    """Load each order's latest version in the feed. Rows holding a null go to `quarantine`."""
    orders = stage(get_latest_valid_orders(feed).select(*ORDER_COLUMNS))
    return _publish_star_schema(orders, root, {"quarantine": get_incomplete_rows(feed)})


@scratch_scope()
def load_exports(spark: SparkSession, folder: str, root: str) -> Release:
    """Load the CSV exports under `folder`.

    Identical records are deduplicated and invalid records go to `quarantine`. Records that share
    an order id but differ go to `conflicts`, since there is no way to tell which is correct.
    `ledger` holds an audit record for each file.
    """
    exports = read_exports(spark, folder)
    records = exports.orders()
    with_counts = skew_safe_join(
        records, stage(repeated_keys(records, ["order_id"])), ["order_id"], "left"
    )
    values = F.struct(*ORDER_COLUMNS[1:])
    duplicate_groups = stage(
        with_counts.filter(F.isnotnull("row_count"))
        .groupBy("order_id")
        .agg(
            F.min(values).alias("values"),
            (F.min(values) == F.max(values)).alias("agreed"),
        )
        .select("order_id", "values.*", "agreed")
    )
    extra_tables = {
        "quarantine": exports.rejected(),
        "conflicts": skew_safe_join(
            records,
            duplicate_groups.filter("NOT agreed").select("order_id"),
            ["order_id"],
        ),
        "ledger": exports.ledger(),
    }
    orders = union_all(
        [with_counts.filter(F.isnull("row_count")), duplicate_groups.filter("agreed")]
    )
    snapshot = _publish_star_schema(
        stage(orders.select(*ORDER_COLUMNS)), root, extra_tables
    )
    warn_of_missing_columns(snapshot.read("ledger"))
    return snapshot


def export_load_counts(snapshot: Release) -> DataFrame:
    """Count the rows `load_exports` wrote per table, plus the invalid and duplicate records."""
    warehouse = Warehouse(snapshot.read)
    valid_counts = snapshot.read("ledger").select(
        F.col("valid_records").alias("records")
    )
    loaded_decrements = warehouse.fact.select(F.lit(-1).alias("records"))
    duplicate_count = union_all([valid_counts, loaded_decrements]).agg(
        F.lit("repeated").alias("table_name"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("row_count"),
    )
    table_counts = row_counts(
        {**warehouse.tables(), "invalid": snapshot.read("quarantine")}
    )
    return table_counts.unionByName(duplicate_count)


def ensure_warehouse(
    spark: SparkSession, root: str, orders: Callable[[], DataFrame]
) -> str:
    """Ensure a complete warehouse exists at `root`, and return "built" or "reused".

    `orders` is only called if the warehouse has to be built.
    """
    if is_complete(spark, root):
        return "reused"
    load_orders(orders(), root)
    return "built"


def import_warehouse(source: Warehouse, root: str) -> Release:
    """Publish a copy of an external warehouse, preserving its ids and skipping validation."""
    tables = source.tables()
    fact = lay_out_fact(tables.pop(FACT))
    draft = PendingSnapshot(fact.sparkSession, root, empty=True)
    writes = [
        partial(draft.write, FACT, fact, FACT_PARTITION),
        partial(draft.write_all, tables),
    ]
    run_concurrently(draft.spark, writes)
    return draft.publish()

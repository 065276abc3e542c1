"""Incremental load: upsert new and corrected orders into a warehouse, preserving existing ids."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.dimensions import build_fact, find_new_dimension_rows
from tallymart.operators.feed import get_latest_valid_orders
from tallymart.operators.id_sets import build_bitmap, semi_join_batch, anti_join_bitmap
from tallymart.plans.quarantine import add_incomplete_rows
from tallymart.schemas import FACT, FACT_COLUMNS, ORDER_COLUMNS
from tallymart.session import run_concurrently
from tallymart.sources.publishing import PendingSnapshot, Release, require_snapshot
from tallymart.sources.scratch import scratch_scope, stage
from tallymart.sources.tables import literal_table
from tallymart.sources.warehouse import (
    FACT_PARTITION,
    Warehouse,
    fact_partition,
    lay_out_fact,
)

CHANGES = "changed_orders"


def _extend_dimensions(draft: PendingSnapshot, orders: DataFrame) -> None:
    def append_rows(name: str, rows: DataFrame) -> None:
        if not rows.isEmpty():
            draft.append(name, rows)

    new_rows_by_table = find_new_dimension_rows(orders, Warehouse(draft.read))
    run_concurrently(
        draft.spark, [partial(append_rows, *item) for item in new_rows_by_table.items()]
    )


def _detect_changes(incoming: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the new or changed incoming facts, with `action` and `old_date_id` columns."""
    values = F.struct(*FACT_COLUMNS[1:])
    existing = fact.select("order_id", values.alias("stored"))
    changed = incoming.join(existing, "order_id", "left").filter(
        ~values.eqNullSafe(F.col("stored"))
    )
    return changed.select(
        *FACT_COLUMNS,
        F.when(F.isnull("stored"), "inserted").otherwise("updated").alias("action"),
        F.col("stored.date_id").alias("old_date_id"),
    )


def _apply_changes(draft: PendingSnapshot, changes: DataFrame) -> None:
    """Append new facts, and rewrite only the month partitions in which a fact is replaced."""
    updates = changes.filter(F.col("action") == "updated")
    old_months = updates.select(fact_partition(F.col("old_date_id"))).distinct()
    affected_months = [month for (month,) in old_months.collect()]
    unchanged = anti_join_bitmap(
        draft.read(FACT, affected_months), build_bitmap(updates), "order_id"
    )
    rows = unchanged.select(*FACT_COLUMNS).union(changes.select(*FACT_COLUMNS))
    draft.drop_partitions(FACT, affected_months)
    draft.append(FACT, lay_out_fact(rows), FACT_PARTITION, lay_out_fact)


@scratch_scope()
def merge_feed(feed: DataFrame, root: str) -> Release:
    """Merge each order's latest version in the feed into the warehouse published at `root`.

    Rows containing nulls are appended to `quarantine`, and `changed_orders` records the last merge
    that changed a fact. Merging the same feed again leaves all tables unchanged. Facts don't store
    their `feed_seq`, so successive feeds must be merged oldest first.
    """
    spark = feed.sparkSession
    if (
        FACT_PARTITION
        not in require_snapshot(spark, root, "warehouse").read(FACT, []).columns
    ):
        raise ValueError(
            f"The fact at {root} isn't stored by month. Adopt it again to merge."
        )
    draft = PendingSnapshot(spark, root)

    def merge_orders() -> bool:
        orders = stage(get_latest_valid_orders(feed).select(*ORDER_COLUMNS))
        _extend_dimensions(draft, orders)
        warehouse = Warehouse(draft.read)
        existing_facts = semi_join_batch(warehouse.fact, orders)
        changes = stage(_detect_changes(build_fact(orders, warehouse), existing_facts))
        if changes.isEmpty():
            return False
        write_change_log = partial(draft.write, CHANGES, changes)
        run_concurrently(
            spark, [write_change_log, partial(_apply_changes, draft, changes)]
        )
        return True

    has_changes, _ = run_concurrently(
        spark, [merge_orders, partial(add_incomplete_rows, draft, feed)]
    )
    return draft.publish(changed_facts=has_changes)


def changed_orders(snapshot: Release) -> DataFrame:
    """Return the `order_id` and `action` of each fact changed by the snapshot's merge."""
    if snapshot.notes.get("changed_facts"):
        return snapshot.read(CHANGES).select("order_id", "action")
    return literal_table(snapshot.spark, [], "order_id bigint, action string")


def fact_with_actions(snapshot: Release) -> DataFrame:
    """Return the full fact table after a merge, marking each order as inserted, updated or kept."""
    fact = Warehouse(snapshot.read).fact
    return fact.join(changed_orders(snapshot), "order_id", "left").fillna(
        "kept", "action"
    )

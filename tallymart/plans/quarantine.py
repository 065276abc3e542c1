"""Quarantine for the rows an incremental job rejects, accumulated across all its feeds."""

from pyspark.sql import DataFrame

from tallymart.operators.feed import get_incomplete_rows
from tallymart.operators.id_sets import semi_join_batch
from tallymart.sources.publishing import PendingSnapshot
from tallymart.sources.scratch import stage

QUARANTINE = "quarantine"


def add_incomplete_rows(draft: PendingSnapshot, feed: DataFrame) -> None:
    """Quarantine feed rows containing nulls, skipping those quarantined by a previous run."""
    rejected = get_incomplete_rows(feed)
    table_name = QUARANTINE
    if table_name in draft.tables and draft.read(table_name).columns != feed.columns:
        # A CSV load already uses this table name for its rejected lines.
        table_name = f"feed_{QUARANTINE}"
    if table_name in draft.tables:
        rejected = stage(rejected)
        rejected = stage(
            rejected.exceptAll(
                semi_join_batch(draft.read(table_name), rejected, "feed_seq")
            )
        )
        if rejected.isEmpty():
            return
    draft.append(table_name, rejected)

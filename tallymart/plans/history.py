"""Order history (SCD Type 2): every version of each order with its validity interval.

A late-arriving message can fall between two existing ones and turn an unchanged resend into a
change. All complete messages are therefore retained, and each delivery recomputes the versions of
only the orders it contains.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymart.operators.id_sets import build_bitmap, anti_join_bitmap
from tallymart.operators.joins import skew_safe_join, with_size_stats
from tallymart.operators.portions import deduplicate_rows, in_portions
from tallymart.operators.ranking import number_rows
from tallymart.operators.totals import union_all
from tallymart.plans.order_book import (
    add_layer,
    read_merged_layers,
    read_rows_for_batch,
)
from tallymart.plans.quarantine import add_incomplete_rows
from tallymart.quality.constraints import repeated_keys
from tallymart.schemas import ORDER_COLUMNS
from tallymart.session import run_concurrently
from tallymart.sources.publishing import PendingSnapshot, Release
from tallymart.sources.scratch import scratch_scope, stage

MESSAGES, VERSIONS = "messages", "versions"

_COLUMNS = (
    "order_id",
    "version_no",
    *ORDER_COLUMNS[1:],
    "feed_seq",
    "valid_from",
    "valid_to",
)
_MESSAGE_SORT_KEYS = ["order_id", "feed_seq"]


def _join_adjacent_messages(messages: DataFrame) -> DataFrame:
    """Derive versions by self-joining on a global row number, so no task holds a whole order."""
    values = F.struct(*ORDER_COLUMNS)
    row_num = F.col("place")
    numbered = number_rows(messages, _MESSAGE_SORT_KEYS, "place")
    previous = numbered.select((row_num + 1).alias("place"), values.alias("before"))
    changes = numbered.join(previous, "place", "left").filter(
        ~values.eqNullSafe(F.col("before"))
    )

    numbered = number_rows(changes.drop("place", "before"), _MESSAGE_SORT_KEYS, "place")
    end_times = numbered.selectExpr(
        "order_id", "place - 1 AS place", "received_at AS valid_to"
    )
    first_row_nums = with_size_stats(
        numbered.groupBy("order_id").agg(F.min(row_num).alias("first"))
    )
    versions = skew_safe_join(numbered, first_row_nums, ["order_id"]).join(
        end_times, ["order_id", "place"], "left"
    )
    return versions.withColumn("version_no", (row_num - F.col("first") + 1).cast("int"))


def build_order_versions(messages: DataFrame) -> DataFrame:
    """Build order versions from deduplicated, complete messages.

    In `feed_seq` order, a message starts a version if it is the order's first or differs from the
    previous one. A version is valid from its `received_at` until that of the next version.
    """
    duplicate_ids = stage(repeated_keys(messages, ["order_id"]))
    with_counts = skew_safe_join(messages, duplicate_ids, ["order_id"], "left")
    single_versions = with_counts.filter(F.isnull("row_count")).withColumn(
        "version_no", F.lit(1)
    )
    versions = union_all(
        [
            single_versions,
            _join_adjacent_messages(with_counts.filter(F.isnotnull("row_count"))),
        ]
    )
    return versions.withColumnRenamed("received_at", "valid_from").select(*_COLUMNS)


def _get_latest_revisions(versions: DataFrame) -> DataFrame:
    """Return the row with the latest `edition` for each order version.

    New messages never reduce an order's version count, so a new edition supersedes every old row.
    """
    keys = ["order_id", "version_no"]
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("edition"))
    ranked = in_portions(versions, *keys).withColumn(
        "_age", F.row_number().over(newest_first)
    )
    return ranked.filter(F.col("_age") == 1).drop("_age")


@scratch_scope()
def record_delivery(delivery: DataFrame, root: str) -> Release:
    """Add part of the feed to the history at `root`. Rows holding a null go to `quarantine`.

    Deliveries may come in any order, and one that is repeated changes nothing.
    """
    draft = PendingSnapshot(delivery.sparkSession, root)

    def update_history() -> None:
        new_messages = deduplicate_rows(delivery.dropna(), "feed_seq")
        existing_messages = new_messages.limit(0)
        if draft.folders(MESSAGES):
            existing_messages = stage(read_rows_for_batch(draft, MESSAGES, delivery))
            new_messages = anti_join_bitmap(
                new_messages, build_bitmap(existing_messages, "feed_seq"), "feed_seq"
            )
        new_messages = stage(new_messages)
        versions = build_order_versions(
            new_messages.unionByName(existing_messages)
        ).withColumn("edition", F.lit(draft.number))
        if VERSIONS not in draft.tables or not new_messages.isEmpty():
            layers = [
                (MESSAGES, new_messages, lambda df: df),
                (VERSIONS, versions, _get_latest_revisions),
            ]
            run_concurrently(
                draft.spark, [partial(add_layer, draft, *layer) for layer in layers]
            )

    run_concurrently(
        draft.spark, [update_history, partial(add_incomplete_rows, draft, delivery)]
    )
    return draft.publish()


def read_history(snapshot: Release) -> DataFrame:
    """Read the order history, with one row per order and version."""
    return read_merged_layers(snapshot, VERSIONS, _get_latest_revisions).select(
        *_COLUMNS
    )


def orders_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the order versions that were valid at `timestamp`."""
    as_of = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    return history.filter(
        (F.col("valid_from") <= as_of) & ~(F.col("valid_to") <= as_of).eqNullSafe(True)
    )

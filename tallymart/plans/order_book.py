"""The order book: a stored table of each order's current version, with incrementally updated totals.

A batch of messages reads only the block partitions it touches, and within their sorted files only
a few ranges around its order ids. New versions are appended to their blocks as a layer. Compaction
merges layers of similar size and drops superseded versions, so a large block is not rewritten for
small changes.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.feed import latest_versions
from tallymart.operators.id_sets import WORD, build_bitmap, semi_join_bitmap
from tallymart.operators.totals import aggregate_totals
from tallymart.session import Result, run_concurrently
from tallymart.sources.publishing import PendingSnapshot, Release
from tallymart.sources.scratch import scratch_scope, stage

ORDER_BOOK_TABLE = "orders"

_AMOUNT_COLUMNS = ("net_revenue", "profit")

_BLOCK_COLUMN = "order_block"
# Ids are issued in order, so a batch mostly falls into the newest few blocks of 2^22 ids. Block
# numbers wrap around, which bounds the number of partitions regardless of the id distribution.
_BLOCK_BITS = 22
_NUM_BLOCKS = 4096

# Takes the combined rows of several layers and drops the superseded ones.
Reducer = Callable[[DataFrame], DataFrame]


def _with_block(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        _BLOCK_COLUMN, F.pmod(F.shiftright("order_id", _BLOCK_BITS), F.lit(_NUM_BLOCKS))
    )


def _repartition_for_write(orders: DataFrame) -> DataFrame:
    """Rebalance into a few sorted files per block, salting to split skewed blocks across tasks."""
    salted = _with_block(orders).withColumn(
        "_lane", F.pmod(F.shiftright("order_id", 14), F.lit(8))
    )
    rebalanced = salted.hint("rebalance", _BLOCK_COLUMN, "_lane").drop("_lane")
    return rebalanced.sortWithinPartitions(_BLOCK_COLUMN, "order_id")


def add_layer(
    draft: PendingSnapshot, name: str, rows: DataFrame, reduce: Reducer
) -> None:
    """Append rows as a new layer of a table partitioned by order id block."""
    draft.append(
        name,
        _repartition_for_write(rows),
        _BLOCK_COLUMN,
        lambda layers: _repartition_for_write(reduce(layers)),
    )


def read_rows_for_batch(snapshot: Release, name: str, batch: DataFrame) -> DataFrame:
    """Read the rows matching the batch's order ids from all layers."""
    bitmap = stage(build_bitmap(batch))
    affected_blocks = (
        _with_block(bitmap.withColumn("order_id", F.col(WORD) * 64))
        .select(_BLOCK_COLUMN)
        .distinct()
    )
    candidate_rows = snapshot.read(
        name, [block for (block,) in affected_blocks.collect()]
    )
    return semi_join_bitmap(candidate_rows, bitmap, "order_id").drop(_BLOCK_COLUMN)


def read_merged_layers(snapshot: Release, name: str, reduce: Reducer) -> DataFrame:
    """Read a table, dropping superseded rows. Only blocks with multiple layers need a shuffle."""
    layer_counts = Counter(snapshot.partitions(name))
    single_layer_rows = snapshot.read(
        name, [block for block, count in layer_counts.items() if count == 1]
    )
    multi_layer_rows = snapshot.read(
        name, [block for block, count in layer_counts.items() if count > 1]
    )
    return single_layer_rows.unionByName(reduce(multi_layer_rows)).drop(_BLOCK_COLUMN)


def open_book(draft: PendingSnapshot, orders: DataFrame) -> None:
    """Initialize the order book with one row per order. Any message will supersede these rows."""
    draft.write(
        ORDER_BOOK_TABLE,
        _repartition_for_write(orders.withColumn("feed_seq", F.lit(-(2**63)))),
        _BLOCK_COLUMN,
    )


def current_orders(snapshot: Release) -> DataFrame:
    """Return the current version of each order."""
    return read_merged_layers(snapshot, ORDER_BOOK_TABLE, latest_versions)


def _detect_changes(messages: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Return the `new` and `old` versions of each changed order. `old` is null for inserts."""
    version = F.struct(*messages.columns)
    new = latest_versions(messages).select("order_id", version.alias("new"))
    old = latest_versions(stored_versions).select("order_id", version.alias("old"))
    is_newer = F.isnull("old") | (F.col("new.feed_seq") > F.col("old.feed_seq"))
    return new.join(old, "order_id", "left").filter(is_newer).drop("order_id")


def _compute_deltas(changes: DataFrame) -> DataFrame:
    """Return new versions as is, and replaced versions with `orders`, revenue and profit negated."""
    versions = changes.selectExpr(
        "stack(2, 1L, new, -1L, old) AS (orders, version)"
    ).dropna()
    signed_amounts = {
        name: F.col(name) * F.col("orders").cast("decimal(1,0)")
        for name in _AMOUNT_COLUMNS
    }
    return versions.select("orders", "version.*").withColumns(signed_amounts)


@scratch_scope()
def upsert(
    draft: PendingSnapshot,
    messages: DataFrame,
    *followers: Callable[[DataFrame], Result]
) -> list[Result]:
    """Upsert newer versions into the order book, concurrently passing the deltas to `followers`.

    Duplicates and versions older than the stored one are ignored, so messages can safely be replayed
    or applied out of order. Returns the result of each callback in `followers`.
    """
    stored_versions = (
        read_rows_for_batch(draft, ORDER_BOOK_TABLE, messages)
        if draft.folders(ORDER_BOOK_TABLE)
        else messages.limit(0)
    )
    changes = _detect_changes(messages, stored_versions)
    if followers:
        changes = stage(changes)
    write_task = partial(
        add_layer, draft, ORDER_BOOK_TABLE, changes.select("new.*"), latest_versions
    )
    callback_tasks = [
        partial(callback, _compute_deltas(changes)) for callback in followers
    ]
    return run_concurrently(draft.spark, [write_task, *callback_tasks])[1:]


def apply_deltas(
    stored_totals: DataFrame | None, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return totals per `keys` with the deltas applied, dropping groups that have no orders left."""
    rows = deltas.select(*keys, "orders", *_AMOUNT_COLUMNS)
    totals = aggregate_totals(
        rows if stored_totals is None else rows.unionByName(stored_totals), *keys
    )
    return totals.filter(F.col("orders") > 0)

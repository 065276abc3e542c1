"""Streaming jobs that maintain the current orders and their reports from the feed.

A correction retracts the version it replaces, even if that version belongs to another month, region
or selection. Results are independent of batching, arrival order and restarts.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymart.dashboard.panels import kpis
from tallymart.dashboard.selections import match_cells
from tallymart.functions.dates import month_start
from tallymart.functions.money import margin_pct
from tallymart.operators.feed import get_incomplete_rows
from tallymart.operators.totals import aggregate_totals
from tallymart.plans import order_book
from tallymart.schemas import FILTER_COLUMNS
from tallymart.session import run_concurrently
from tallymart.sources.publishing import PendingSnapshot, require_snapshot
from tallymart.sources.scratch import stage
from tallymart.streaming.runner import Landing, publish_batches

_TOTALS_TABLE = "totals"


def start_order_upsert(
    landing: Landing, root: str, every: str | None = None
) -> StreamingQuery:
    """Keep each order's latest complete version. Rows holding a null go to `quarantine`."""

    def process_batch(batch: DataFrame, snapshot: PendingSnapshot) -> None:
        upsert = partial(order_book.upsert, snapshot, batch.dropna())
        quarantine = partial(snapshot.append, "quarantine", get_incomplete_rows(batch))
        run_concurrently(snapshot.spark, [upsert, quarantine])

    return publish_batches(landing.messages(), root, process_batch, every)


def read_current_orders(spark: SparkSession, root: str) -> DataFrame:
    """Read the current orders maintained by `start_order_upsert`."""
    return order_book.current_orders(require_snapshot(spark, root))


def _start_totals_stream(
    messages: DataFrame,
    root: str,
    keys: Sequence[str],
    with_keys: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> StreamingQuery:
    """Upsert each batch into an order book and apply the resulting deltas to the totals."""

    def process_batch(batch: DataFrame, snapshot: PendingSnapshot) -> None:
        def update_totals(deltas: DataFrame) -> None:
            existing = (
                snapshot.read(_TOTALS_TABLE)
                if _TOTALS_TABLE in snapshot.tables
                else None
            )
            snapshot.write(
                _TOTALS_TABLE,
                order_book.apply_deltas(existing, with_keys(deltas), keys),
            )

        order_book.upsert(snapshot, batch, update_totals)

    return publish_batches(messages, root, process_batch, every)


def _read_complete_messages(landing: Landing, *extra_columns: str) -> DataFrame:
    columns = (
        "order_id",
        "order_date",
        *extra_columns,
        "net_revenue",
        "profit",
        "feed_seq",
    )
    return landing.messages().dropna().select(*columns)


def start_monthly_performance(
    landing: Landing, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain order counts, revenue and profit per month and region."""

    def with_month(deltas: DataFrame) -> DataFrame:
        return deltas.withColumn("month", month_start("order_date"))

    messages = _read_complete_messages(landing, "region")
    return _start_totals_stream(messages, root, ["month", "region"], with_month, every)


def read_monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Read the totals maintained by `start_monthly_performance` and add the profit margin."""
    return require_snapshot(spark, root).read(_TOTALS_TABLE).select("*", margin_pct())


def start_selection_kpis(
    landing: Landing, selections: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain totals for each saved selection. Changing the selections requires a new `root`."""

    def with_selection(deltas: DataFrame) -> DataFrame:
        cells = stage(aggregate_totals(deltas, "order_date", *FILTER_COLUMNS))
        return match_cells(cells, selections, regions=cells)

    messages = _read_complete_messages(landing, *FILTER_COLUMNS)
    return _start_totals_stream(messages, root, ["slice_id"], with_selection, every)


def read_selection_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Return KPIs from the totals maintained by `start_selection_kpis`."""
    return kpis(require_snapshot(spark, root).read(_TOTALS_TABLE))

"""Message-level feed monitors. Duplicates count once; corrections don't retract earlier messages.

A duplicate can arrive at any time, so the sequence numbers already seen are published with each
job's results. They are stored as a bitmap, at about one bit each, and a batch reads only the ranges
near its own sequence numbers.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymart.functions import zscores
from tallymart.functions.money import total
from tallymart.operators import id_sets
from tallymart.operators.feed import has_any_null
from tallymart.operators.joins import skew_safe_join
from tallymart.operators.star import join_dimensions
from tallymart.operators.totals import union_all
from tallymart.schemas import CATEGORY, PRODUCT, TOTAL
from tallymart.session import run_concurrently
from tallymart.sources.publishing import PendingSnapshot, require_snapshot
from tallymart.sources.scratch import stage
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.runner import Landing, publish_batches

SEEN_MESSAGES_TABLE = "seen_messages"

_PRODUCT_NATURAL_KEY = ["category", "product_name"]


def _build_product_lookup(warehouse: Warehouse) -> DataFrame:
    products = join_dimensions(warehouse[PRODUCT.table], warehouse, CATEGORY)
    return products.select(*_PRODUCT_NATURAL_KEY, "product_id")


def _process_new_messages(
    snapshot: PendingSnapshot, messages: DataFrame, sink: Callable[[DataFrame], None]
) -> None:
    """Deduplicate messages within and across batches, and pass the new ones to `sink`."""
    batch_bitmap = id_sets.build_bitmap(messages, "feed_seq")
    new_messages = messages
    if SEEN_MESSAGES_TABLE in snapshot.tables:
        batch_bitmap = stage(batch_bitmap)
        seen_bitmaps = id_sets.prune_by_id_ranges(
            snapshot.read(SEEN_MESSAGES_TABLE), batch_bitmap, id_sets.WORD
        )
        new_messages = id_sets.anti_join_bitmap(
            messages, id_sets.merge_bitmaps(seen_bitmaps), "feed_seq"
        )

    def merge_and_sort(bitmaps: DataFrame) -> DataFrame:
        return id_sets.merge_bitmaps(bitmaps).orderBy(id_sets.WORD)

    mark_seen = partial(
        snapshot.append,
        SEEN_MESSAGES_TABLE,
        merge_and_sort(batch_bitmap),
        merge=merge_and_sort,
    )
    run_concurrently(
        snapshot.spark, [partial(sink, new_messages.distinct()), mark_seen]
    )


def _accumulate_totals(
    snapshot: PendingSnapshot, name: str, keys: Sequence[str], df: DataFrame
) -> None:
    """Add the non-key columns of `df` to a small stored table of totals grouped by `keys`."""
    measure_fields = [field for field in df.schema if field.name not in keys]
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in measure_fields
    ]
    existing = [snapshot.read(name)] if name in snapshot.tables else []
    snapshot.write(name, union_all([df, *existing]).groupBy(*keys).agg(*sums).fillna(0))


def start_sliding_revenue(
    landing: Landing, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain message counts and revenue per received date and category."""

    def process_batch(batch: DataFrame, snapshot: PendingSnapshot) -> None:
        def update_totals(new_messages: DataFrame) -> None:
            revenue = F.col("net_revenue").cast(TOTAL).alias("revenue")
            increments = new_messages.select(
                "day", "category", F.expr("1L AS messages"), revenue
            )
            _accumulate_totals(
                snapshot, "daily_revenue", ["day", "category"], increments
            )

        _process_new_messages(snapshot, batch, update_totals)

    day = F.col("received_at").cast("date").alias("day")
    revenue_stream = (
        landing.messages().select("feed_seq", day, "category", "net_revenue").dropna()
    )
    return publish_batches(revenue_stream, root, process_batch, every)


def read_sliding_revenue(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Return message counts and revenue per category in `days`-day windows starting each midnight.

    Windowing the daily totals gives the same result as windowing the messages, at much lower cost.
    """
    daily_totals = require_snapshot(spark, root).read("daily_revenue")
    window = F.window(F.col("day").cast("timestamp_ntz"), f"{days} days", "1 day")
    window_totals = daily_totals.groupBy(window, "category").agg(
        F.sum("messages").alias("messages"), total("revenue").alias("revenue")
    )
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return window_totals.select(*bounds, "category", "messages", "revenue")


def start_quality_monitor(
    landing: Landing,
    warehouse: Warehouse,
    root: str,
    every: str | None = None,
    late_after_days: int = 7,
) -> StreamingQuery:
    """Maintain daily counts of rows and distinct, incomplete, late and unknown-product messages."""
    messages = landing.messages()
    received_date = F.col("received_at").cast("date").alias("received_date")
    products = stage(_build_product_lookup(warehouse))
    metric_conditions = {
        "messages": F.lit(True),
        "with_null": has_any_null(messages.columns),
        "late": F.datediff(received_date, "order_date") > late_after_days,
        "unknown_product": ~has_any_null(_PRODUCT_NATURAL_KEY) & F.isnull("product_id"),
    }
    flags = [
        condition.cast("long").alias(name)
        for name, condition in metric_conditions.items()
    ]

    def process_batch(batch: DataFrame, snapshot: PendingSnapshot) -> None:
        def update_totals(new_messages: DataFrame) -> None:
            increments = [
                batch.select(received_date, F.expr("1L AS row_count")),
                new_messages.drop("feed_seq"),
            ]
            _accumulate_totals(
                snapshot, "daily_quality", ["received_date"], union_all(increments)
            )

        enriched = skew_safe_join(batch, products, _PRODUCT_NATURAL_KEY, "left")
        _process_new_messages(
            snapshot, enriched.select("feed_seq", received_date, *flags), update_totals
        )

    return publish_batches(messages, root, process_batch, every)


def read_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Read the daily counts maintained by `start_quality_monitor`."""
    return require_snapshot(spark, root).read("daily_quality")


def start_order_alerts(
    landing: Landing,
    warehouse: Warehouse,
    root: str,
    every: str | None = None,
    threshold: float = 3.0,
    min_history: int = 20,
) -> StreamingQuery:
    """Append an alert for each message whose revenue is a z-score outlier for its product.

    A product needs at least `min_history` fact rows with non-zero revenue variance. Baselines are
    computed when the job starts.
    """
    baselines = stage(
        warehouse.fact.groupBy("product_id")
        .agg(zscores.moments("net_revenue").alias("history"))
        .filter((F.col("history.n") >= min_history) & zscores.has_variance("history"))
        .join(_build_product_lookup(warehouse), "product_id")
    )

    def process_batch(batch: DataFrame, snapshot: PendingSnapshot) -> None:
        enriched = skew_safe_join(batch, baselines, _PRODUCT_NATURAL_KEY)
        alerts = enriched.filter(
            zscores.is_outlier("net_revenue", "history", threshold)
        ).select(
            "feed_seq",
            "order_id",
            "product_id",
            "net_revenue",
            zscores.mean("history").alias("baseline_mean"),
            zscores.z_score("net_revenue", "history").alias("z_score"),
        )
        # Deduplicate last, so only the alerts' sequence numbers need to be kept in state.
        _process_new_messages(
            snapshot, stage(alerts), partial(snapshot.append, "alerts")
        )

    return publish_batches(landing.messages(), root, process_batch, every)


def read_order_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Read the alerts raised by `start_order_alerts`."""
    return require_snapshot(spark, root).read("alerts")

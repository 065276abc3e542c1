"""Generate a complete table of synthetic orders at any scale."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.draws import DEFAULT_SEED, RandomDraws
from tallymart.operators.orders import FIRST_ORDER_ID, derive_measures
from tallymart.operators.ranking import running_totals
from tallymart.operators.star import aggregate_by_dimensions
from tallymart.operators.totals import aggregate_totals
from tallymart.schemas import DATE, ORDER_COLUMNS
from tallymart.sources.order_csv import read_orders_csv, write_orders_csv
from tallymart.sources.scratch import stage
from tallymart.sources.warehouse import Warehouse
from tallymart.synthesis import columns, defaults

log = logging.getLogger(__name__)

_ORDERS_PER_TASK = 1_000_000
_ORDERS_PER_SHOP = 10_000


def _generate_daily_orders(
    daily_volumes: DataFrame, catalog: DataFrame, seed: int, expected_orders: int
) -> DataFrame:
    """Generate `volume` orders for each row of `daily_volumes`, keyed by `order_date` and `shop`."""
    keys = ["order_date", "shop"]
    # Rows are only a few bytes before the explode, so size partitions by the expected order count.
    parallelism = daily_volumes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(expected_orders // _ORDERS_PER_TASK, parallelism)
    daily_volumes = running_totals(
        daily_volumes, keys, through=F.col("volume")
    ).repartition(num_partitions, *keys)
    next_id = F.col("through") + FIRST_ORDER_ID
    order_ids = F.explode(F.sequence(next_id - F.col("volume"), next_id - 1))

    draws = RandomDraws("order_id", seed)
    return (
        daily_volumes.select(order_ids.alias("order_id"), "order_date")
        .transform(columns.assign_weighted, draws)
        .transform(columns.assign_category, catalog, draws)
        .transform(columns.attach_catalog, catalog, draws)
        .transform(columns.synthesize_numeric_columns, draws)
        .transform(columns.apply_discount_policy, defaults.DEMO_POLICY, draws)
        .transform(derive_measures)
        .select(*ORDER_COLUMNS)
    )


def generate_orders(
    catalog: DataFrame,
    start: date = defaults.FIRST_DAY,
    end: date = defaults.LAST_DAY,
    seed: int = DEFAULT_SEED,
    volume: int = 1,
) -> DataFrame:
    """Generate orders from `start` to `end` inclusive, with consecutive IDs in date order.

    `volume` is the number of shops, each with its own daily order count. The output is
    deterministic for the same arguments.
    """
    if volume < 1:
        raise ValueError(f"volume must be at least 1, not {volume}")
    num_shop_days = max((end - start).days + 1, 0) * volume
    daily_volumes = (
        catalog.sparkSession.range(num_shop_days)
        .withColumn(
            "order_date", F.date_add(F.lit(start), F.expr(f"int(id div {volume})"))
        )
        .withColumn("shop", F.col("id") % volume)
        .withColumn("volume", columns.seasonal_volume(RandomDraws("id", seed)))
    )
    return _generate_daily_orders(
        daily_volumes, catalog, seed, num_shop_days * defaults.MEAN_VOLUME
    )


def generate_matching_orders(
    warehouse: Warehouse, catalog: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate synthetic orders that match the warehouse's daily order counts.

    This gives a load test production volumes and peaks without using any real orders.
    """
    daily_counts = stage(
        aggregate_by_dimensions(warehouse, DATE).select("order_date", "orders")
    )
    # Split peak days into shops, so the work is spread across many tasks.
    shops = F.sequence(F.lit(0), F.expr(f"(orders - 1) div {_ORDERS_PER_SHOP}"))
    remaining_orders = F.col("orders") - F.col("shop") * _ORDERS_PER_SHOP
    daily_volumes = daily_counts.withColumn("shop", F.explode(shops))
    daily_volumes = daily_volumes.withColumn(
        "volume", F.least(remaining_orders, F.lit(_ORDERS_PER_SHOP))
    )
    return _generate_daily_orders(
        daily_volumes, catalog, seed, aggregate_totals(daily_counts).first()["orders"]
    )


def publish_generated_orders(catalog: DataFrame, root: str, **options) -> DataFrame:
    """Write generated orders as CSV to `root`, read them back and log the count and date range."""
    write_orders_csv(generate_orders(catalog, **options), root)
    published_orders = read_orders_csv(catalog.sparkSession, root)
    stats = published_orders.agg(
        F.count("*"), F.min("order_date"), F.max("order_date")
    ).first()
    log.info("%s holds %d orders, dated %s to %s", root, *stats)
    return published_orders

"""Validate and deduplicate the raw order feed.

A message can be delivered more than once, an order can be corrected by a message with a higher
`feed_seq`, and a row containing a null cannot be loaded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def has_any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def get_incomplete_rows(feed: DataFrame) -> DataFrame:
    """Return the rows that a load rejects because they contain a null."""
    return feed.filter(has_any_null(feed.columns))


def deduplicate_messages(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `feed_seq` and `columns`, then deduplicate. Redeliveries are exact duplicates."""
    return feed.select("feed_seq", *columns).distinct()


def latest_versions(messages: DataFrame) -> DataFrame:
    """Return the row with the highest `feed_seq` for each order.

    Spark applies the window group limit both before and after the shuffle, so each map task emits
    at most one row per order, however many times it was sent.
    """
    window = Window.partitionBy("order_id").orderBy(F.desc("feed_seq"))
    ranked = messages.withColumn("_age", F.row_number().over(window))
    return ranked.filter(F.col("_age") == 1).drop("_age")


def get_latest_valid_orders(feed: DataFrame) -> DataFrame:
    """Drop rows containing nulls, then return the latest version of each order."""
    return latest_versions(feed.dropna())

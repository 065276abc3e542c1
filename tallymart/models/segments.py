"""Impute missing customer segments from the order's channel and size.

The prediction is the most frequent segment among training messages with the same channel and size
bucket. If support is too low, it falls back to the channel's mode, and then to the global mode.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.operators.feed import deduplicate_messages
from tallymart.operators.joins import skew_safe_join
from tallymart.operators.totals import weighted_mode
from tallymart.sources.scratch import stage

TEST_DAYS = 90

_MIN_SUPPORT = 20
_SIZE_BUCKETS_PER_DOUBLING = 4


def _extract_features(feed: DataFrame) -> DataFrame:
    channel = F.lower(F.regexp_replace(F.coalesce("channel", F.lit("")), r"\s+", ""))
    log2_units = F.log2(F.abs(F.col("units_sold").cast("double")) + 1)
    size_bucket = F.coalesce(
        F.floor(log2_units * _SIZE_BUCKETS_PER_DOUBLING), F.lit(-1)
    )
    return deduplicate_messages(
        feed, "customer_segment", channel.alias("channel"), size_bucket.alias("size")
    )


def fit_segment_rules(training_feed: DataFrame) -> DataFrame:
    """Find the modal segment per (channel, size), per channel and overall. Null is a wildcard."""
    feature_sets = [["channel", "size"], ["channel"], []]
    grouping_sets = [[*features, "customer_segment"] for features in feature_sets]
    counts = (
        _extract_features(training_feed.dropna(subset="customer_segment"))
        .groupingSets(grouping_sets, "channel", "size", "customer_segment")
        .count()
    )
    rules = counts.groupBy("channel", "size").agg(
        weighted_mode("customer_segment", "count").alias("segment"),
        F.sum("count").alias("evidence"),
    )
    return stage(
        rules.filter(F.isnull("channel") | (F.col("evidence") >= _MIN_SUPPORT))
    )


def predict_segments(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Return deduplicated messages with their actual `customer_segment` and `predicted_segment`."""
    size_rules = rules.dropna().selectExpr("channel", "size", "segment AS by_size")
    channel_rules = rules.filter(F.isnull("size")).selectExpr(
        "channel", "segment AS by_channel"
    )
    global_rule = rules.filter(F.isnull("channel")).first()
    fallback = F.lit(global_rule["segment"] if global_rule else None).cast("string")

    messages = skew_safe_join(
        _extract_features(feed), size_rules, ["channel", "size"], "left"
    )
    messages = skew_safe_join(messages, channel_rules, ["channel"], "left")
    predicted = F.coalesce("by_size", "by_channel", fallback).alias("predicted_segment")
    return messages.select("feed_seq", "customer_segment", predicted)


def impute_segments(feed: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Predict segments for unlabelled messages and a holdout set of the last `test_days` days."""
    received_date = F.col("received_at").cast("date")
    max_date = F.lit(feed.agg(F.max(received_date)).first()[0]).cast("date")
    is_holdout = F.datediff(max_date, received_date) < test_days
    rules = fit_segment_rules(feed.filter(~is_holdout))
    return predict_segments(
        feed.filter(is_holdout | F.isnull("customer_segment")), rules
    )

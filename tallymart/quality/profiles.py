"""Data profiling for the raw feed: measure statistics and name spelling variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.functions.money import ratio
from tallymart.operators.feed import deduplicate_messages
from tallymart.operators.joins import skew_safe_join, with_size_stats
from tallymart.operators.totals import weighted_mode
from tallymart.schemas import MEASURES, MONEY, NAMED_DIMENSIONS, PRODUCT
from tallymart.sources.scratch import stage
from tallymart.sources.tables import literal_table

NAME_COLUMNS = [dimension.column for dimension in (*NAMED_DIMENSIONS, PRODUCT)]


def _unpivot_measures(df: DataFrame) -> DataFrame:
    """Unpivot non-null measures to rows of `place` (index in `MEASURES`), `value` and `y` (profit).

    The discount is scaled to a percentage so that all measures fit the money type. A wider decimal
    would not fit in a 64-bit long and is several times slower.
    """
    values = [F.col(m) * 100 if m == "discount_pct" else F.col(m) for m in MEASURES]
    exploded = F.posexplode(F.array(*(value.cast(MONEY) for value in values)))
    with_profit = df.withColumn("y", F.col("profit").cast("double"))
    return with_profit.select(exploded.alias("place", "value"), "y").dropna(
        subset="value"
    )


def profile_measures(feed: DataFrame) -> DataFrame:
    """Compute summary statistics and profit correlation per measure over deduplicated messages."""
    value = F.col("value")
    x = F.col("x")
    y = F.col("y")
    paired_x = F.when(y.isNotNull(), x)
    has_variance = (F.min(paired_x) < F.max(paired_x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(
        F.covar_pop(x, y), F.stddev_pop(paired_x) * F.stddev_pop(y)
    )
    statistics = (
        _unpivot_measures(deduplicate_messages(feed, *MEASURES))
        .withColumn("x", value.cast("double"))
        .groupBy("place")
        .agg(
            F.count("*").alias("value_count"),
            F.count_if(x < 0).alias("negative_values"),
            F.count_if(x == 0).alias("zero_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            ratio(F.sum(value), F.count("*")).alias("mean"),
            F.stddev_pop(x).alias("stddev"),
            F.when(has_variance, correlation).alias("corr_with_profit"),
        )
    )
    distinct_counts = (
        _unpivot_measures(feed)
        .groupBy("place")
        .agg(F.count_distinct(value).alias("distinct_values"))
    )

    measure_names = literal_table(
        feed.sparkSession, enumerate(MEASURES), "place int, measure string"
    )
    count_columns = ["value_count", "distinct_values", "negative_values", "zero_values"]
    profile = measure_names.join(statistics, "place", "left").join(
        distinct_counts, "place", "left"
    )
    scale = F.when(F.col("measure") == "discount_pct", 100).otherwise(1)
    return profile.fillna(0, count_columns).select(
        "measure",
        *count_columns,
        *(
            (F.col(c) / scale).cast("decimal(20,4)").alias(c)
            for c in ("min_value", "max_value")
        ),
        *((F.col(c) / scale).alias(c) for c in ("mean", "stddev")),
        "corr_with_profit",
    )


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to lowercase Unicode NFC, then collapse and trim whitespace."""
    # Spark has no built-in Unicode normalization.
    normalize_udf = F.pandas_udf(
        lambda names: names.str.normalize("NFC").str.lower(), "string"
    )
    return F.trim(F.regexp_replace(normalize_udf(name), "[ \t\r\n]+", " "))


def find_spelling_variants(feed: DataFrame) -> DataFrame:
    """Find spelling variants of a name that would load as separate dimension members.

    Each variant is returned with the name's most frequent spelling as `preferred`.
    """
    spellings = stage(
        deduplicate_messages(feed, *NAME_COLUMNS)
        .unpivot([], NAME_COLUMNS, "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain", normalize_name("spelling"))
    )
    names_with_variants = (
        spellings.groupBy("column_name", "plain")
        .agg(
            weighted_mode("spelling", "row_count").alias("preferred"),
            F.count("*").alias("spellings"),
        )
        .where(F.col("spellings") > 1)
    )
    variants = skew_safe_join(
        spellings, with_size_stats(names_with_variants), ["column_name", "plain"]
    )
    return variants.select("column_name", "spelling", "row_count", "preferred")

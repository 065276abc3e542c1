"""Transformations that add synthetic rows and columns to any keyed table.

A row's random values depend only on its key and the seed, so each step is a plain projection or
lookup that gives the same result on any cluster.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallymart.functions.draws import RandomDraws
from tallymart.functions.money import ratio
from tallymart.operators.joins import skew_safe_join
from tallymart.policy import DiscountPolicy, rate_literal
from tallymart.schemas import MONEY, RATE
from tallymart.synthesis import defaults

_SLOTS = 256


def _round_to_decimal(value: Column, decimal_type: DecimalType) -> Column:
    """Round a double to a decimal. A direct cast converts via a string, which is slower."""
    unscaled_value = F.rint(value * 10**decimal_type.scale).try_cast("long")
    return (unscaled_value * Decimal(1).scaleb(-decimal_type.scale)).try_cast(
        decimal_type
    )


def seasonal_volume(
    draws: RandomDraws, month_weights: Sequence[float] = defaults.MONTH_WEIGHTS
) -> Column:
    """Sample a Poisson daily order count using the month's mean, with a floor of `MIN_VOLUME`."""
    means = [defaults.MEAN_VOLUME * weight for weight in month_weights]
    volume = draws.poisson("volume", means, F.month("order_date") - 1)
    return F.greatest(volume, F.lit(defaults.MIN_VOLUME))


def expand_by_volume(
    rows: DataFrame,
    draws: RandomDraws,
    month_weights: Sequence[float] = defaults.MONTH_WEIGHTS,
) -> DataFrame:
    """Replicate each dated row by a sampled seasonal volume, numbering the copies in `copy_no`."""
    copy_numbers = F.sequence(F.lit(1), "_volume")
    return (
        rows.dropna(subset="order_date")
        .withColumn("_volume", seasonal_volume(draws, month_weights))
        .select(*rows.columns, F.explode(copy_numbers).alias("copy_no"))
    )


def assign_weighted(
    rows: DataFrame,
    draws: RandomDraws,
    weights: Mapping[str, Mapping[str, float]] = defaults.MEMBER_WEIGHTS,
) -> DataFrame:
    """Set each column in `weights` to an independent weighted random choice of its values."""
    return rows.withColumns(
        {name: draws.weighted(name, weights[name]) for name in weights}
    )


def assign_category(
    rows: DataFrame, catalog: DataFrame, draws: RandomDraws
) -> DataFrame:
    """Sample `category` using the catalog's positive weights, or set it to null if there are none.

    Each category covers an interval of the cumulative distribution. The intervals are exploded into
    equal-width bins, so an equi-join can match each row's random value to its interval.
    """
    weighted_categories = catalog.filter(F.col("weight") > 0)
    cumulative_weight = F.sum("weight").over(Window.orderBy("category"))
    total_weight = F.sum("weight").over(Window.partitionBy())
    start = F.col("_start")
    end = F.col("_end")
    point = F.col("_point")
    intervals = weighted_categories.select(
        "category",
        ratio(cumulative_weight - F.col("weight"), total_weight).alias("_start"),
        ratio(cumulative_weight, total_weight).alias("_end"),
    ).withColumn(
        "_slot", F.explode(F.sequence(F.floor(start * _SLOTS), F.floor(end * _SLOTS)))
    )
    join_condition = (
        (F.floor(point * _SLOTS) == F.col("_slot")) & (start <= point) & (point < end)
    )
    with_point = rows.drop("category").withColumn("_point", draws.unit("category"))
    return with_point.join(intervals, join_condition, "left").drop(
        "_point", "_start", "_end", "_slot"
    )


def attach_catalog(
    rows: DataFrame, catalog: DataFrame, draws: RandomDraws, how: str = "left"
) -> DataFrame:
    """Join the category's `base_price` and `cost_ratio`, and pick one of its products at random."""
    lookup = catalog.select("category", "base_price", "cost_ratio", "products")
    enriched = skew_safe_join(
        rows.drop("base_price", "cost_ratio"), lookup, ["category"], how
    )
    product = draws.element("product", "products")
    return enriched.withColumn("product_name", product).drop("products")


def synthesize_numeric_columns(rows: DataFrame, draws: RandomDraws) -> DataFrame:
    """Sample `units_sold`, and sample `unit_price` and `cost_ratio` around the catalog values."""
    bulk_multiplier = F.when(
        draws.chance("bulk", defaults.BULK_SHARE),
        draws.integer("bulk multiplier", *defaults.BULK_MULTIPLIER),
    )
    base_price = F.col("base_price").cast("double")
    unit_price = F.col("unit_price")
    min_price = F.lit(defaults.MIN_PRICE).cast(MONEY)
    random_columns = {
        "units_sold": draws.integer("units", *defaults.UNITS)
        * bulk_multiplier.otherwise(1),
        "unit_price": _round_to_decimal(
            base_price * draws.normal("price", 1, defaults.PRICE_DEVIATION), MONEY
        ),
        "cost_ratio": draws.normal(
            "cost", F.col("cost_ratio"), defaults.COST_RATIO_DEVIATION
        ),
    }
    clamped_price = F.when(unit_price < min_price, min_price).otherwise(unit_price)
    return rows.withColumns(random_columns).withColumn("unit_price", clamped_price)


def apply_discount_policy(
    rows: DataFrame, policy: DiscountPolicy, draws: RandomDraws
) -> DataFrame:
    """Sample `base_discount` from the channel's band; `discount_pct` adds any holiday discount."""
    low, high = (bound.cast("double") for bound in policy.band())
    base_discount = F.col("base_discount")
    has_holiday_extra = policy.in_holidays() & draws.chance(
        "holiday", policy.holiday_share
    )
    holiday_discount = _round_to_decimal(
        base_discount + draws.uniform("holiday extra", *policy.holiday_extra), RATE
    )
    discount = F.when(
        has_holiday_extra & base_discount.isNotNull(),
        F.least(holiday_discount, rate_literal(policy.holiday_cap)),
    )
    with_base_discount = rows.withColumn(
        "base_discount", _round_to_decimal(draws.uniform("discount", low, high), RATE)
    )
    return with_base_discount.withColumn(
        "discount_pct", discount.otherwise(base_discount)
    )

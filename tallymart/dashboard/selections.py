"""Dashboard selections: a date range plus region, channel, category and segment filters.

Date bounds are inclusive. Omitting both matches all dates; omitting only one matches nothing.
A null filter list matches all dimension members, and an empty list matches none. Member names
must match exactly.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.dates import month_start
from tallymart.operators.joins import skew_safe_join
from tallymart.operators.series import date_spine
from tallymart.operators.star import WIDE_COLUMNS, denormalize_orders, members
from tallymart.schemas import CATEGORY, CHANNEL, DATE, REGION, SCHEMAS, SEGMENT
from tallymart.sources.scratch import stage
from tallymart.sources.tables import literal_table
from tallymart.sources.warehouse import Warehouse

# Maps each selection filter field to its dimension.
_DIMENSIONS = {
    "regions": REGION,
    "channels": CHANNEL,
    "categories": CATEGORY,
    "segments": SEGMENT,
}
_KEYS = [dimension.key for dimension in _DIMENSIONS.values()]


@dataclass(frozen=True)
class Selection:
    """A set of dashboard filter values chosen by a user."""

    start_date: date | None = None
    end_date: date | None = None
    regions: Sequence[str] | None = None
    channels: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    segments: Sequence[str] | None = None

    def apply(self, orders: DataFrame) -> DataFrame:
        """Filter orders using simple predicates that Spark pushes down to the scans."""
        orders = filter_date_range(orders, self.start_date, self.end_date)
        for filter_field, dimension in _DIMENSIONS.items():
            orders = filter_members(
                orders, dimension.column, getattr(self, filter_field)
            )
        return orders

    def narrow(self, warehouse: Warehouse) -> Warehouse:
        """Prune fact partitions and row groups outside the selected date range."""
        days = filter_date_range(warehouse[DATE.table], self.start_date, self.end_date)
        min_date_id, max_date_id = days.agg(F.min("date_id"), F.max("date_id")).first()
        if min_date_id is None:
            return warehouse.replacing(fact_sales=warehouse.fact.limit(0))
        return warehouse.between_date_ids(min_date_id, max_date_id)

    def as_table(self, spark: SparkSession, slice_id: int = 1) -> DataFrame:
        """Return the selection as a single-row DataFrame with the `saved_slices` schema."""
        return literal_table(
            spark, [(slice_id, *astuple(self))], SCHEMAS["saved_slices"]
        )


def filter_date_range(
    orders: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter orders to the inclusive date range, or return all if both bounds are None."""
    if start is None and end is None:
        return orders
    return orders.filter(F.col("order_date").between(start, end))


def filter_members(
    orders: DataFrame, column: str, values: Sequence[str] | None
) -> DataFrame:
    """Return orders whose `column` is in `values`, or all orders if `values` is None."""
    return orders if values is None else orders.filter(F.col(column).isin(list(values)))


def match_dates(
    orders: DataFrame, selections: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return one row per order and `slice_id` whose date range contains it.

    Selections without dates cover the entire `calendar`.
    """
    min_date, max_date = calendar.agg(F.min("order_date"), F.max("order_date")).first()
    ranges = selections.filter(_has_valid_date_range()).withColumns(
        {
            "start_date": F.greatest("start_date", F.lit(min_date).cast("date")),
            "end_date": F.least("end_date", F.lit(max_date).cast("date")),
        }
    )
    days = date_spine(ranges).select("slice_id", F.col("day").alias("order_date"))
    return skew_safe_join(orders, stage(days), ["order_date"]).select(
        "slice_id", *orders.columns
    )


def _has_valid_date_range() -> Column:
    """Check that both date bounds are null, or that the start is on or before the end."""
    return F.expr("coalesce(start_date, end_date) IS NULL OR start_date <= end_date")


def _within_dates() -> Column:
    return F.expr("start_date IS NULL OR order_date BETWEEN start_date AND end_date")


def _matches_filter(filter_field: str, name: Column) -> Column:
    return F.isnull(filter_field) | F.array_contains(filter_field, name)


def _member_combinations(warehouse: Warehouse, selections: DataFrame) -> DataFrame:
    """Expand each selection to one row per matching combination of the four dimension keys."""
    for filter_field, dimension in _DIMENSIONS.items():
        members_agg = F.collect_list(F.struct(dimension.key, dimension.column))
        all_members = (
            members(warehouse, dimension).coalesce(1).agg(members_agg).scalar()
        )
        exploded = selections.withColumn("_every", all_members).select(
            "*", F.inline("_every")
        )
        selections = exploded.filter(
            _matches_filter(filter_field, F.col(dimension.column))
        )
    return stage(selections.select("slice_id", "start_date", "end_date", *_KEYS))


def _join_on_members(warehouse: Warehouse, selections: DataFrame) -> DataFrame:
    return skew_safe_join(
        denormalize_orders(warehouse),
        _member_combinations(warehouse, selections),
        _KEYS,
    )


def match_members(warehouse: Warehouse, selections: DataFrame) -> DataFrame:
    """Return one denormalized row per order and matching `slice_id`, ignoring date filters."""
    return _join_on_members(warehouse, selections).select("slice_id", *WIDE_COLUMNS)


def match_orders(warehouse: Warehouse, selections: DataFrame) -> DataFrame:
    """Return one denormalized row per order and matching `slice_id`, applying all filters."""
    joined = _join_on_members(warehouse, selections.filter(_has_valid_date_range()))
    return joined.filter(_within_dates()).select("slice_id", *WIDE_COLUMNS)


def with_periods(
    warehouse: Warehouse, selections: DataFrame, monthly: bool
) -> Warehouse:
    """Add a `period` column to the warehouse's date dimension.

    Periods are split at each selection's date bounds, and also at month boundaries if `monthly`
    is set, so a selection never partially overlaps a period.
    """
    edges = selections.selectExpr(
        "explode(array(start_date, date_add(end_date, 1))) AS edge"
    )
    boundaries = edges.coalesce(1).agg(F.collect_set("edge")).scalar()
    latest_boundary = F.array_max(
        F.filter("_cuts", lambda boundary: boundary <= F.col("order_date"))
    )
    period = (
        F.greatest(latest_boundary, month_start("order_date"))
        if monthly
        else latest_boundary
    )
    calendar = (
        warehouse[DATE.table]
        .withColumn("_cuts", boundaries)
        .withColumn("period", period)
    )
    return warehouse.replacing(dim_date=calendar.drop("_cuts"))


def match_cells(
    cells: DataFrame, selections: DataFrame, regions: DataFrame
) -> DataFrame:
    """Return one row per daily or period aggregate and matching `slice_id`.

    The join key is `region`. `regions` must be a small table containing every region in `cells`.
    """
    all_regions = regions.coalesce(1).agg(F.collect_set("region")).scalar()
    valid_selections = selections.filter(_has_valid_date_range()).withColumn(
        "regions", F.coalesce("regions", all_regions)
    )
    by_region = valid_selections.withColumn(
        "region", F.explode(F.array_distinct("regions"))
    )
    joined = skew_safe_join(cells, by_region.drop("regions"), ["region"]).filter(
        _within_dates()
    )
    for filter_field in ("channels", "categories", "segments"):
        joined = joined.filter(
            _matches_filter(filter_field, F.col(_DIMENSIONS[filter_field].column))
        )
    return joined.select("slice_id", *cells.columns)

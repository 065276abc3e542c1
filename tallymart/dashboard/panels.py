"""Compute dashboard panels for multiple selections at once.

`selected` is the output of `match_orders` or `match_cells`. Unlike the standard reports, panels
leave ratios unrounded, show a margin of 0 at zero revenue, and zero-fill months without sales,
which can change which months are outliers.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.dashboard.selections import match_cells, with_periods
from tallymart.functions.dates import month_label, order_month
from tallymart.functions.labels import format_count, format_dollars, format_percent
from tallymart.functions.money import or_zero, ratio, rounded_ratio
from tallymart.operators.joins import fits_broadcast, skew_safe_join
from tallymart.operators.ranking import top_k, with_sort_order
from tallymart.operators.series import (
    OUTLIER_THRESHOLD,
    fill_missing_months,
    find_outliers,
)
from tallymart.operators.star import members, build_period_cube
from tallymart.operators.totals import union_all, sum_measures, aggregate_totals
from tallymart.schemas import DATE, FILTER_COLUMNS, PRODUCT, REGION
from tallymart.sources.scratch import stage
from tallymart.sources.warehouse import Warehouse

PREVIEW_ROWS = 200

_PREVIEW_RANGES = 8
_PREVIEW_LABELS = ("order_date", "region", "channel", "customer_segment", "category")
_PREVIEW_DETAILS = ("product_name", "units_sold", "net_revenue", "profit")


def _date_range_aggregates() -> dict[str, Column]:
    return {"order_date": F.min("order_date"), "last_date": F.max("order_date")}


def dashboard_cells(
    warehouse: Warehouse, selections: DataFrame, monthly: bool = True
) -> DataFrame:
    """Pre-aggregate orders to the coarsest grain that supports the selections' panels.

    There is one cube cell per combination of dimension members and period. Each stores its date
    range (`order_date` to `last_date`) and its min and max date and order ids. Trends require
    `monthly=True`.
    """
    agg_funcs = {"first": F.min, "last": F.max}
    id_bounds = {
        f"{bound}_{key}": agg_funcs[bound](key)
        for bound in agg_funcs
        for key in ("order_id", "date_id")
    }
    period_warehouse = with_periods(warehouse, selections, monthly)
    return build_period_cube(
        period_warehouse, F.col("period"), **_date_range_aggregates(), **id_bounds
    )


def selected_cells(
    warehouse: Warehouse, selections: DataFrame, monthly: bool = True
) -> DataFrame:
    """Return the cube cells matching each selection, aggregating orders only once."""
    cells = dashboard_cells(warehouse, selections, monthly)
    return match_cells(cells, selections, members(warehouse, REGION))


def boundary_days(cells: DataFrame) -> DataFrame:
    """Explode each cell into its first and last date, keeping the columns the filters need."""
    days = F.explode(F.array("order_date", "last_date"))
    return cells.select(*FILTER_COLUMNS, days.alias("order_date"))


def boundary_cells(warehouse: Warehouse) -> DataFrame:
    """Return the `boundary_days` for each combination of dimension members."""
    return boundary_days(build_period_cube(warehouse, **_date_range_aggregates()))


def date_bounds(orders: DataFrame) -> DataFrame:
    """Return the min and max order dates, which define the default date range."""
    return orders.agg(
        F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date")
    )


def default_selection(orders: DataFrame) -> DataFrame:
    """Return the default filters as a saved selection of all dates and members in `orders`."""
    filter_fields = zip(
        FILTER_COLUMNS, ("regions", "channels", "categories", "segments")
    )
    return orders.agg(
        F.lit(1).cast("long").alias("slice_id"),
        F.min("order_date").alias("start_date"),
        F.max("order_date").alias("end_date"),
        *(
            F.sort_array(F.collect_set(column)).alias(field)
            for column, field in filter_fields
        ),
    )


def filter_options(orders: DataFrame) -> DataFrame:
    """Return the date bounds and distinct filter values in `orders`. Filters don't cascade."""
    filter_values = (
        orders.unpivot("order_date", list(FILTER_COLUMNS), "filter_name", "value")
        .groupBy("filter_name", "value")
        .agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    )
    global_window = Window.partitionBy()
    values_with_bounds = filter_values.withColumns(
        {
            "first": F.min("first").over(global_window),
            "last": F.max("last").over(global_window),
        }
    )
    options = values_with_bounds.selectExpr(
        "stack(3, filter_name, value, 'min_date', string(first), 'max_date', string(last))"
        " AS (filter_name, value)"
    )
    return with_sort_order(options.distinct(), ["value"], ["filter_name"])


def kpis(selected: DataFrame) -> DataFrame:
    """Compute revenue, profit, distinct orders, average order value and margin per selection."""
    order_count = (
        F.count_distinct("order_id")
        if "order_id" in selected.columns
        else F.sum("orders")
    )
    return aggregate_totals(selected, "slice_id", total_orders=order_count).select(
        "slice_id",
        F.col("net_revenue").alias("total_revenue"),
        F.col("profit").alias("total_profit"),
        "total_orders",
        ratio("net_revenue", "total_orders").alias("avg_order_value"),
        F.coalesce(ratio(F.col("profit") * 100, "net_revenue"), F.lit(0.0)).alias(
            "margin_pct"
        ),
    )


def kpi_cards(selected: DataFrame, selections: DataFrame) -> DataFrame:
    """Format each selection's KPIs for display, with a `status` explaining missing values."""
    status = (
        F.when(F.isnull("start_date") != F.isnull("end_date"), "incomplete_dates")
        .when(F.isnull("total_orders"), "no_data")
        .otherwise("ok")
    )
    avg_order_value = rounded_ratio("total_revenue", "total_orders", half_even=True)
    margin = or_zero(
        rounded_ratio(F.col("total_profit") * 100, "total_revenue", half_even=True)
    )
    labels = {
        "revenue_label": format_dollars("total_revenue"),
        "profit_label": format_dollars("total_profit"),
        "orders_label": format_count("total_orders"),
        "avg_order_label": format_dollars(avg_order_value, 2),
        "margin_label": format_percent(margin),
    }
    cards = selections.join(kpis(selected).withColumns(labels), "slice_id", "left")
    return cards.select("slice_id", status.alias("status"), *labels)


def monthly_trend(selected: DataFrame) -> DataFrame:
    """Return zero-filled monthly totals from each selection's first order to its last.

    `order_date` is the first day of the month.
    """
    monthly_totals = aggregate_totals(selected, "slice_id", order_month())
    filled = fill_missing_months(
        monthly_totals, ["slice_id"], ["net_revenue", "profit", "orders"]
    )
    return filled.withColumnRenamed("month", "order_date")


def outlier_months(trend: DataFrame, threshold: float = OUTLIER_THRESHOLD) -> DataFrame:
    """Return the z-score outliers in each `monthly_trend`, ranked by descending revenue."""
    outliers = find_outliers(trend, ["slice_id"], "net_revenue", threshold)
    return with_sort_order(
        outliers, [F.desc("net_revenue"), "order_date"], ["slice_id"]
    ).select(
        "slice_id",
        month_label("order_date").alias("month"),
        "net_revenue",
        "z_score",
        "sort_order",
    )


def _breakdown(selected: DataFrame, column: str, measure: str) -> DataFrame:
    totals = aggregate_totals(selected, "slice_id", column).select(
        "slice_id", column, F.col("net_revenue").alias("revenue"), measure
    )
    return with_sort_order(totals, [F.desc("revenue"), column], ["slice_id"])


def region_breakdown(selected: DataFrame) -> DataFrame:
    """Aggregate revenue and profit by selection and region, ranked by descending revenue."""
    return _breakdown(selected, "region", "profit")


def category_breakdown(selected: DataFrame) -> DataFrame:
    """Aggregate revenue and units by selection and category, ranked by descending revenue."""
    return _breakdown(selected, "category", "units_sold")


def preview_candidates(cells: DataFrame, warehouse: Warehouse, rows: int) -> DataFrame:
    """Prune the fact table to candidates for each selection's first `rows` orders.

    `cells` is the output of `selected_cells`. Two ids give an upper bound covering at least `rows`
    orders: the first order id of the `rows`-th cell, and the last order id of the cell where the
    cumulative order count reaches `rows`. A few date ranges, each with its highest bound, are
    pushed down to the fact scan as literal predicates.
    """
    join_keys = ["month", "region_id", "channel_id", "segment_id"]
    bound_columns = [
        "first_date",
        "last_date",
        "first_date_id",
        "last_date_id",
        "_last",
    ]
    slice_window = Window.partitionBy("slice_id")
    cumulative_orders = F.sum("orders").over(slice_window.orderBy("last_order_id"))
    cutoff_id = F.least(
        F.when(F.col("sort_order") == rows, F.col("first_order_id")),
        F.when(F.col("_ended") >= rows, F.col("last_order_id")),
    )
    candidate_cells = stage(
        top_k(cells, ["slice_id"], ["first_order_id"], rows)
        .withColumn("_ended", cumulative_orders)
        .withColumn(
            "_last", F.least("last_order_id", F.min(cutoff_id).over(slice_window))
        )
        .filter("first_order_id <= _last")
        .withColumns({"month": order_month(), "first_date": F.col("order_date")})
        .select("slice_id", *join_keys, "category_id", *FILTER_COLUMNS, *bound_columns)
    )
    bound_aggs = F.min("first_date_id"), F.max("last_date_id"), F.max("_last")
    bounds = sorted(
        row[1:] for row in candidate_cells.groupBy("month").agg(*bound_aggs).collect()
    )
    step = len(bounds) // _PREVIEW_RANGES + 1
    predicates = (
        f"date_id >= {min(starts)}L AND date_id <= {max(ends)}L AND order_id <= {max(cutoffs)}L"
        for starts, ends, cutoffs in (
            zip(*bounds[i : i + step]) for i in range(0, len(bounds), step)
        )
    )
    pruned_facts = warehouse.fact.filter(" OR ".join(predicates) or "false")
    facts_with_dates = pruned_facts.join(
        warehouse[DATE.table].withColumn("month", order_month()), DATE.key
    )
    joined = skew_safe_join(facts_with_dates, candidate_cells, join_keys)
    return joined.filter(
        "order_date BETWEEN first_date AND last_date AND order_id <= _last"
    )


def preview(
    cells: DataFrame, warehouse: Warehouse, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return each selection's first `rows` orders by id, given its `selected_cells`."""
    facts = preview_candidates(cells, warehouse, rows)
    products = warehouse[PRODUCT.table]
    if not fits_broadcast(products):
        # Materialize the facts so the join's skewed-key detection doesn't repeat the scan.
        facts = stage(facts)
    orders = skew_safe_join(facts, products, ["product_id", "category_id"])
    orders = orders.select("slice_id", "order_id", *_PREVIEW_LABELS, *_PREVIEW_DETAILS)
    return top_k(orders, ["slice_id"], ["order_id"], rows)


def overview(
    selected: DataFrame,
    preview_orders: DataFrame,
    selections: DataFrame,
    threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Union all panels into one table with four common measures and each selection's dates."""
    measures = ["orders", "net_revenue", "profit", "units_sold"]
    trend = fill_missing_months(
        aggregate_totals(selected, "slice_id", order_month()), ["slice_id"], measures
    )
    panels = {
        "kpi": (aggregate_totals(selected, "slice_id"), F.lit("all")),
        "trend": (trend, month_label("month")),
        "outlier": (
            find_outliers(trend, ["slice_id"], "net_revenue", threshold),
            month_label("month"),
        ),
        "region": (aggregate_totals(selected, "slice_id", "region"), F.col("region")),
        "category": (
            aggregate_totals(selected, "slice_id", "category"),
            F.col("category"),
        ),
        "preview": (
            preview_orders.withColumn("orders", F.lit(1)),
            F.col("order_id").cast("string"),
        ),
    }
    combined = union_all(
        df.select(
            "slice_id", F.lit(panel).alias("panel"), label.alias("label"), *measures
        )
        for panel, (df, label) in panels.items()
    )
    panels_with_dates = combined.join(
        selections.select("slice_id", "start_date", "end_date"), "slice_id"
    )
    return panels_with_dates.withColumnRenamed("net_revenue", "revenue")


def monthly_cube(warehouse: Warehouse) -> DataFrame:
    """Compute monthly totals for every subset of the four filters; null means all members."""
    base_cube = build_period_cube(warehouse, order_month())
    sizes = range(len(FILTER_COLUMNS) + 1)
    grouping_sets = [
        ["month", *subset] for n in sizes for subset in combinations(FILTER_COLUMNS, n)
    ]
    return base_cube.groupingSets(grouping_sets, "month", *FILTER_COLUMNS).agg(
        *sum_measures(base_cube)
    )

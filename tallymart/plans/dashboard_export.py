"""Dashboard export job: publish all front-end data as small tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymart.dashboard import panels
from tallymart.dashboard.selections import Selection, match_cells
from tallymart.functions.dates import month_start
from tallymart.operators.series import OUTLIER_THRESHOLD
from tallymart.operators.star import members
from tallymart.operators.totals import aggregate_totals
from tallymart.plans.load import ensure_warehouse
from tallymart.schemas import REGION
from tallymart.session import run_concurrently
from tallymart.sources.publishing import Release, publish_tables
from tallymart.sources.scratch import scratch_scope, stage
from tallymart.sources.warehouse import Warehouse, open_warehouse

Panels = dict[str, DataFrame]


def open_or_build(
    spark: SparkSession, path: str, get_orders: Callable[[], DataFrame] | None = None
) -> Warehouse:
    """Open a warehouse. If it is missing or incomplete, build it from `get_orders` when given."""
    if get_orders:
        ensure_warehouse(spark, path, get_orders)
    return open_warehouse(spark, path)


def _build_panels(
    warehouse: Warehouse, cells: DataFrame, selections: DataFrame, threshold: float
) -> tuple[Panels, DataFrame]:
    """Return the panels and their underlying totals by month, region and category."""
    selected_cells = match_cells(cells, selections, members(warehouse, REGION))

    def compute_totals_and_trend() -> tuple[DataFrame, DataFrame]:
        month = month_start("order_date").alias("order_date")
        totals = stage(
            aggregate_totals(selected_cells, "slice_id", month, "region", "category")
        )
        return totals, stage(panels.monthly_trend(totals))

    (totals, trend), preview = run_concurrently(
        cells.sparkSession,
        [compute_totals_and_trend, lambda: panels.preview(selected_cells, warehouse)],
    )
    return {
        "cards": panels.kpi_cards(totals, selections),
        "monthly_trend": trend,
        "outlier_months": panels.outlier_months(trend, threshold),
        "regions": panels.region_breakdown(totals),
        "categories": panels.category_breakdown(totals),
        "preview": preview,
    }, totals


@scratch_scope()
def refresh_dashboard(
    warehouse: Warehouse,
    selections: DataFrame,
    output: str,
    threshold: float = OUTLIER_THRESHOLD,
) -> Release:
    """Publish the filter options and each saved selection's panels, replacing previous output.

    A selection that is incomplete or matches no rows gets only a card reporting that status.
    """
    cells = stage(panels.dashboard_cells(warehouse, selections))
    tables, _ = _build_panels(warehouse, cells, selections, threshold)
    options = panels.filter_options(panels.boundary_days(cells))
    return publish_tables(cells.sparkSession, output, filter_options=options, **tables)


@scratch_scope()
def publish_default_view(
    warehouse: Warehouse, output: str, threshold: float = OUTLIER_THRESHOLD
) -> Release:
    """Publish the default view: all dimension members over the full order date range.

    The output holds the filter options, the panels and `overview`, a union of the panels' metrics.
    """
    unfiltered_selection = Selection().as_table(warehouse.fact.sparkSession)
    cells = stage(panels.dashboard_cells(warehouse, unfiltered_selection))
    selection = stage(panels.default_selection(panels.boundary_days(cells)))
    tables, totals = _build_panels(warehouse, cells, selection, threshold)
    tables["overview"] = panels.overview(
        totals, tables["preview"], selection, threshold
    )
    options = panels.filter_options(panels.boundary_days(cells))
    return publish_tables(cells.sparkSession, output, filter_options=options, **tables)


def explore(
    warehouse: Warehouse, selection: Selection, threshold: float = OUTLIER_THRESHOLD
) -> Panels:
    """Build the panels for an ad hoc selection, reading only the facts in its date range."""
    pruned_warehouse = selection.narrow(warehouse)
    selection_df = selection.as_table(warehouse.fact.sparkSession)
    cells = stage(
        selection.apply(panels.dashboard_cells(pruned_warehouse, selection_df))
    )
    return _build_panels(pruned_warehouse, cells, selection_df, threshold)[0]


def refresh_cube(warehouse: Warehouse, output: str) -> Release:
    """Publish the `cube` table: monthly totals for every combination of the four filters."""
    cube = panels.monthly_cube(warehouse)
    return publish_tables(cube.sparkSession, output, cube=cube)

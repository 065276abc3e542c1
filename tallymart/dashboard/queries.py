"""Dashboard filter and panel queries over a directory of tables and its saved selections."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.dashboard import panels, selections
from tallymart.operators.star import sales_wide
from tallymart.schemas import DATE, FILTER_COLUMNS
from tallymart.sources.tables import read_table
from tallymart.sources.warehouse import open_warehouse


def _read_saved_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_slices")


def _load_selected_cells(
    spark: SparkSession, tables_dir: str, monthly: bool = False
) -> DataFrame:
    warehouse = open_warehouse(spark, tables_dir)
    return panels.selected_cells(
        warehouse, _read_saved_selections(spark, tables_dir), monthly
    )


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the earliest and latest dates available in the dashboard."""
    return panels.date_bounds(panels.boundary_cells(open_warehouse(spark, tables_dir)))


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the available options for each dashboard filter."""
    return panels.filter_options(
        panels.boundary_cells(open_warehouse(spark, tables_dir))
    )


def filter_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter orders by each selection's date range, if set, ignoring its dimension filters."""
    warehouse = open_warehouse(spark, tables_dir)
    orders = sales_wide(warehouse).select("order_id", "order_date", "net_revenue")
    return selections.match_dates(
        orders, _read_saved_selections(spark, tables_dir), warehouse[DATE.table]
    )


def filter_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply each selection's dimension filters to the orders, ignoring its date range."""
    orders = selections.match_members(
        open_warehouse(spark, tables_dir), _read_saved_selections(spark, tables_dir)
    )
    return orders.select("slice_id", "order_id", *FILTER_COLUMNS, "net_revenue")


def filter_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the denormalized orders matching each saved selection."""
    return selections.match_orders(
        open_warehouse(spark, tables_dir), _read_saved_selections(spark, tables_dir)
    )


def slice_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute KPIs for each saved selection that has orders."""
    return panels.kpis(_load_selected_cells(spark, tables_dir))


def slice_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the zero-filled monthly trend for each saved selection."""
    return panels.monthly_trend(_load_selected_cells(spark, tables_dir, monthly=True))


def slice_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate revenue and profit by region for each saved selection."""
    return panels.region_breakdown(_load_selected_cells(spark, tables_dir))


def slice_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate revenue and units by category for each saved selection."""
    return panels.category_breakdown(_load_selected_cells(spark, tables_dir))


def slice_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the outlier months for each saved selection."""
    return panels.outlier_months(slice_monthly(spark, tables_dir))


def slice_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first 200 orders by id for each saved selection."""
    cells = _load_selected_cells(spark, tables_dir, monthly=True)
    return panels.preview(cells, open_warehouse(spark, tables_dir))

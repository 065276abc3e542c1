"""Export the six standard warehouse reports as CSV files at fixed paths."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymart.functions.money import total_or_zero
from tallymart.operators.series import OUTLIER_THRESHOLD
from tallymart.operators.star import preaggregate_warehouse
from tallymart.operators.totals import union_all
from tallymart.reports import standard
from tallymart.schemas import DATE, REGION, TOTAL
from tallymart.sources.fixed_csv import read_saved_csv, save_small_tables
from tallymart.sources.scratch import scratch_scope
from tallymart.sources.warehouse import open_warehouse


@dataclass(frozen=True)
class _ReportSpec:
    """A report's column names, revenue column and SQL expression for row labels."""

    columns: str
    revenue: str
    label: str


_MONTHLY_COLUMNS = "year month month_name net_revenue profit margin_pct orders"
_MONTH_LABEL = "format_string('%04d-%02d %s', year, month, month_name)"
_REPORT_SPECS = {
    "kpi_summary": _ReportSpec(
        "total_orders total_revenue total_profit avg_order_value profit_margin_pct",
        "total_revenue",
        "'all'",
    ),
    "monthly_performance": _ReportSpec(_MONTHLY_COLUMNS, "net_revenue", _MONTH_LABEL),
    "region_performance": _ReportSpec(
        "region revenue profit margin_pct", "revenue", "region"
    ),
    "category_performance": _ReportSpec(
        "category revenue profit units_sold", "revenue", "category"
    ),
    "seasonality_profile": _ReportSpec(
        "month month_name avg_daily_revenue",
        "avg_daily_revenue",
        "format_string('%02d %s', month, month_name)",
    ),
    "monthly_outliers": _ReportSpec(
        f"{_MONTHLY_COLUMNS} z_score", "net_revenue", _MONTH_LABEL
    ),
}
# Columns not listed here default to the TOTAL decimal type.
_COLUMN_TYPES = {
    **dict.fromkeys(("year", "month"), "int"),
    **dict.fromkeys(("month_name", "region", "category"), "string"),
    **dict.fromkeys(("total_orders", "orders", "units_sold"), "bigint"),
    "z_score": "double",
}


@dataclass(frozen=True)
class Reports:
    """Exported reports in a folder. Reads are lazy and see the version present at execution time."""

    spark: SparkSession
    folder: str

    def paths(self) -> dict[str, str]:
        """Return each report's file path, which is stable across exports."""
        return {name: f"{self.folder}/{name}.csv" for name in _REPORT_SPECS}

    def read(self, name: str) -> DataFrame:
        """Read the named report from its CSV file."""
        columns = _REPORT_SPECS[name].columns.split()
        schema = ", ".join(
            f"{c} {_COLUMN_TYPES.get(c, TOTAL.simpleString())}" for c in columns
        )
        return read_saved_csv(self.spark, self.paths()[name], schema).fillna("")


def _sort_single_partition(report: DataFrame) -> DataFrame:
    """Sort in a single partition; a report has only one row per month or dimension member."""
    if "sort_order" not in report.columns:
        return report
    return report.coalesce(1).sortWithinPartitions("sort_order").drop("sort_order")


@scratch_scope()
def export_reports(
    spark: SparkSession,
    warehouse_path: str,
    output: str,
    threshold: float = OUTLIER_THRESHOLD,
) -> Reports:
    """Write each report to `<output>/<name>.csv`, overwriting the previous export."""
    warehouse = open_warehouse(spark, warehouse_path)
    summary = preaggregate_warehouse(warehouse, DATE, REGION)
    reports = {
        "kpi_summary": standard.kpi_summary(summary),
        "monthly_performance": standard.monthly_performance(summary),
        "region_performance": standard.region_performance(summary),
        "category_performance": standard.category_performance(warehouse),
        "seasonality_profile": standard.seasonality_profile(summary),
        "monthly_outliers": standard.monthly_outliers(summary, threshold),
    }
    save_small_tables(
        spark,
        {name: _sort_single_partition(report) for name, report in reports.items()},
        output,
    )
    return Reports(spark, output)


def control_totals(reports: Reports) -> DataFrame:
    """Read back each exported report and return its row count and total revenue."""
    return union_all(
        reports.read(name).agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            total_or_zero(spec.revenue).alias("revenue_sum"),
        )
        for name, spec in _REPORT_SPECS.items()
    )


def read_report_revenue(reports: Reports) -> DataFrame:
    """Read per-row revenue from every report. Stage the result to keep it past the next export."""
    return union_all(
        reports.read(name).select(
            F.lit(name).alias("report"),
            F.expr(spec.label).alias("label"),
            F.col(spec.revenue).alias("revenue"),
        )
        for name, spec in _REPORT_SPECS.items()
    )


def compare_report_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two `read_report_revenue` results, marking rows as added, removed, changed or same."""
    before_df = before.selectExpr(
        "report", "label", "revenue AS revenue_before", "true AS was"
    )
    after_df = after.selectExpr(
        "report", "label", "revenue AS revenue_after", "true AS stays"
    )
    change_type = (
        F.when(F.isnull("was"), "added")
        .when(F.isnull("stays"), "removed")
        .when(F.expr("revenue_before <=> revenue_after"), "same")
        .otherwise("changed")
    )
    path = F.concat("report", F.lit(".csv")).alias("path")
    return before_df.join(after_df, ["report", "label"], "full").select(
        "report",
        "label",
        path,
        "revenue_before",
        "revenue_after",
        change_type.alias("change"),
    )


def flag_outlier_months(reports: Reports) -> DataFrame:
    """Return the exported monthly report with `is_outlier` set from the exported outlier report."""
    outliers = reports.read("monthly_outliers").selectExpr(
        "year", "month", "true AS is_outlier"
    )
    months = reports.read("monthly_performance").join(
        outliers, ["year", "month"], "left"
    )
    return months.fillna(False, "is_outlier")

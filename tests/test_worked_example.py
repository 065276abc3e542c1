"""End-to-end tests of eight orders from CSV to every report and panel, including row order."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymart.dashboard import panels
from tallymart.dashboard.selections import Selection
from tallymart.operators.star import sales_wide
from tallymart.plans.dashboard_export import explore, refresh_dashboard
from tallymart.plans.load import load_exports
from tallymart.plans.report_export import export_reports
from tallymart.plans.sql_scripts import run_script, split_statements
from tallymart.reports.standard import kpi_summary
from tallymart.sources.warehouse import open_warehouse
from tests import made_up
from tests.comparing import collect_rows
from tests.made_up import order

# Synthetic orders covering a year boundary, a leap day, empty months, two orders on one day, a loss
# and one product name in two categories.
ORDERS_CSV = f"""{made_up.HEADER}
100000,2023-12-31,West,Online,Consumer,Electronics,Laptop,2,600,0.1,1200,1080,792,288
100001,2024-01-01,South,Retail,Corporate,Furniture,Desk,1,340,0.05,340,323,207.4,115.6
100002,2024-01-01,West,Online,Consumer,Apparel,Backpack,3,80,0.1,240,216,136.8,79.2
100003,2024-01-31,Midwest,Wholesale,Small Business,Office,Backpack,10,44,0.25,440,330,228.8,101.2
100004,2024-02-29,Northeast,Wholesale,Home Office,Electronics,Tablet,1,500,0.28,500,360,380,-20
100005,2024-04-15,South,Retail,Consumer,Food & Beverage,Coffee Beans,4,25,0.02,100,98,60,38
100006,2024-12-01,West,Online,Corporate,Electronics,Laptop,12,620,0.2,7440,5952,4910.4,1041.6
100007,2024-12-31,Midwest,Retail,Consumer,Apparel,Jacket,1,78,0.1,78,70.2,44.46,25.74
"""

EXPECTED_REPORTS = {
    "kpi_summary": """
        total_orders,total_revenue,total_profit,avg_order_value,profit_margin_pct
        8,8429.20,1669.34,1053.65,19.80""",
    "monthly_performance": """
        year,month,month_name,net_revenue,profit,margin_pct,orders
        2023,12,Dec,1080.00,288.00,26.67,1
        2024,1,Jan,869.00,296.00,34.06,3
        2024,2,Feb,360.00,-20.00,-5.56,1
        2024,4,Apr,98.00,38.00,38.78,1
        2024,12,Dec,6022.20,1067.34,17.72,2""",
    "region_performance": """
        region,revenue,profit,margin_pct
        West,7248.00,1408.80,19.44
        South,421.00,153.60,36.48
        Midwest,400.20,126.94,31.72
        Northeast,360.00,-20.00,-5.56""",
    "category_performance": """
        category,revenue,profit,units_sold
        Electronics,7392.00,1309.60,15
        Office,330.00,101.20,10
        Furniture,323.00,115.60,1
        Apparel,286.20,104.94,4
        Food & Beverage,98.00,38.00,4""",
    "seasonality_profile": """
        month,month_name,avg_daily_revenue
        1,Jan,434.50
        2,Feb,360.00
        4,Apr,98.00
        12,Dec,2367.40""",
    "monthly_outliers": """
        year,month,month_name,net_revenue,profit,margin_pct,orders,z_score""",
}


@pytest.fixture(scope="module")
def warehouse_path(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("example")
    (folder / "orders.csv").write_text(ORDERS_CSV)
    return load_exports(
        spark, str(folder / "orders.csv"), str(folder / "warehouse")
    ).root


@pytest.fixture
def warehouse(spark, warehouse_path):
    return open_warehouse(spark, warehouse_path)


def read_report_lines(root: str, name: str) -> list[str]:
    return Path(root, f"{name}.csv").read_text().splitlines()


def test_surrogate_keys_are_assigned_in_sorted_name_order(warehouse):
    keys_df = warehouse.fact.orderBy("order_id")[
        "region_id", "channel_id", "segment_id", "product_id"
    ]
    assert collect_rows(keys_df) == [
        *[(4, 1, 1, 3), (3, 2, 2, 6), (4, 1, 1, 1), (1, 3, 4, 7)],
        *[(2, 3, 3, 4), (3, 2, 1, 5), (4, 1, 2, 3), (1, 2, 1, 2)],
    ]


def test_export_reports_writes_expected_files_and_overwrites_on_rerun(
    spark, warehouse_path, root
):
    export_reports(spark, warehouse_path, root, threshold=1.9)
    assert read_report_lines(root, "monthly_outliers")[1].startswith(
        "2024,12,Dec,6022.20,"
    )

    export_reports(spark, warehouse_path, root)
    assert {path.name for path in Path(root).iterdir()} == {
        f"{name}.csv" for name in EXPECTED_REPORTS
    }
    for name, expected_csv in EXPECTED_REPORTS.items():
        assert read_report_lines(root, name) == [
            line.strip() for line in expected_csv.splitlines()[1:]
        ]


def test_zero_filled_months_produce_dashboard_outlier_absent_from_report(warehouse):
    dashboard = explore(warehouse, Selection())
    assert collect_rows(dashboard["cards"]) == [
        (1, "ok", "$8,429", "$1,669", "8", "$1,053.65", "19.80%")
    ]
    assert [row[-1] for row in collect_rows(dashboard["monthly_trend"])] == [
        1,
        3,
        1,
        0,
        1,
        *[0] * 7,
        2,
    ]
    outliers_df = dashboard["outlier_months"].select("month", "z_score")
    assert collect_rows(outliers_df) == [("2024-12", pytest.approx(3.379910))]


def test_monthly_trend_ends_at_last_order_instead_of_filter_end_date(warehouse):
    dashboard = explore(warehouse, Selection(date(2024, 1, 1), date(2024, 6, 30)))
    assert [row[1].month for row in collect_rows(dashboard["monthly_trend"])] == [
        1,
        2,
        3,
        4,
    ]
    assert [row[1] for row in collect_rows(dashboard["preview"])] == list(
        range(100001, 100006)
    )


@pytest.mark.parametrize(
    ("selection", "orders"),
    [
        (Selection(), 8),
        (Selection(date(2024, 1, 1), date(2024, 1, 31)), 3),
        (Selection(date(2024, 1, 31), date(2024, 1, 1)), 0),
        (Selection(start_date=date(2024, 1, 1)), 0),
        (Selection(regions=[]), 0),
        (Selection(regions=["West", "West", "south", None], segments=["Consumer"]), 2),
    ],
)
def test_selection_filters_orders(warehouse, selection, orders):
    assert selection.apply(sales_wide(selection.narrow(warehouse))).count() == orders


def test_dashboard_refresh_replaces_all_panels(spark, warehouse, root):
    selections = [{"slice_id": 1}, {"slice_id": 2, "regions": ["South"]}]
    selections.append({"slice_id": 3, "end_date": date.max})
    selections_df = made_up.table(spark, "saved_slices", selections)
    first = refresh_dashboard(warehouse, selections_df, root)
    assert first.read("regions").count() == 5

    second = refresh_dashboard(
        made_up.warehouse(spark, [order(1)]), selections_df, root
    )
    statuses = dict(collect_rows(second.read("cards")["slice_id", "status"]))
    assert statuses == {1: "ok", 2: "no_data", 3: "incomplete_dates"}
    for panel in ("monthly_trend", "regions", "categories", "preview"):
        assert collect_rows(second.read(panel).select("slice_id")) == [(1,)]
    assert second.read("outlier_months").isEmpty()
    assert ("max_date", "2024-01-15", 1) in collect_rows(second.read("filter_options"))


def test_kpis_handle_zero_revenue_and_duplicate_order_ids(spark):
    rows = [order(1, revenue=100), order(1, revenue=-100)]
    assert (
        kpi_summary(made_up.warehouse(spark, rows)).first()["profit_margin_pct"] is None
    )
    selected_df = made_up.feed(spark, rows).withColumn("slice_id", F.lit(1))
    assert collect_rows(panels.kpis(selected_df)["total_orders", "margin_pct"]) == [
        (1, 0.0)
    ]
    assert panels.monthly_trend(selected_df).first()["orders"] == 2


def test_run_script_returns_one_result_per_statement(spark, warehouse_path):
    script = """-- first; of two
        SELECT count(*) AS `a;b` FROM dim_channel WHERE channel_name <> 'it\\'s;'; /* ; */;
        SELECT max(order_id) FROM fact_sales; -- that's all"""
    assert len(split_statements(script)) == 2
    results = run_script(spark, warehouse_path, script)
    assert [result.first()[0] for result in results] == [3, 100007]


def test_jobs_raise_descriptive_error_for_missing_warehouse(spark, tmp_path, root):
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        export_reports(spark, str(tmp_path), root)
    with pytest.raises(FileNotFoundError, match="fact_sales"):
        run_script(spark, str(tmp_path), "SELECT 1")

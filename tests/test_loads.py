"""Full and incremental loads: validation errors, job failures, reruns and on-disk state."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallymart.operators.star import denormalize_orders
from tallymart.plans import end_to_end, load, merge, monthly_report, report_export
from tallymart.quality.constraints import ConstraintError, warehouse_violations
from tallymart.schemas import WAREHOUSE_TABLES
from tallymart.sources.publishing import PendingSnapshot, get_latest_snapshot
from tallymart.sources.warehouse import Warehouse, open_warehouse
from tests import made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import feed, order


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def stop(*_, **__):
    raise SimulatedJobFailure


def read_stored_orders(spark, root: str, *columns: str) -> list[tuple]:
    orders = denormalize_orders(open_warehouse(spark, root))
    return sorted(collect_rows(orders.select("order_id", *columns)))


def test_rejected_or_interrupted_load_leaves_warehouse_unchanged(
    spark, root, monkeypatch
):
    snapshot = load.load_feed(feed(spark, [order(1), order(2, region=None)]), root)
    assert collect_rows(snapshot.read("quarantine").select("order_id")) == [(2,)]

    with pytest.raises(ConstraintError) as exc_info:
        load.load_untrusted_orders(
            feed(spark, [order(3), order(3), order(4, cost=None)]), root
        )
    assert exc_info.value.violations == {
        "rows holding a null": 1,
        "rows without cost": 1,
        "order ids that occur more than once": 1,
    }
    replacement_df = feed(spark, [order(5, region="East")])
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(PendingSnapshot, "publish", stop)
        load.load_feed(replacement_df, root)
    assert read_stored_orders(spark, root, "region") == [(1, "West")]

    load.load_feed(replacement_df, root)
    assert read_stored_orders(spark, root, "region") == [(5, "East")]


def test_reports_every_constraint_violation_type(spark):
    tables = made_up.build_star_schema_rows([order(1), order(1), order(2, cost=None)])
    tables["fact_sales"][0]["region_id"] = 9
    tables["dim_channel"].append({"channel_id": 2, "channel_name": "Webshop"})
    tables["dim_product"].append(
        {"product_id": 2, "product_name": "Rake", "category_id": 1}
    )
    tables["dim_product"].append(
        {"product_id": 3, "product_name": "Rake", "category_id": 8}
    )
    warehouse = made_up.build_warehouse(spark, tables)
    assert warehouse_violations(warehouse) == {
        "rows of fact_sales holding a null": 1,
        "repeated values of fact_sales(order_id)": 1,
        "repeated values of dim_channel(channel_name)": 1,
        "repeated values of dim_product(product_name, category_id)": 1,
        "rows without a parent in dim_region(region_id)": 1,
        "rows without a parent in dim_category(category_id)": 1,
    }


def test_ensure_warehouse_builds_only_when_missing(spark, root):
    with pytest.raises(ConstraintError, match="fact_sales holding a null"):
        load.ensure_warehouse(
            spark, root, lambda: feed(spark, [order(1, channel=None)])
        )
    assert (
        Path(root, "dim_region").is_dir() and get_latest_snapshot(spark, root) is None
    )

    assert (
        load.ensure_warehouse(spark, root, lambda: feed(spark, [order(2)])) == "built"
    )
    mtimes = {path: path.stat().st_mtime_ns for path in Path(root).rglob("*")}
    assert load.ensure_warehouse(spark, root, stop) == "reused"
    assert {path: path.stat().st_mtime_ns for path in Path(root).rglob("*")} == mtimes
    assert read_stored_orders(spark, root) == [(2,)]


def test_ensure_warehouse_reuses_plain_table_directory(spark, awkward_tables):
    assert load.ensure_warehouse(spark, awkward_tables, stop) == "reused"


@pytest.mark.parametrize(
    "leftover", ["_temporary/0/part-0.parquet", "part-0.parquet", "_SUCCESS"]
)
def test_ensure_warehouse_ignores_partially_written_tables(spark, tmp_path, leftover):
    # Simulate the partial output of a killed writer.
    for name in WAREHOUSE_TABLES:
        file = tmp_path / f"{name}.parquet" / leftover
        file.parent.mkdir(parents=True)
        file.write_bytes(b"PAR1 and then it broke off")
    assert (
        load.ensure_warehouse(spark, str(tmp_path), lambda: feed(spark, [order(2)]))
        == "built"
    )
    assert read_stored_orders(spark, str(tmp_path)) == [(2,)]


def test_merge_is_idempotent_and_preserves_ids_and_unaffected_partitions(
    spark, root, monkeypatch
):
    existing = [order(1, "2022-05-01"), order(2, "2023-05-01"), order(3, "2023-06-01")]
    before = load.import_warehouse(made_up.warehouse(spark, existing), root)
    updated_order = order(2, "2024-01-01")
    new_order = order(4, "2022-05-02", region="East")
    incoming_df = feed(
        spark, [existing[0], updated_order, new_order, order(5, cost=None)]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(PendingSnapshot, "publish", stop)
        merge.merge_feed(incoming_df, root)

    merged = merge.merge_feed(incoming_df, root)
    actions = merge.fact_with_actions(merged)["order_id", "action"]
    assert_same_rows(
        actions, [(1, "kept"), (2, "updated"), (3, "kept"), (4, "inserted")]
    )
    stored = read_stored_orders(spark, root, "year", "region_id")
    assert stored == [(1, 2022, 1), (2, 2024, 1), (3, 2023, 1), (4, 2022, 2)]
    rewritten = set(before.folders("fact_sales")) - set(merged.folders("fact_sales"))
    assert rewritten == set(before.folders("fact_sales", [202305]))
    assert warehouse_violations(Warehouse(merged.read)) == {}

    rerun = merge.merge_feed(incoming_df, root)
    assert rerun.tables == merged.tables
    assert collect_rows(merge.fact_with_actions(rerun).select("action").distinct()) == [
        ("kept",)
    ]


def test_merge_appends_to_quarantine_without_duplicating_existing_rows(spark, root):
    initial_orders = [order(1), order(2, cost=None), order(2, cost=None)]
    load.load_feed(feed(spark, initial_orders), root)
    merge.merge_feed(feed(spark, [*initial_orders, order(3, region=None)]), root)
    merged = merge.merge_feed(feed(spark, [order(4)]), root)
    assert_same_rows(merged.read("quarantine").select("order_id"), [(2,), (2,), (3,)])


def test_date_id_collision_assigns_id_above_max(spark, root):
    warehouse = made_up.warehouse(
        spark, [order(1, "2024-01-15"), order(2, "2024-01-14")]
    )
    shifted_dates = warehouse["dim_date"].withColumn(
        "order_date", F.add_months("order_date", -48)
    )
    load.import_warehouse(warehouse.replacing(dim_date=shifted_dates), root)
    order_dates = {3: "2024-01-15", 4: "2024-03-01", 5: "2024-01-14"}
    merge.merge_feed(feed(spark, [order(*item) for item in order_dates.items()]), root)
    new_orders = read_stored_orders(spark, root, "date_id")[2:]
    assert new_orders == [(3, 20240303), (4, 20240301), (5, 20240302)]


def test_monthly_report_rewrites_only_affected_partitions(spark, root):
    existing = [
        order(1, "2024-01-10", 10),
        order(2, "2024-02-10", 20),
        order(3, "2024-03-10", 30),
    ]
    created = monthly_report.create_report(made_up.warehouse(spark, existing), root)
    first_batch = feed(spark, [order(2, "2024-03-11", 25, feed_seq=50), order(9, None)])
    monthly_report.update_report(first_batch, root)
    stale_order = order(2, "2024-01-01", 99, feed_seq=40)
    new_order = order(4, "2024-04-01", 40)
    second_batch = feed(spark, [stale_order, new_order])
    updated = monthly_report.update_report(second_batch, root)

    assert updated.notes["touched_months"] == ["2024-04-01"]
    assert_same_rows(
        updated.read("monthly_report")["month", "orders", "net_revenue"],
        [
            (date(2024, 1, 1), 1, 10),
            (date(2024, 3, 1), 2, 55),
            (date(2024, 4, 1), 1, 40),
        ],
    )
    january = [date(2024, 1, 1)]
    assert updated.folders("monthly_report", january) == created.folders(
        "monthly_report", january
    )
    replayed = monthly_report.update_report(first_batch, root)
    assert all(
        replayed.folders(name) == updated.folders(name) for name in updated.tables
    )


def test_restarted_run_skips_completed_stages(spark, root, monkeypatch):
    orders = feed(spark, [order(1, region=""), order(2, product_name="two\nlines")])
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(end_to_end, "export_reports", stop)
        end_to_end.run_stages(orders, root, "monday")
    assert end_to_end.run_stages(orders, root, "monday") == ["reports"]
    assert end_to_end.run_stages(orders, root, "monday") == []
    months = report_export.flag_outlier_months(
        report_export.Reports(spark, f"{root}/reports")
    )
    assert collect_rows(months) == [(2024, 1, "Jan", 200, 200, 100, 2, False)]
    assert end_to_end.run_stages(orders, root, "tuesday", through="raw") == ["raw"]

"""Test the physical plan properties that the library relies on to scale."""

import re
from datetime import date

import pytest

from tallymart.catalog import get_all_queries
from tallymart.dashboard import panels
from tallymart.dashboard.selections import Selection
from tallymart.operators.dimensions import build_dimensions
from tallymart.operators.feed import get_latest_valid_orders
from tallymart.operators.star import sales_wide
from tallymart.plans import history, order_book
from tallymart.plans.load import import_warehouse
from tallymart.quality.constraints import count_fact_violations
from tallymart.sources import scratch
from tallymart.sources.publishing import PendingSnapshot
from tallymart.sources.tables import read_feed
from tallymart.sources.warehouse import open_warehouse
from tests.made_up import feed, order

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def staged_plans(monkeypatch, plan_of):
    """Capture the physical plan of every DataFrame staged during a test."""
    plans, original_write = [], scratch._write

    def spy_write(df, path):
        plans.append(plan_of(df))
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write", spy_write)
    return plans


def count_table_scans(table: str, *plans: str) -> int:
    return len(re.findall(rf"Location: .*/{table}\.parquet", "".join(plans)))


@pytest.mark.parametrize(
    "name",
    [
        "assign_sequential_ids",
        "filter_date_range",
        "filter_sales",
        "order_outliers",
        "product_abc_classes",
    ],
)
def test_large_queries_avoid_single_partition_cross_join_and_udfs(
    spark, awkward_tables, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_tables))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|Python|InPandas", plan
    )


def test_report_prunes_unused_columns(spark, awkward_tables, plan_of):
    plan = plan_of(QUERIES["region_performance"](spark, awkward_tables))
    assert (
        "struct<region_id:bigint,net_revenue:decimal(18,2),profit:decimal(18,2)>"
        in plan
    )


def test_order_versions_are_partially_deduplicated_before_shuffle(
    spark, awkward_tables, plan_of
):
    assert "row_number(), 1, Partial" in plan_of(
        get_latest_valid_orders(read_feed(spark, awkward_tables))
    )


def test_products_are_broadcast_only_below_threshold(
    spark, large_tables, configure, plan_of
):
    assert "SortMergeJoin" not in plan_of(
        QUERIES["join_product_category"](spark, large_tables)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    salted_plan = plan_of(QUERIES["join_product_category"](spark, large_tables))
    assert re.search(r"hashpartitioning\(product_id#\d+L, _salt", salted_plan)


def test_selection_prunes_partitions_and_pushes_down_filters(
    spark, small_tables, root, plan_of
):
    import_warehouse(open_warehouse(spark, small_tables), root)
    selection = Selection(date(2022, 3, 1), date(2022, 3, 31), regions=["Dunmarrow"])
    plan = plan_of(
        selection.apply(sales_wide(selection.narrow(open_warehouse(spark, root))))
    )
    assert re.search(
        r"PartitionFilters: .*month#\d+L >= 202203.*month#\d+L <= 202203", plan
    )
    assert "GreaterThanOrEqual(date_id,20220301)" in plan
    assert "EqualTo(region_name,Dunmarrow)" in plan


@pytest.mark.parametrize("name", ["filter_sales", "filter_members"])
def test_selections_join_orders_on_dimension_keys(spark, small_tables, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small_tables))
    assert "Generate" not in plan
    assert re.search(
        r"keys \[4\]: \[region_id#\d+L, channel_id#\d+L, category_id", plan
    )


def test_preview_pushes_down_date_and_order_id_filters(spark, small_tables, plan_of):
    warehouse = open_warehouse(spark, small_tables)
    cells = panels.selected_cells(warehouse, Selection().as_table(spark))
    plan = plan_of(panels.preview_candidates(cells, warehouse, rows=20))
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(date_id,202001.*OrEqual\(order_id,", plan
    )


def test_unused_product_names_do_not_prevent_broadcast(
    spark, large_tables, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", "40k")
    assert "_salt" in plan_of(QUERIES["sales_wide"](spark, large_tables))
    assert "_salt" not in plan_of(QUERIES["slice_kpis"](spark, large_tables))


def test_order_book_scan_is_limited_to_batch_id_ranges(spark, root, plan_of):
    pending = PendingSnapshot(spark, root)
    order_book.upsert(pending, feed(spark, map(order, range(0, 10**6, 200))))
    batch = feed(spark, [order(70), order(4000), order(640_000)])
    plan = plan_of(
        order_book.read_rows_for_batch(pending, order_book.ORDER_BOOK_TABLE, batch)
    )
    bounds = re.findall(r"ThanOrEqual\(order_id,(\d+)\)", plan)
    assert bounds == ["64", "4031", "640000", "640063"]


def get_operators_before_shuffle(plan: str) -> set[str]:
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    return set(operators[: operators.index("Exchange")])


def test_record_delivery_avoids_aggregate_and_sort_before_shuffle(
    spark, root, staged_plans
):
    history.record_delivery(feed(spark, [order(1), order(1), order(2)]), root)
    assert get_operators_before_shuffle(staged_plans[0]).isdisjoint(
        {"HashAggregate", "Sort"}
    )


def test_read_history_avoids_aggregate_and_sort_before_shuffle(spark, root, plan_of):
    history.record_delivery(feed(spark, [order(1), order(2)]), root)
    snapshot = history.record_delivery(
        feed(spark, [order(1, revenue=7, feed_seq=3)]), root
    )
    plan = plan_of(history.read_history(snapshot))
    assert get_operators_before_shuffle(plan).isdisjoint({"HashAggregate", "Sort"})


def test_full_rows_are_shuffled_only_for_duplicate_ids(
    spark, small_tables, staged_plans, plan_of
):
    plan = plan_of(QUERIES["check_unique"](spark, small_tables))
    assert "ReadSchema: struct<order_id:bigint>" in staged_plans[0]
    assert "Expand" not in plan + "".join(staged_plans) and "getbit" in plan


def test_order_outliers_scans_fact_table_twice(
    spark, small_tables, staged_plans, plan_of
):
    plan = plan_of(QUERIES["order_outliers"](spark, small_tables))
    assert count_table_scans("fact_sales", plan, *staged_plans) == 2


def test_dimension_build_and_fact_validation_each_scan_once(
    spark, small_tables, staged_plans, plan_of
):
    plans = list(
        map(plan_of, build_dimensions(read_feed(spark, small_tables)).values())
    )
    assert count_table_scans("sales_transactions", *plans, *staged_plans) == 1
    validation_plan = plan_of(
        count_fact_violations(open_warehouse(spark, small_tables))
    )
    assert count_table_scans("fact_sales", validation_plan) == 1 and not re.search(
        "Generate|Expand", validation_plan
    )

"""Test CSV exports to fixed paths and dashboard initialization."""

import csv
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tallymart.plans.dashboard_export import open_or_build, publish_default_view
from tallymart.plans.sql_scripts import save_query_result
from tallymart.quality.constraints import ConstraintError
from tallymart.sources.fixed_csv import save_small_tables
from tallymart.sources.publishing import get_latest_snapshot
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import feed, order

FAILING_SQL = "SELECT if(id = 9, raise_error('made-up failure'), id) AS id FROM range(0, 10, 1, 5)"


def read_folder_contents(folder: str) -> dict[str, list[list[str]]]:
    rows_by_file = {}
    for path in sorted(Path(folder).iterdir()):
        with path.open(encoding="utf-8", newline="") as file:
            rows_by_file[path.name] = list(csv.reader(file))
    return rows_by_file


def test_query_result_is_saved_in_full_and_overwrites_larger_result(
    spark, awkward_tables, root
):
    save_query_result(
        spark, awkward_tables, "SELECT id FROM range(0, 1200, 1, 12)", root
    )
    files = read_folder_contents(root).values()
    assert [row for rows in files for row in rows[1:]] == [
        [str(n)] for n in range(1200)
    ]

    edge_case_sql = "SELECT ' a,\\n\"b ' AS name, array(1, 2) AS NAME, NULL AS nothing"
    save_query_result(spark, awkward_tables, edge_case_sql, root)
    header = ["name", "NAME_", "nothing"]
    saved = read_folder_contents(root)
    assert list(saved.values()) == [
        [header, [' a,\n"b ', "[1,2]", ""]],
        *[[header]] * 11,
    ]

    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        save_query_result(spark, awkward_tables, FAILING_SQL, root)
    assert read_folder_contents(root) == saved


def test_empty_query_result_is_saved_with_header(spark, awkward_tables, root, tmp_path):
    save_query_result(
        spark, awkward_tables, "SELECT order_id, cost FROM fact_sales WHERE false", root
    )
    assert read_folder_contents(root) == {"rows-000000.csv": [["order_id", "cost"]]}
    with pytest.raises(FileNotFoundError, match="nowhere"):
        save_query_result(spark, str(tmp_path / "nowhere"), "SELECT 1", root)


def test_single_column_null_row_is_preserved(spark, awkward_tables, root):
    save_query_result(
        spark, awkward_tables, "SELECT nullif(id, 1) AS id FROM range(0, 3, 1, 1)", root
    )
    assert read_folder_contents(root) == {
        "rows-000000.csv": [["id"], ["0"], [""], ["2"]]
    }


def test_failed_export_leaves_existing_files_unchanged(spark, root):
    save_small_tables(spark, {"a": spark.range(1), "b": spark.range(0)}, root)
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        save_small_tables(
            spark, {"a": spark.range(5), "b": spark.sql(FAILING_SQL)}, root
        )
    assert read_folder_contents(root) == {"a.csv": [["id"], ["0"]], "b.csv": [["id"]]}


def test_dashboard_builds_warehouse_only_once(spark, root, tmp_path):
    with pytest.raises(ConstraintError, match="holding a null"):
        open_or_build(spark, root, lambda: feed(spark, [order(1, cost=None)]))
    assert get_latest_snapshot(spark, root) is None

    view_dir = str(tmp_path / "view")
    built = open_or_build(spark, root, lambda: feed(spark, [order(1)]))
    expected = collect_rows(publish_default_view(built, view_dir).read("overview"))
    reused = open_or_build(
        spark, root, lambda: pytest.fail("The warehouse was built again")
    )
    assert_same_rows(publish_default_view(reused, view_dir).read("overview"), expected)

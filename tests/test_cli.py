"""End-to-end CLI tests that run commands in the order an operator would."""

import pytest

from tallymart.cli import main
from tallymart.schemas import FEED
from tallymart.sources.publishing import require_snapshot
from tallymart.sources.tables import read_feed, table_path
from tallymart.streaming.orders import read_selection_kpis
from tests.made_up import HEADER, make_csv_line


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_pipeline_from_synthetic_orders_to_reports(run, tmp_path, caplog):
    raw = tmp_path / "raw"
    warehouse = tmp_path / "warehouse"
    run("generate", raw, "--start", "2024-01-30", "--end", "2024-02-02", "--volume", 2)
    assert "dated 2024-01-30 to 2024-02-02" in caplog.text
    assert "dim_region|        4|" in run("load", raw, warehouse)
    assert "reused" in run("ensure", warehouse)
    assert "monthly_performance|        2|" in run(
        "report", warehouse, tmp_path / "reports"
    )
    assert "Electronics" in run("sql", warehouse)
    assert "no_data" in run("explore", warehouse, "--regions", "Atlantis")


def test_incremental_warehouse_update_workflow(spark, run, awkward_tables, tmp_path):
    feed = table_path(awkward_tables, FEED)
    selections = table_path(awkward_tables, "saved_slices")
    warehouse = tmp_path / "warehouse"
    landing = tmp_path / "landing"
    sink = tmp_path / "live"
    run("adopt", awkward_tables, warehouse)
    assert "2099-12-01" in run("monthly", warehouse, feed, tmp_path / "monthly")
    assert "inserted" in run("merge", feed, warehouse)
    assert "fact_sales/version=1-" in run("superseded", warehouse)
    assert "preview: " in run(
        "dashboard", warehouse, selections, tmp_path / "dashboard"
    )
    run("query", "top_products", warehouse, "--output", tmp_path / "top")
    assert (
        not require_snapshot(spark, str(tmp_path / "top"))
        .read("top_products")
        .isEmpty()
    )

    read_feed(spark, awkward_tables).write.parquet(str(landing))
    assert "--against" in run("stream", "kpis", landing, sink, status=1)
    run("stream", "kpis", landing, sink, "--against", selections)
    assert not read_selection_kpis(spark, str(sink)).isEmpty()


def test_builds_warehouse_only_with_build_flag(
    spark, run, awkward_tables, tmp_path, root
):
    feed = table_path(awkward_tables, FEED)
    dashboard_dir = tmp_path / "view"
    export_dir = tmp_path / "saved"
    assert "No warehouse" in run("dashboard", root, dashboard_dir, status=1)
    assert "overview: " in run("dashboard", root, dashboard_dir, "--build", feed)
    run("explore", root, "--build", "--output", export_dir)
    assert "x" * 2500 in (export_dir / "preview.csv").read_text()
    run("sql", root, "SELECT order_id FROM fact_sales", "--output", tmp_path / "ids")
    fact_count = require_snapshot(spark, root).read("fact_sales").count()
    assert (
        spark.read.csv(str(tmp_path / "ids"), header=True).count() == fact_count > 200
    )


def test_repair_and_history_commands(run, awkward_tables, tmp_path):
    feed = table_path(awkward_tables, FEED)
    assert "incomplete" in run("repair", feed, tmp_path / "repaired")
    assert "valid_from" in run(
        "history", feed, tmp_path / "history", "--as-of", "2023-03-05"
    )


def test_failures_are_reported_without_traceback(run, tmp_path, root):
    assert f"No warehouse at {root}" in run(
        "report", root, tmp_path / "reports", status=1
    )
    assert "No CSV files" in run("load", tmp_path, root, status=1)
    # Synthetic export with an invalid calendar date.
    (tmp_path / "orders.csv").write_text(
        f"{HEADER}\n{make_csv_line(1, order_date='2023-02-29')}\n"
    )
    error_output = run("load", tmp_path / "orders.csv", root, "--strict", status=1)
    assert "rows without order_date: 1" in error_output

"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallymart.cross_check import get_reference_sql
from tallymart.operators import joins
from tallymart.operators.feed import get_incomplete_rows
from tallymart.plans import order_book
from tallymart.schemas import FEED
from tallymart.sources.publishing import PendingSnapshot, require_snapshot
from tallymart.sources.tables import read_feed, read_table, table_path
from tallymart.sources.warehouse import open_warehouse
from tallymart.streaming import csv_ingest, monitors, orders, queries
from tallymart.streaming.runner import Landing
from tests import made_up
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.made_up import HEADER, order, make_csv_line


def saved_selections(spark, tables_dir):
    return read_table(spark, tables_dir, "saved_slices")


# Job name -> (start function, output reader, *static input readers).
JOBS = {
    "stream_upsert_orders": (orders.start_order_upsert, orders.read_current_orders),
    "stream_monthly_performance": (
        orders.start_monthly_performance,
        orders.read_monthly_performance,
    ),
    "stream_slice_kpis": (
        orders.start_selection_kpis,
        orders.read_selection_kpis,
        saved_selections,
    ),
    "stream_sliding_revenue": (
        monitors.start_sliding_revenue,
        monitors.read_sliding_revenue,
    ),
    "stream_quality_monitor": (
        monitors.start_quality_monitor,
        monitors.read_quality_counts,
        open_warehouse,
    ),
    "stream_order_alerts": (
        monitors.start_order_alerts,
        monitors.read_order_alerts,
        open_warehouse,
    ),
}


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that runs a job and injects a failure just before or after its next publish."""
    original_publish = PendingSnapshot.publish

    def run_until_crash(start, after_publishing: bool) -> None:
        def failing_publish(pending, **metadata):
            if after_publishing:
                original_publish(pending, **metadata)
            raise RuntimeError("killed")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(PendingSnapshot, "publish", failing_publish)
            start().awaitTermination()

    return run_until_crash


@pytest.mark.parametrize("name", JOBS)
def test_feed_job_resumes_without_data_loss_or_duplicates(
    spark, awkward_tables, tmp_path, root, crash, name
):
    start_job, read_output, *input_readers = JOBS[name]
    folder = tmp_path / "landing"
    folder.mkdir()
    feed_table = pq.read_table(table_path(awkward_tables, FEED))

    def start():
        static_inputs = [
            read_input(spark, awkward_tables) for read_input in input_readers
        ]
        return start_job(
            Landing(spark, str(folder), files_per_batch=1), *static_inputs, root
        )

    pq.write_table(feed_table.slice(500), folder / "first.parquet")
    start().awaitTermination()
    pq.write_table(feed_table.slice(0, 250), folder / "second.parquet")
    pq.write_table(feed_table.slice(250, 250), folder / "third.parquet")
    crash(start, after_publishing=False)
    crash(start, after_publishing=True)
    start().awaitTermination()

    assert_matches_sql(
        read_output(spark, root),
        awkward_tables,
        get_reference_sql(getattr(queries, name)),
    )
    if name == "stream_upsert_orders":
        incomplete_rows = collect_rows(
            get_incomplete_rows(read_feed(spark, awkward_tables))
        )
        assert_same_rows(
            require_snapshot(spark, root).read("quarantine"), incomplete_rows
        )


def test_running_job_applies_corrections_on_arrival(spark, tmp_path, root):
    folder = tmp_path / "landing"
    folder.mkdir()
    job = orders.start_monthly_performance(
        Landing(spark, str(folder)), root, every="1 second"
    )
    try:
        for version in (order(1, region="West"), order(1, region="East", feed_seq=2)):
            made_up.feed(spark, [version]).write.mode("append").parquet(str(folder))
            job.processAllAvailable()
            report_df = orders.read_monthly_performance(spark, root)
            assert collect_rows(report_df["region", "orders"]) == [
                (version["region"], 1)
            ]
    finally:
        job.stop()


def test_deduplication_state_is_stored_as_compact_bitmaps(spark, tmp_path, root):
    folder = tmp_path / "landing"
    folder.mkdir()
    for batch in range(9):
        order_ids = [*range(640 * batch, 640 * (batch + 1)), 0, 0]
        pq.write_table(
            made_up.make_arrow_table(FEED, map(order, order_ids)),
            folder / f"{batch}.parquet",
        )
    job = monitors.start_sliding_revenue(
        Landing(spark, str(folder), files_per_batch=1), root
    )
    job.awaitTermination()

    assert not job.lastProgress.stateOperators
    assert (
        collect_rows(monitors.read_sliding_revenue(spark, root)[["messages"]])
        == [(5760,)] * 7
    )
    snapshot = require_snapshot(spark, root)
    assert (
        len(snapshot.folders(monitors.SEEN_MESSAGES_TABLE)) <= 4
        and snapshot.read(monitors.SEEN_MESSAGES_TABLE).count() < 100
    )


def test_job_started_on_empty_folder_salts_skewed_product_key(
    spark, as_if_large, monkeypatch, tmp_path, root
):
    folder = tmp_path / "landing"
    original_hot_hashes = joins._hot_hashes
    calls = []
    folder.mkdir()

    def spy_hot_hashes(*args):
        calls.append((args[0].columns, original_hot_hashes(*args)))
        return calls[-1][1]

    monkeypatch.setattr(joins, "_hot_hashes", spy_hot_hashes)
    warehouse = made_up.warehouse(spark, [order(1)])
    job = monitors.start_quality_monitor(
        Landing(spark, str(folder)), warehouse, root, "1 second"
    )
    try:
        single_partition_df = made_up.feed(spark, map(order, range(3000))).coalesce(1)
        single_partition_df.write.mode("append").parquet(str(folder))
        job.processAllAvailable()
    finally:
        job.stop()
    assert any(hot_hashes for columns, hot_hashes in calls if "product_name" in columns)
    assert collect_rows(monitors.read_quality_counts(spark, root))[0][1:] == (
        3000,
        3000,
        0,
        0,
        0,
    )


def test_each_csv_file_is_ingested_exactly_once(spark, tmp_path, root, crash):
    folder = tmp_path / "landing"
    folder.mkdir()

    def start():
        return csv_ingest.start_csv_ingest(Landing(spark, str(folder)), root)

    # Synthetic exports with one deliberately malformed line.
    (folder / "a.csv").write_text("\n".join([HEADER, make_csv_line(1), "broken"]))
    crash(start, after_publishing=False)
    crash(start, after_publishing=True)
    (folder / "b.csv").write_text(
        "\n".join([HEADER, make_csv_line(1), make_csv_line(2)])
    )
    (folder / "c.csv").write_text(HEADER)
    old_timestamp = 10**9
    os.utime(folder / "b.csv", (old_timestamp, old_timestamp))
    start().awaitTermination()

    assert_same_rows(
        csv_ingest.read_ledger(spark, root).drop("missing_columns"),
        [("a.csv", 2, 1, 1, 100), ("b.csv", 2, 2, 0, 200), ("c.csv", 0, 0, 0, 0)],
    )
    snapshot = require_snapshot(spark, root)
    assert_same_rows(snapshot.read("orders").select("order_id"), [(1,), (1,), (2,)])
    assert collect_rows(snapshot.read("quarantine")["line_no", "line_text"]) == [
        (3, "broken")
    ]


def test_order_book_compacts_small_layers_without_rewriting_base(spark, root):
    pending = PendingSnapshot(spark, root)
    order_book.upsert(pending, made_up.feed(spark, map(order, range(20_000))))
    (base_folder,) = pending.folders(order_book.ORDER_BOOK_TABLE)
    for version in range(30_000, 30_004):
        order_book.upsert(pending, made_up.feed(spark, [order(1, feed_seq=version)]))

    current_df = order_book.current_orders(pending)["order_id", "feed_seq"]
    assert_same_rows(current_df, [(i, 30_003 if i == 1 else i) for i in range(20_000)])
    assert pending.folders(order_book.ORDER_BOOK_TABLE)[:-1] == [base_folder]
    assert pending.read(order_book.ORDER_BOOK_TABLE).count() == 20_001

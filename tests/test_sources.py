"""Tests for snapshot publishing, scratch storage and CSV I/O. Malformed CSV lines are synthetic."""

import csv
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallymart.plans.ingest import import_exports
from tallymart.schemas import ORDER_COLUMNS
from tallymart.session import run_concurrently
from tallymart.sources.exports import invalid_records, read_exports, restore_exports
from tallymart.sources.order_csv import (
    read_headed_csv,
    read_orders_csv,
    write_orders_csv,
)
from tallymart.sources.publishing import (
    PendingSnapshot,
    get_latest_snapshot,
    publish_tables,
    require_snapshot,
)
from tallymart.sources.scratch import (
    discard,
    create_scratch_folder,
    scratch_scope,
    stage,
)
from tallymart.sources.tables import read_table
from tests import made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import HEADER, order, make_csv_line


def test_pending_snapshot_is_not_visible_until_published(spark, root):
    first = publish_tables(spark, root, a=spark.range(1), b=spark.range(2))
    pending = PendingSnapshot(spark, root)
    pending.write("a", spark.range(10))
    assert require_snapshot(spark, root).read("a").count() == 1

    pending.publish()
    latest = require_snapshot(spark, root)
    assert [latest.read("a").count(), latest.read("b").count()] == [10, 2]
    assert first.read("a").count() == 1
    assert list(latest.superseded_folders()) == first.folders("a")


def test_concurrent_publish_rejects_second_writer(spark, root):
    slow_writer = PendingSnapshot(spark, root)
    PendingSnapshot(spark, root).publish(writer="fast")
    with pytest.raises(FileExistsError):
        slow_writer.publish(writer="slow")
    assert get_latest_snapshot(spark, root).notes == {"writer": "fast"}


def test_publish_does_not_overwrite_other_job_output(spark, root):
    publish_tables(spark, root, fact=spark.range(1))
    with pytest.raises(FileExistsError, match="other output: fact"):
        publish_tables(spark, root, report=spark.range(1))


def test_replace_partitions_preserves_other_partitions(spark, root):
    pending = PendingSnapshot(spark, root)
    pending.write("t", spark.range(3).selectExpr("id AS part", "'old' AS age"), "part")
    retained_folders = pending.folders("t", [0])
    replaced_folders = pending.folders("t", [1, 2])
    new_df = spark.range(1, 2).selectExpr("id AS part", "'new' AS age")
    pending.replace_partitions("t", new_df, "part", [1, 2])
    assert pending.folders("t", [0]) == retained_folders
    assert list(pending.superseded_folders()) == replaced_folders
    assert_same_rows(pending.publish().read("t"), [(0, "old"), (1, "new")])


def test_repeated_appends_are_compacted_and_visible_in_latest_snapshot(spark, root):
    for version in range(1, 21):
        pending = PendingSnapshot(spark, root)
        pending.append(
            "t", spark.range(1000 * version, 1000 * (version + 1), numPartitions=1)
        )
        assert pending.publish().number == version and len(pending.folders("t")) <= 6
    assert_same_rows(require_snapshot(spark, root).read("t"), zip(range(1000, 21_000)))


def test_discard_deletes_staged_files_but_not_source_files(spark, awkward_tables):
    source_df = read_table(spark, awkward_tables, "dim_region")
    staged_df = stage(source_df)
    paths = [Path(urlparse(df.inputFiles()[0]).path) for df in (source_df, staged_df)]
    discard(source_df, staged_df)
    assert [path.exists() for path in paths] == [True, False]


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        (scoped_folder,) = run_concurrently(
            spark, [lambda: create_scratch_folder(spark, "test")]
        )
        assert Path(urlparse(scoped_folder).path).is_dir()
    assert not Path(urlparse(scoped_folder).path).exists()
    assert Path(urlparse(unscoped_folder).path).is_dir()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_write_orders_csv_writes_standard_csv_and_overwrites_previous_output(
    spark, root
):
    names = [*made_up.EDGE_CASE_PRODUCTS, " padded ", "NA", "back\\", "\r"]
    write_orders_csv(made_up.feed(spark, [order(99)]), root)
    rows = [
        order(order_id, product_name=name, cost=None)
        for order_id, name in enumerate(names)
    ]
    feed_df = made_up.feed(spark, rows)
    (folder,) = write_orders_csv(feed_df, root).folders("orders")

    records = []
    for path in Path(folder).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    assert sorted(row["product_name"] for row in records) == sorted(names)
    assert {
        (row["order_date"], row["discount_pct"], row["cost"]) for row in records
    } == {("2024-01-15", "0.0000", "")}
    assert_same_rows(
        read_orders_csv(spark, root), collect_rows(feed_df.select(*ORDER_COLUMNS))
    )


def test_file_split_across_partitions_preserves_header_and_line_numbers(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 5000)
    lines = [HEADER, *(make_csv_line(line_no) for line_no in range(2, 600))]
    bad_lines = {2: "short", 77: "", 300: HEADER, 599: make_csv_line(599, cost="ten")}
    for line_no, line in bad_lines.items():
        lines[line_no - 1] = line
    (tmp_path / "north 1+1.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))

    exports = read_exports(spark, str(tmp_path))
    assert exports.lines.select("_block").distinct().count() > 5
    expected_rejections = [(2, "malformed"), (300, "bad_date"), (599, "bad_number")]
    assert_same_rows(exports.rejected()["line_no", "reason"], expected_rejections)
    assert collect_rows(exports.ledger()) == [("north 1+1.csv", 597, 594, 3, 59400, [])]


def test_multipart_export_matches_single_file_export(spark, awkward_tables, tmp_path):
    archive_df = read_table(spark, awkward_tables, "export_lines")
    single_file = read_exports(
        spark, restore_exports(archive_df, str(tmp_path / "whole"))
    )
    folder = restore_exports(archive_df, str(tmp_path / "parts"), lines_per_part=12)
    multipart = read_exports(spark, folder)
    assert multipart.lines.select("path").distinct().count() > 12
    assert_same_rows(multipart.orders(), collect_rows(single_file.orders()))
    assert_same_rows(multipart.ledger(), collect_rows(single_file.ledger()))
    for exports in (single_file, multipart):
        assert_same_rows(
            exports.rejected().drop("path"), collect_rows(invalid_records(archive_df))
        )


def test_rejected_lines_keep_line_numbers_across_parts(spark, tmp_path):
    lines = [
        HEADER,
        *(
            "short" if line_no % 7 == 0 else make_csv_line(line_no)
            for line_no in range(2, 30)
        ),
    ]
    rows = [
        {"file_name": "a", "line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]
    archive_df = made_up.table(spark, "export_lines", rows)
    exports = read_exports(
        spark, restore_exports(archive_df, str(tmp_path / "a"), lines_per_part=7)
    )
    assert_same_rows(exports.rejected().select("line_no"), [(7,), (14,), (21,), (28,)])


def test_same_file_name_in_different_folders_gets_separate_ledger_rows(spark, tmp_path):
    for branch in ("north", "south 50%"):
        (tmp_path / "in box" / branch).mkdir(parents=True)
        (tmp_path / "in box" / branch / "orders.csv").write_text(
            f"{HEADER}\n{make_csv_line(1)}"
        )
    ledger_df = read_exports(spark, f"{tmp_path}/in box/").ledger()[
        "file_name", "records"
    ]
    assert_same_rows(ledger_df, [("north/orders.csv", 1), ("south 50%/orders.csv", 1)])


def test_files_with_missing_columns_are_logged_and_quarantined(
    spark, tmp_path, root, caplog
):
    path = tmp_path / "south.csv"
    path.write_text(f"{HEADER.replace('profit', 'Profit')}\n{make_csv_line(1)}\n")
    snapshot = import_exports(spark, str(path), root)
    assert "south.csv lacks the columns: profit" in caplog.text
    quarantined_df = snapshot.read("quarantine")["reason", "line_text"]
    assert collect_rows(quarantined_df) == [("missing_column", make_csv_line(1))]
    assert snapshot.read("orders").isEmpty()


def test_read_headed_csv_resolves_columns_by_name(spark, tmp_path):
    row = order(1, region="NA", product_name='two\nlines, "quoted"')
    with (tmp_path / "orders.csv").open("w", newline="") as file:
        csv.writer(file).writerows([reversed(row), reversed(row.values())])
    orders_df = read_headed_csv(spark, str(tmp_path), multi_line=True)
    assert collect_rows(orders_df) == [tuple(row[name] for name in ORDER_COLUMNS)]


def test_errors_identify_missing_path_or_column(spark, tmp_path):
    for reader in (read_exports, read_headed_csv, read_orders_csv):
        with pytest.raises(FileNotFoundError, match="nowhere"):
            reader(spark, str(tmp_path / "nowhere"))
    (tmp_path / "orders.csv").write_text(HEADER.replace(",cost", ""))
    with pytest.raises(ValueError, match="lacks the columns: cost"):
        read_headed_csv(spark, str(tmp_path))

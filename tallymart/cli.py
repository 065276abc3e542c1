"""Load, report on and explore a sales warehouse, on any file system that Spark can reach."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallymart.catalog import get_all_queries
from tallymart.dashboard.selections import Selection
from tallymart.functions.draws import DEFAULT_SEED
from tallymart.operators.feed import get_latest_valid_orders
from tallymart.operators.series import OUTLIER_THRESHOLD
from tallymart.operators.star import row_counts
from tallymart.plans import (
    dashboard_export,
    end_to_end,
    history,
    load,
    merge,
    monthly_report,
    repair,
    report_export,
    sql_scripts,
)
from tallymart.schemas import FEED
from tallymart.session import start_session
from tallymart.sources import files
from tallymart.sources.exports import read_lines
from tallymart.sources.fixed_csv import save_small_tables
from tallymart.sources.order_csv import read_headed_csv, read_orders_csv
from tallymart.sources.publishing import (
    Release,
    get_latest_snapshot,
    publish_tables,
    require_snapshot,
)
from tallymart.sources.tables import read_parquet
from tallymart.sources.warehouse import Warehouse, open_warehouse
from tallymart.streaming import csv_ingest, monitors, orders
from tallymart.streaming.runner import Landing
from tallymart.synthesis import defaults
from tallymart.synthesis.transactions import generate_orders, publish_generated_orders

_MAX_DISPLAY_ROWS = 200


def _show(table: DataFrame) -> None:
    """Print the first rows, and say so if there are more."""
    table.show(_MAX_DISPLAY_ROWS, truncate=2**31 - 1)


def _show_folders(release: Release) -> None:
    for name in sorted(release.tables):
        print(f"{name}: {' '.join(release.folders(name))}")


def _show_warehouse(release: Release) -> None:
    _show(row_counts(Warehouse(release.read).tables()))


def _generate(
    spark: SparkSession, output: str, catalog: str | None, **settings
) -> None:
    """Write synthetic orders as CSV."""
    if catalog:
        categories = read_parquet(spark, catalog, "category_catalog")
    else:
        categories = defaults.demo_catalog(spark)
    publish_generated_orders(categories, output, **settings)


def _load(
    spark: SparkSession, source: str, warehouse: str, strict: bool, multi_line: bool
) -> None:
    """Replace the warehouse by the orders in CSV files."""
    if get_latest_snapshot(spark, source):
        _show_warehouse(
            load.load_untrusted_orders(read_orders_csv(spark, source), warehouse)
        )
    elif strict or multi_line:
        batch = read_headed_csv(spark, source, multi_line)
        _show_warehouse(load.load_untrusted_orders(batch, warehouse))
    elif not read_lines(
        spark.read, files.require_path(spark, source, "CSV input")
    ).inputFiles():
        raise FileNotFoundError(
            f"No CSV files in {source}; the warehouse is left as it is"
        )
    else:
        _show(load.export_load_counts(load.load_exports(spark, source, warehouse)))


def _refresh(spark: SparkSession, feed: str, warehouse: str, strict: bool) -> None:
    """Replace the warehouse by the orders in a Parquet feed."""
    job = load.load_untrusted_orders if strict else load.load_feed
    _show_warehouse(job(read_parquet(spark, feed, FEED), warehouse))


def _merge(spark: SparkSession, feed: str, warehouse: str) -> None:
    """Merge a feed's new and corrected orders into the warehouse."""
    merged = merge.merge_feed(read_parquet(spark, feed, FEED), warehouse)
    _show(merge.changed_orders(merged).groupBy("action").count())


def _adopt(spark: SparkSession, tables: str, warehouse: str) -> None:
    """Publish a copy of seven plain Parquet tables as a warehouse that can be merged into."""
    _show_warehouse(load.import_warehouse(open_warehouse(spark, tables), warehouse))


def _first_orders(spark: SparkSession, feed: str | None) -> DataFrame:
    if feed:
        return get_latest_valid_orders(read_parquet(spark, feed, FEED))
    return generate_orders(defaults.demo_catalog(spark))


def _open(spark: SparkSession, warehouse: str, build: str | None) -> Warehouse:
    source = None if build is None else partial(_first_orders, spark, build)
    return dashboard_export.open_or_build(spark, warehouse, source)


def _ensure(spark: SparkSession, warehouse: str, feed: str | None) -> None:
    """Build the warehouse unless a complete one exists, from a feed or from synthetic orders."""
    action = load.ensure_warehouse(
        spark, warehouse, partial(_first_orders, spark, feed)
    )
    print(f"{warehouse}: {action}")


def _repair(spark: SparkSession, feed: str, output: str) -> None:
    """Unify a feed's spellings and restore its missing amounts, ready for a load."""
    repaired = repair.repair_feed(read_parquet(spark, feed, FEED), output)
    _show(repair.repair_report(repaired).groupBy("status").count())
    _show_folders(repaired)


def _history(
    spark: SparkSession, feed: str, output: str, as_of: datetime | None
) -> None:
    """Add a delivery of the feed to the stored history of every order's versions."""
    recorded = history.record_delivery(read_parquet(spark, feed, FEED), output)
    if as_of:
        _show(history.orders_as_of(history.read_history(recorded), as_of))


def _report(spark: SparkSession, warehouse: str, output: str, threshold: float) -> None:
    """Write the six standard reports as CSV."""
    reports = report_export.export_reports(spark, warehouse, output, threshold)
    _show(report_export.control_totals(reports))
    print(*reports.paths().values(), sep="\n")


def _run(spark: SparkSession, feed: str, output: str, run_id: str) -> None:
    """Stage a feed as CSV, load it and report on it, skipping the stages this run has finished."""
    ran = end_to_end.run_stages(read_parquet(spark, feed, FEED), output, run_id)
    print(f"Stages run: {', '.join(ran) or 'none'}")


def _monthly(spark: SparkSession, warehouse: str, feed: str, output: str) -> None:
    """Bring a stored monthly report up to date with a feed, creating the report first if needed."""
    before = get_latest_snapshot(spark, output)
    before = before or monthly_report.create_report(
        open_warehouse(spark, warehouse), output
    )
    after = monthly_report.update_report(read_parquet(spark, feed, FEED), output)
    _show(
        monthly_report.compare_reports(before, after).filter("touched").orderBy("month")
    )


def _sql(
    spark: SparkSession, warehouse: str, script: str | None, output: str | None
) -> None:
    """Run SQL statements over the warehouse; by default the four standard ones."""
    if output:
        sql_scripts.save_query_result(spark, warehouse, script or "", output)
        return
    for result in sql_scripts.run_script(
        spark, warehouse, script or sql_scripts.load_standard_script()
    ):
        _show(result)


def _dashboard(
    spark: SparkSession,
    warehouse: str,
    selections: str | None,
    output: str,
    threshold: float,
    build: str | None,
) -> None:
    """Publish the filter options, and the panels of the saved selections or the default view."""
    opened = _open(spark, warehouse, build)
    if selections:
        saved = read_parquet(spark, selections, "saved_slices")
        _show_folders(
            dashboard_export.refresh_dashboard(opened, saved, output, threshold)
        )
    else:
        _show_folders(dashboard_export.publish_default_view(opened, output, threshold))


def _explore(
    spark: SparkSession,
    warehouse: str,
    threshold: float,
    build: str | None,
    output: str | None,
    **filters,
) -> None:
    """Print or save the dashboard's panels for one selection."""
    opened = _open(spark, warehouse, build)
    shown = dashboard_export.explore(opened, Selection(**filters), threshold)
    panels = {name: panel.drop("slice_id") for name, panel in shown.items()}
    if output:
        save_small_tables(spark, panels, output)
        return
    for name, panel in panels.items():
        print(name)
        _show(panel)


def _stream(
    spark: SparkSession,
    job: str,
    landing: str,
    output: str,
    against: str | None,
    every: str | None,
    files_per_batch: int,
) -> None:
    """Run a streaming job over the files that land in a folder."""
    start, read_against = _STREAMS[job]
    if read_against and not against:
        raise ValueError(f"The job {job} needs a path in --against")
    inputs = [read_against(spark, against)] if read_against else []
    start(
        Landing(spark, landing, files_per_batch), *inputs, output, every
    ).awaitTermination()


# How each streaming job starts, and how it reads the stored input that it works against.
_STREAMS = {
    "csv": (csv_ingest.start_csv_ingest, None),
    "orders": (orders.start_order_upsert, None),
    "monthly": (orders.start_monthly_performance, None),
    "kpis": (orders.start_selection_kpis, partial(read_parquet, name="saved_slices")),
    "sliding": (monitors.start_sliding_revenue, None),
    "quality": (monitors.start_quality_monitor, open_warehouse),
    "alerts": (monitors.start_order_alerts, open_warehouse),
}


def _query(spark: SparkSession, name: str, tables: str, output: str | None) -> None:
    """Run a named query on a warehouse or a folder of tables."""
    result = get_all_queries()[name](spark, tables)
    if output:
        _show_folders(publish_tables(spark, output, **{name: result}))
    else:
        _show(result)


def _superseded(spark: SparkSession, output: str) -> None:
    """List the folders under a published output that its readers no longer need."""
    for folder in require_snapshot(spark, output).superseded_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *paths: str, **details) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        added = commands.add_parser(name, help=summary, description=summary, **details)
        added.set_defaults(action=action)
        for path in paths:
            added.add_argument(path)
        return added

    scoring = argparse.ArgumentParser(add_help=False)
    scoring.add_argument(
        "--threshold",
        type=float,
        default=OUTLIER_THRESHOLD,
        help="z-score of an outlier month",
    )
    refusing = argparse.ArgumentParser(add_help=False)
    refusing.add_argument(
        "--strict",
        action="store_true",
        help="refuse the whole batch if any row is bad or repeated",
    )
    building = argparse.ArgumentParser(add_help=False)
    building.add_argument(
        "--build",
        nargs="?",
        const="",
        metavar="FEED",
        help="build a missing warehouse first, from a feed or else from synthetic orders",
    )

    generate = command(_generate, "output")
    generate.add_argument(
        "--catalog", help="Parquet table of categories; default: a built-in one"
    )
    generate.add_argument(
        "--start", type=date.fromisoformat, default=defaults.FIRST_DAY
    )
    generate.add_argument("--end", type=date.fromisoformat, default=defaults.LAST_DAY)
    generate.add_argument("--seed", type=int, default=DEFAULT_SEED)
    generate.add_argument(
        "--volume", type=int, default=1, help="multiplies the number of orders"
    )

    command(_load, "source", "warehouse", parents=[refusing]).add_argument(
        "--multi-line",
        action="store_true",
        help="names may hold line breaks; implies --strict",
    )
    command(_refresh, "feed", "warehouse", parents=[refusing])
    command(_merge, "feed", "warehouse")
    command(_adopt, "tables", "warehouse")
    command(_ensure, "warehouse").add_argument("--feed")
    command(_report, "warehouse", "output", parents=[scoring])
    command(_run, "feed", "output").add_argument("--run-id", required=True)
    command(_monthly, "warehouse", "feed", "output")
    command(_repair, "feed", "output")
    command(_history, "feed", "output").add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="also print the versions in force at a time",
    )

    sql = command(_sql, "warehouse")
    sql.add_argument("script", nargs="?", help="statements, separated by ;")
    sql.add_argument(
        "--output", help="save the whole answer of the last statement there, as CSV"
    )

    dashboard = command(_dashboard, "warehouse", parents=[scoring, building])
    dashboard.add_argument(
        "selections", nargs="?", help="default: all members and all dates"
    )
    dashboard.add_argument("output")

    explore = command(_explore, "warehouse", parents=[scoring, building])
    explore.add_argument("--output", help="save each whole panel there, as <panel>.csv")
    for bound in ("--start-date", "--end-date"):
        explore.add_argument(bound, type=date.fromisoformat)
    for members in ("--regions", "--channels", "--categories", "--segments"):
        explore.add_argument(members, nargs="*", metavar="NAME")

    stream = command(_stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("landing")
    stream.add_argument("output")
    stream.add_argument(
        "--against", help="selections for kpis; warehouse for quality and alerts"
    )
    stream.add_argument(
        "--every", help='keep running, with a batch every "1 minute", say'
    )
    stream.add_argument("--files-per-batch", type=int, default=Landing.files_per_batch)

    queries = get_all_queries()
    listing = "\n".join(
        f"  {name:31}{query.__doc__}" for name, query in queries.items()
    )
    query = command(
        _query, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("tables")
    query.add_argument(
        "--output", help="publish the result as Parquet instead of printing it"
    )

    command(_superseded, "output")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallymart").setLevel(logging.INFO)
    try:
        options.pop("action")(start_session(), **options)
    except (
        FileNotFoundError,
        FileExistsError,
        ValueError,
        AnalysisException,
    ) as problem:
        print(f"error: {problem}", file=sys.stderr)
        return 1
    return 0

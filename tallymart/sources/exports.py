"""Read branch CSV exports, which have one record per line and a header that varies by file.

Spark's CSV reader applies a schema by position, and repairs or skips lines that must be rejected
here. The files are therefore read as text, which keeps large files splittable, and each line's
fields are mapped by exact column name using its file's header. A byte-order mark (BOM) at the start
of a file is part of the encoding and is skipped. A BOM in an archived line is treated as data.

A record is rejected with the first reason that applies:

    missing_column  the file's header is missing an order column
    malformed       a quoted field is unterminated, or the field count differs from the header's
    empty_field     an order column is empty
    bad_date        the date is not a valid yyyy-MM-dd date
    bad_number      a number is not plain digits, or overflows its column type
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallymart.functions.money import total_or_zero
from tallymart.functions.parsing import parse_value, split_fields, unquote
from tallymart.operators.feed import has_any_null
from tallymart.operators.joins import skew_safe_join, with_size_stats
from tallymart.operators.totals import union_all
from tallymart.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from tallymart.session import run_concurrently
from tallymart.sources import files
from tallymart.sources.scratch import discard, stage
from tallymart.sources.tables import literal_table

_LINES_PER_PART = 250_000
# Manifest of restored export parts. The leading underscore hides it from Spark's file listing.
_PARTS_MANIFEST = "_parts/list"
_PARTS_SCHEMA = (
    "_part string, file_name string, _skipped bigint, _numbers array<bigint>"
)
_BYTE_ORDER_MARK = "\ufeff"


def _parse_headers(headers: DataFrame) -> DataFrame:
    """Replace each file's `header` with its field count, column positions and missing columns."""
    required_columns = F.lit(list(ORDER_COLUMNS))
    split_df = headers.withColumn(
        "header", F.transform(split_fields(F.col("header")), unquote)
    )
    layout = {
        "_width": F.size("header"),
        "_places": F.transform(
            required_columns, lambda name: F.array_position("header", name).cast("int")
        ),
        "missing_columns": F.array_except(required_columns, "header"),
    }
    return split_df.withColumns(layout).drop("header")


def _parse_records(lines: DataFrame, headers: DataFrame, join_key: str) -> DataFrame:
    """Add the typed order columns and a rejection `reason`, which is null for valid lines."""
    line = F.col("line_text")
    fields = F.col("_fields")
    joined_df = skew_safe_join(
        lines, with_size_stats(_parse_headers(headers)), [join_key]
    )
    is_well_formed = (F.size(fields) == F.col("_width")) & (
        F.concat_ws(",", fields) == line
    )
    raw_values = F.transform(
        "_places", lambda position: unquote(F.get(fields, position - 1))
    )
    typed_values = {
        column.name: parse_value(F.col("_texts")[index], column.dataType)
        for index, column in enumerate(ORDER_SCHEMA)
    }
    reason = (
        F.when(F.size("missing_columns") > 0, "missing_column")
        .when(~F.col("_whole"), "malformed")
        .when(F.array_contains("_texts", ""), "empty_field")
        .when(F.col("order_date").isNull(), "bad_date")
        .when(has_any_null(ORDER_COLUMNS), "bad_number")
    )
    return (
        joined_df.withColumn("_fields", split_fields(line))
        .withColumns({"_whole": is_well_formed, "_texts": raw_values})
        .withColumns(typed_values)
        .withColumn("reason", reason)
        .drop("_width", "_places", "_fields", "_whole", "_texts")
    )


def invalid_records(numbered_lines: DataFrame) -> DataFrame:
    """Return the invalid records in a DataFrame of `file_name`, `line_no` and `line_text`.

    Each file's lowest-numbered line is its header. Empty lines are ignored.
    """
    headers = numbered_lines.groupBy("file_name").agg(
        F.min_by("line_text", "line_no").alias("header"),
        F.min("line_no").alias("_header_no"),
    )
    parsed_df = _parse_records(
        numbered_lines.filter(F.col("line_text") != ""), headers, "file_name"
    )
    records = parsed_df.filter(F.col("line_no") > F.col("_header_no"))
    # Use explode, because predicate pushdown on `reason` would repeat the parsing for every column.
    reason = F.explode(F.when(F.col("reason").isNotNull(), F.array("reason")))
    return records.select("file_name", "line_no", reason.alias("reason"), "line_text")


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read the lines of all files under a folder, as a batch or a stream, for `parse_lines`."""
    raw_df = reader.schema("line string").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    line = F.col("line")
    without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return raw_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        without_cr.alias("line_text"),
    )


def _with_source_metadata(headers: DataFrame, folder: str) -> DataFrame:
    """Add each file's `file_name` (its path relative to `folder`) and line numbering metadata.

    A restored part uses the name and line numbers of its original export. The numbers are offset
    by `_skipped` or, if they are not contiguous, listed in `_numbers`.
    """
    spark = headers.sparkSession
    depth = files.depth(spark, folder)
    decoded_path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    relative_path = F.regexp_replace(
        decoded_path, rf"\A[^/]*(?://[^/]*)?+(?:/[^/]*){{{depth}}}/?", ""
    )
    default_name = F.when(relative_path != "", relative_path).otherwise(
        F.substring_index(decoded_path, "/", -1)
    )
    if not files.exists(spark, f"{folder}/{_PARTS_MANIFEST}"):
        parts = literal_table(spark, [], _PARTS_SCHEMA)
    else:
        parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{folder}/{_PARTS_MANIFEST}")
    keyed_df = headers.withColumn(
        "_part", F.split_part(relative_path, F.lit("/"), F.lit(-2))
    )
    joined_df = (
        keyed_df.join(parts, "_part", "left").fillna(0, "_skipped").drop("_part")
    )
    return joined_df.withColumn("file_name", F.coalesce("file_name", default_name))


@dataclass(frozen=True)
class ParsedExports:
    """Parsed lines and source metadata of export files. A header is never a valid record."""

    lines: DataFrame
    sources: DataFrame

    def orders(self) -> DataFrame:
        """Return `file_name` and the fourteen typed columns of valid records, with duplicates."""
        return self.lines.filter(F.col("reason").isNull()).select(
            "file_name", *ORDER_COLUMNS
        )

    def rejected(self) -> DataFrame:
        """Return the invalid records with their rejection reasons and original line numbers."""
        blocks = self.lines.groupBy("path", "_block").agg(
            F.count("*").alias("_lines"), F.max("_place").alias("_last")
        )
        running_count = F.sum("_lines").over(
            Window.partitionBy("path").orderBy("_block")
        )
        offsets = blocks.select(
            "path", "_block", (running_count - F.col("_last")).alias("_shift")
        )
        position = F.col("_place") + F.col("_shift")
        manifest_line_no = F.get("_numbers", (position - 2).try_cast("int"))
        line_no = F.coalesce(manifest_line_no, position + F.col("_skipped")).alias(
            "line_no"
        )
        numbering = offsets.join(
            self.sources.select("path", "_skipped", "_numbers"), "path"
        )
        return (
            self.lines.filter(F.col("line_text") != "")
            .join(numbering, ["path", "_block"])
            .filter(position > 1)
            .select("file_name", "path", line_no, "reason", "line_text")
        )

    def ledger(self) -> DataFrame:
        """Return one row per file with its record counts, revenue and missing columns."""
        is_valid = F.col("reason").isNull()
        lines = self.lines.select(
            "file_name",
            "missing_columns",
            is_valid.cast("long").alias("valid_records"),
            (~is_valid & (F.col("line_text") != ""))
            .cast("long")
            .alias("invalid_records"),
            F.when(is_valid, F.col("net_revenue")).alias("revenue"),
        )
        headers = self.sources.filter(F.col("header") != "")
        header_adjustments = headers.select(
            "file_name", F.lit(-1).alias("invalid_records")
        )
        return aggregate_ledger(union_all([lines, header_adjustments]))

    def tables(self) -> dict[str, DataFrame]:
        """Return the three output DataFrames, keyed by table name."""
        return {
            "orders": self.orders(),
            "quarantine": self.rejected(),
            "ledger": self.ledger(),
        }


def parse_lines(lines: DataFrame, folder: str) -> ParsedExports:
    """Parse the output of `read_lines` for a folder and materialize the result for reuse."""
    indexed_df = lines.withColumn("_place", F.monotonically_increasing_id())
    first_blocks = lines.filter(F.col("_block") == 0)
    headers = (
        first_blocks.withColumn("_place", F.monotonically_increasing_id())
        .groupBy("path")
        .agg(F.min_by("line_text", "_place").alias("header"))
    )
    sources = stage(_with_source_metadata(headers, folder))
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text"))
    parsed_df = _parse_records(
        indexed_df, sources.select("path", "header", "file_name"), "path"
    )
    return ParsedExports(
        stage(parsed_df.withColumn("line_text", rejected_text)), sources
    )


def read_exports(spark: SparkSession, folder: str) -> ParsedExports:
    """Parse the CSV files under `folder`. Raise FileNotFoundError if it is missing."""
    return parse_lines(
        read_lines(spark.read, files.require_path(spark, folder, "CSV input")), folder
    )


def aggregate_ledger(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries to one row per file."""
    return entries.groupBy("file_name").agg(
        (F.sum("valid_records") + F.sum("invalid_records")).alias("records"),
        F.sum("valid_records").alias("valid_records"),
        F.sum("invalid_records").alias("invalid_records"),
        total_or_zero("revenue").alias("revenue"),
        F.array_distinct(F.flatten(F.collect_set("missing_columns"))).alias(
            "missing_columns"
        ),
    )


def _escape_bom(line: Column) -> Column:
    """Preserve a leading BOM in a part's header by prepending another for readers to strip."""
    is_header = F.row_number().over(Window.partitionBy("part").orderBy("line_no")) == 1
    escaped = F.concat(F.lit(_BYTE_ORDER_MARK), line)
    return F.when(is_header & line.startswith(_BYTE_ORDER_MARK), escaped).otherwise(
        line
    )


def restore_exports(
    numbered_lines: DataFrame, folder: str, lines_per_part: int = _LINES_PER_PART
) -> str:
    """Restore archived lines (`file_name`, `line_no`, `line_text`) as export files in a new folder.

    A large export is written in parallel, in parts that each start with its header. Part folders
    are named with a hash of the export's name, since the name itself may not be a valid path.
    """
    part_index = F.expr(f"string(line_no div {lines_per_part})")
    lines = numbered_lines.withColumn(
        "part", F.concat_ws("-", F.sha2("file_name", 256), part_index)
    )
    line_numbers = F.sort_array(F.collect_list("line_no"))
    has_gaps = F.max("line_no") - F.min("line_no") >= F.count("*")
    parts = stage(
        lines.groupBy("file_name", "part")
        .agg(
            F.min(F.struct("line_no", "line_text")).alias("start"),
            F.when(has_gaps, line_numbers).alias("numbers"),
        )
        .withColumn("header", F.min("start").over(Window.partitionBy("file_name")))
        .withColumn("is_first", F.expr("start = header"))
    )
    # Prepend the header to every part except the first, which already has it.
    text_writer = (
        lines.drop("file_name")
        .unionByName(parts.filter("NOT is_first").select("part", "header.*"))
        .repartition("part")
        .withColumn("line_text", _escape_bom(F.col("line_text")))
        .sortWithinPartitions("part", "line_no")
        .select("part", "line_text")
        .write.partitionBy("part")
        .options(maxRecordsPerFile=0, lineSep="\r\n")
    )
    manifest_writer = parts.selectExpr(
        "concat('part=', part) AS _part",
        "file_name",
        "start.line_no - if(is_first, 1, 2) AS _skipped",
        "if(is_first, slice(numbers, 2, size(numbers)), numbers) AS _numbers",
    ).write
    run_concurrently(
        parts.sparkSession,
        [
            partial(text_writer.text, f"{folder}/exports"),
            partial(manifest_writer.parquet, f"{folder}/{_PARTS_MANIFEST}"),
        ],
    )
    discard(parts)
    return folder

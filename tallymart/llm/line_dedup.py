"""Boilerplate removal: delete lines that appear on many different sites.

Distinct sites per line are estimated with a HyperLogLog sketch. Sketches are merged map-side before
the shuffle, so a line that appears on every page costs one small row per task. Exact counts are
computed only for lines whose estimate is too close to the threshold to be reliable.

Lines are split on line feeds and compared after trimming ASCII whitespace. Blank lines are treated
as formatting, never as boilerplate.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import skew_safe_join
from tallymart.sources.scratch import stage, stage_with_cleanup

MIN_SITES = 10
SKETCH_BITS = 12

_WHITE_SPACE = " \t\r\x0b\x0c"
_MARGIN_STANDARD_ERRORS = 6


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITE_SPACE))


def _line_hash(line: Column) -> Column:
    """Hash a trimmed line to 128 bits of SHA-256, so collisions are negligible even at scale."""
    return F.unhex(F.substring(F.sha2(_trim_line(line), 256), 1, 32))


def _count_non_blank_lines(lines: Column | str) -> Column:
    return F.size(F.filter(lines, lambda line: _trim_line(line) != ""))


def line_occurrences(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Return the `position` and `line_hash` of each non-blank line.

    Each row also has its document's `doc_id`, `text_hash`, `site` and non-blank line count, `filled`.
    """
    texts = documents.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.col(site).alias("site"),
        F.split(text, "\n").alias("lines"),
    ).withColumn("filled", _count_non_blank_lines("lines"))
    lines = texts.select(
        "*", F.posexplode_outer("lines").alias("position", "line")
    ).drop("lines")
    non_blank_lines = lines.filter(_trim_line(F.col("line")) != "")
    return non_blank_lines.withColumn("line_hash", _line_hash(F.col("line"))).drop(
        "line"
    )


def find_cross_site_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return `line_hash`, `sites` and `is_exact` for each line on at least `min_sites` sites.

    Null sites are not counted.
    """
    line_sites = occurrences.filter(F.col("site").isNotNull()).select(
        "line_hash", "site"
    )
    standard_error = 1.04 / math.sqrt(2**sketch_bits)
    error_margin = max(
        2, math.ceil(min_sites * _MARGIN_STANDARD_ERRORS * standard_error)
    )
    sketch = F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    estimates = stage(
        line_sites.groupBy("line_hash")
        .agg(F.hll_sketch_estimate(sketch).alias("sites"))
        .filter(F.col("sites") >= min_sites - error_margin)
    )
    exceeds_margin = F.col("sites") > min_sites + error_margin
    borderline = stage(estimates.filter(~exceeds_margin).select("line_hash"))
    exact_counts = (
        skew_safe_join(line_sites, borderline, ["line_hash"])
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"), F.lit(True).alias("is_exact"))
        .filter(F.col("sites") >= min_sites)
    )
    return exact_counts.unionByName(
        estimates.filter(exceeds_margin).withColumn("is_exact", F.lit(False))
    )


def _preserve_originals(deletions: DataFrame) -> DataFrame:
    """For each text that would lose every line, cancel the deletions for its smallest `doc_id`."""
    originals = (
        deletions.filter("emptied")
        .groupBy(F.col("text_hash").alias("original_hash"))
        .agg(F.min("doc_id").alias("original_id"))
    )
    join_cond = F.expr("text_hash = original_hash AND doc_id <=> original_id")
    return deletions.join(originals, join_cond, "left_anti")


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    count_as: str | None = "lines_removed",
    drop_emptied: bool = False,
    spare_originals: bool = False,
) -> DataFrame:
    """Remove every occurrence of the lines that appear on at least `min_sites` sites.

    All rows and other columns are preserved, and `count_as` adds or replaces a column with the
    number of lines removed. Remaining lines keep their order and whitespace, regardless of their
    length or how often one site repeats them. A null text stays null. A text containing only
    boilerplate becomes blank, or its row is dropped if `drop_emptied` is set. Rows with a null site,
    a null id or a duplicate id are cleaned as usual. Empty input returns no rows.

    An article syndicated across many sites also consists of cross-site lines and would be removed
    entirely. With `spare_originals`, a text that would lose every line is kept intact for its
    smallest id. A null id is chosen only if the text has no other.
    """

    def find_deletions() -> DataFrame:
        occurrences = stage(line_occurrences(documents, doc_id, text, site))
        boilerplate = find_cross_site_lines(occurrences, min_sites, sketch_bits).select(
            "line_hash"
        )
        matches = (
            skew_safe_join(occurrences.drop("site"), stage(boilerplate), ["line_hash"])
            .groupBy("doc_id", "text_hash", "filled")
            .agg(F.collect_set("position").alias("positions"))
            .withColumn("emptied", F.size("positions") == F.col("filled"))
            .drop("filled")
        )
        return _preserve_originals(stage(matches)) if spare_originals else matches

    deletions = stage_with_cleanup(documents.sparkSession, find_deletions)
    # Wrap the input columns in a struct to avoid name collisions with internal columns.
    wrapped = documents.select(F.struct("*").alias("row"))
    row = F.col("row")
    join_cond = row[doc_id].eqNullSafe(F.col("doc_id")) & (
        F.xxhash64(row[text]) == F.col("text_hash")
    )
    joined = wrapped.join(deletions, join_cond, "left").withColumn(
        "lines", F.split(row[text], "\n")
    )
    lines = F.col("lines")
    deleted_positions = F.col("positions")
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), deleted_positions
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda pos: lines[pos]), "\n"
    )
    if drop_emptied:
        joined = joined.filter(deleted_positions.isNull() | ~F.col("emptied"))
    columns = {name: row[name] for name in documents.columns}
    columns[text] = F.when(deleted_positions.isNull(), row[text]).otherwise(
        cleaned_text
    )
    if count_as:
        columns[count_as] = F.coalesce(F.array_size(deleted_positions), F.lit(0)).cast(
            "long"
        )
    return joined.select(*(column.alias(name) for name, column in columns.items()))

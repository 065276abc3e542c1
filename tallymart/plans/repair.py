"""Repair the feed before loading: standardize name spellings and derive missing amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.feed import has_any_null, get_incomplete_rows
from tallymart.operators.joins import skew_safe_join
from tallymart.operators.totals import union_all
from tallymart.quality.profiles import NAME_COLUMNS, find_spelling_variants
from tallymart.schemas import MONEY, ORDER_COLUMNS
from tallymart.sources.publishing import Release, publish_tables
from tallymart.sources.scratch import scratch_scope, stage

# Formulas for missing amounts, applied in order so each can use values derived by earlier ones.
_MEASURE_FORMULAS = {
    "gross_revenue": "units_sold * unit_price",
    "net_revenue": "round(gross_revenue * (1 - discount_pct), 2)",
    "cost": "net_revenue - profit",
    "profit": "net_revenue - cost",
}
_REPAIRABLE_COLUMNS = [
    name for name in ORDER_COLUMNS if name in (*NAME_COLUMNS, *_MEASURE_FORMULAS)
]


def _apply_repairs(messages: DataFrame) -> DataFrame:
    """Repair deduplicated messages, adding a `changes` array of the values modified in each."""
    variants = stage(find_spelling_variants(messages).filter("spelling != preferred"))
    rows = messages.withColumn("given", F.struct(*_REPAIRABLE_COLUMNS))
    for name in NAME_COLUMNS:
        column_variants = variants.filter(F.col("column_name") == name)
        corrections = column_variants.select(F.col("spelling").alias(name), "preferred")
        rows = skew_safe_join(rows, corrections, [name], "left", like=messages)
        rows = rows.withColumn(name, F.coalesce("preferred", name)).drop("preferred")
    for name, formula in _MEASURE_FORMULAS.items():
        rows = rows.withColumn(name, F.coalesce(name, F.expr(formula).try_cast(MONEY)))

    def build_change_struct(name: str) -> Column:
        original = F.col("given")[name]
        repaired = F.col(name)
        values = original.cast("string").alias("original"), repaired.cast(
            "string"
        ).alias("repaired")
        return F.when(
            ~repaired.eqNullSafe(original),
            F.struct(F.lit(name).alias("column_name"), *values),
        )

    changes = F.array_compact(F.array(*map(build_change_struct, _REPAIRABLE_COLUMNS)))
    return rows.select(*messages.columns, changes.alias("changes"))


@scratch_scope()
def repair_feed(feed: DataFrame, output: str) -> Release:
    """Deduplicate, repair and publish the feed, replacing previous output.

    Names that differ only in case, whitespace or Unicode form are standardized to their most
    frequent spelling. A missing amount is derived if its operands are non-null and the result fits
    the money type. Rows complete after repair go to `feed` and the rest to `quarantine`. `changes`
    records every modified value with its original.
    """
    repaired = stage(_apply_repairs(stage(feed.distinct())))
    rows = repaired.drop("changes")
    return publish_tables(
        feed.sparkSession,
        output,
        feed=rows.dropna(),
        quarantine=get_incomplete_rows(rows),
        changes=repaired.select("feed_seq", F.inline("changes")),
    )


def repair_report(snapshot: Release) -> DataFrame:
    """Return each published message with its `changed_columns` and `status`."""
    columns_in_schema_order = F.array_intersect(
        F.lit(_REPAIRABLE_COLUMNS), F.collect_list("column_name")
    )
    changes = snapshot.read("changes").groupBy("feed_seq")
    changes = changes.agg(
        F.array_join(columns_in_schema_order, ",").alias("changed_columns")
    )
    status = (
        F.when(has_any_null(ORDER_COLUMNS), "incomplete")
        .when(F.isnotnull("changed_columns"), "repaired")
        .otherwise("clean")
    )
    rows = union_all(map(snapshot.read, ("feed", "quarantine"))).join(
        changes, "feed_seq", "left"
    )
    return rows.select(
        "feed_seq", *ORDER_COLUMNS, "changed_columns", status.alias("status")
    )

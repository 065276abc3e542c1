"""Not-null, unique and foreign key constraints, checked at load time as Parquet enforces none."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.feed import has_any_null
from tallymart.operators.id_sets import bitmask_agg, semi_join_batch, word_index
from tallymart.operators.joins import fits_broadcast, skew_safe_join
from tallymart.operators.totals import union_all
from tallymart.schemas import (
    DIMENSIONS,
    FACT,
    FOREIGN_KEYS,
    ORDER_COLUMNS,
    UNIQUE_KEYS,
    UniqueKey,
)
from tallymart.session import run_concurrently
from tallymart.sources.scratch import stage
from tallymart.sources.tables import literal_table
from tallymart.sources.warehouse import Warehouse

ROWS_WITH_NULL = "rows holding a null"
DUPLICATE_IDS = "order ids that occur more than once"


class ConstraintError(ValueError):
    """Raised when data fails validation. `violations` maps each rule to its violation count."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(violations)
        details = "; ".join(
            f"{rule}: {count}" for rule, count in sorted(violations.items())
        )
        super().__init__(f"Nothing was published. {details}")


def raise_on_violations(violations: Mapping[str, int]) -> None:
    """Raise `ConstraintError` if there are any violations."""
    if violations:
        raise ConstraintError(violations)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count."""
    counts = df.agg(
        F.count("*").alias("total_rows"), *(F.count(c).alias(c) for c in columns)
    )
    non_null_counts = counts.unpivot(
        "total_rows", list(columns), "column_name", "filled"
    )
    null_count = F.col("total_rows") - F.col("filled")
    return non_null_counts.select(
        "column_name",
        null_count.alias("null_rows"),
        "total_rows",
        (null_count == 0).alias("passed"),
    )


def repeated_keys(
    df: DataFrame, key_columns: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """The non-null keys that occur more than once, with `row_count` and any named aggregates."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    grouped = df.dropna(subset=list(key_columns)).groupBy(*key_columns)
    return grouped.agg(F.count("*").alias("row_count"), *agg_exprs).filter(
        F.col("row_count") > 1
    )


def find_duplicate_order_ids(feed: DataFrame) -> DataFrame:
    """Return duplicate order ids, distinguishing exact duplicates from conflicting versions."""
    duplicates = semi_join_batch(feed, stage(repeated_keys(feed, ["order_id"])))
    return (
        duplicates.groupBy(*ORDER_COLUMNS, "feed_seq")
        .count()
        .groupBy(*ORDER_COLUMNS)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("messages"))
        .groupBy("order_id")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("messages").alias("messages"),
            F.count("*").alias("versions"),
        )
        .withColumn("conflicting", F.col("versions") > 1)
    )


def batch_violations(orders: DataFrame) -> dict[str, int]:
    """Count the null and duplicate id violations that block loading a batch of flat orders."""
    nulls = orders.agg(
        F.count_if(has_any_null(ORDER_COLUMNS)).alias(ROWS_WITH_NULL),
        *(
            F.count_if(F.isnull(name)).alias(f"rows without {name}")
            for name in ORDER_COLUMNS
        ),
    )
    duplicates = repeated_keys(orders, ["order_id"])
    null_row, duplicate_count = run_concurrently(
        orders.sparkSession, [nulls.first, duplicates.count]
    )
    counts = {**null_row.asDict(), DUPLICATE_IDS: duplicate_count}
    return {rule: count for rule, count in counts.items() if count}


def _explode_keys(df: DataFrame, keys: Iterable[UniqueKey], held: bool) -> DataFrame:
    """Explode each input row into one row per key, containing that key's value.

    `held` is true for the table's own unique keys and false for foreign key references.
    A key has at most one id column and one other column, so all keys fit into `id` and `text`.
    """

    def build_key_struct(key: UniqueKey) -> str:
        id_exprs = [name for name in key.columns if name.endswith("_id")] or ["0L"]
        text_exprs = [name for name in key.columns if name not in id_exprs] or ["''"]
        key_index = UNIQUE_KEYS.index(key)
        return f"struct({key_index} AS key, {id_exprs[0]} AS id, string({text_exprs[0]}) AS text)"

    return df.selectExpr(
        f"inline(array({', '.join(map(build_key_struct, keys))}))",
        f"{int(held)} AS holders",
        f"{int(not held)} AS referrers",
    )


def _count_key_violations(
    warehouse: Warehouse, keys: Sequence[UniqueKey], child_tables: Iterable[str]
) -> DataFrame:
    """Count duplicate values and orphans for all keys in one aggregation, without joins."""
    unique_key_dfs = [
        _explode_keys(
            warehouse[table], [key for key in keys if key.table == table], held=True
        )
        for table in dict.fromkeys(key.table for key in keys)
    ]
    foreign_key_dfs = [
        _explode_keys(
            warehouse[child], [d.primary_key for d in FOREIGN_KEYS[child]], held=False
        )
        for child in child_tables
    ]
    value_counts = (
        union_all(unique_key_dfs + foreign_key_dfs)
        .groupBy("key", "id", "text")
        .agg(F.sum("holders").alias("holders"), F.sum("referrers").alias("referrers"))
    )
    is_orphan = F.col("holders") == 0
    return value_counts.groupBy("key").agg(
        F.count_if(F.col("holders") > 1).alias("repeated_keys"),
        F.sum("referrers").alias("child_rows"),
        F.sum(F.when(is_orphan, F.col("referrers")).otherwise(0)).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def orphan_counts(warehouse: Warehouse) -> DataFrame:
    """Count orphaned child rows and distinct orphaned values for each foreign key."""
    foreign_keys = literal_table(
        warehouse.fact.sparkSession,
        [
            (UNIQUE_KEYS.index(parent.primary_key), child, parent.key, parent.table)
            for child, parents in FOREIGN_KEYS.items()
            for parent in parents
        ],
        "key int, child_table string, key_column string, parent_table string",
    )
    violation_counts = _count_key_violations(
        warehouse, [d.primary_key for d in DIMENSIONS], FOREIGN_KEYS
    )
    return (
        foreign_keys.join(violation_counts, "key", "left")
        .drop("key", "repeated_keys")
        .fillna(0)
    )


def count_fact_violations(warehouse: Warehouse) -> DataFrame:
    """Count fact table violations in a single pass.

    Returns one row with a count per rule and `surplus`, the number of extra rows for duplicate ids.
    """
    fact = warehouse.fact
    conditions = {f"rows of {FACT} holding a null": has_any_null(fact.columns)}
    for parent in FOREIGN_KEYS[FACT]:
        parent_ids = warehouse[parent.table].select(
            parent.key, F.lit(True).alias(parent.table)
        )
        parent_ids = (
            parent_ids.coalesce(1) if fits_broadcast(parent_ids) else parent_ids
        ).distinct()
        fact = skew_safe_join(
            fact, parent_ids, [parent.key], "left", like=warehouse.fact
        )
        conditions[f"rows without a parent in {parent.primary_key}"] = F.isnull(
            parent.table
        )
    duplicate_row_count = (
        F.count("order_id") - F.bit_count(bitmask_agg("order_id"))
    ).alias("surplus")
    counts = [
        F.count_if(condition).alias(rule) for rule, condition in conditions.items()
    ]
    partial_counts = fact.groupBy(word_index("order_id")).agg(
        duplicate_row_count, *counts
    )
    return partial_counts.agg(
        *(F.sum(name).alias(name) for name in ("surplus", *conditions))
    )


def warehouse_violations(warehouse: Warehouse) -> dict[str, int]:
    """Return the violation count for each failed not-null, unique or foreign key constraint."""

    def check_fact() -> dict[str, int]:
        counts = count_fact_violations(warehouse).first().asDict()
        if counts.pop("surplus"):
            duplicate_count = repeated_keys(warehouse.fact, ["order_id"]).count()
            counts[f"repeated values of {UniqueKey(FACT, ('order_id',))}"] = (
                duplicate_count
            )
        return counts

    def check_dimension_nulls() -> dict[str, int]:
        tables = {
            dimension.table: warehouse[dimension.table] for dimension in DIMENSIONS
        }
        rows_with_nulls = union_all(
            table.filter(has_any_null(table.columns)).select(F.lit(name).alias("table"))
            for name, table in tables.items()
        )
        counts = rows_with_nulls.groupBy("table").count().collect()
        return {f"rows of {table} holding a null": count for table, count in counts}

    def check_dimension_keys() -> dict[str, int]:
        keys = [key for key in UNIQUE_KEYS if key.table != FACT]
        counts = {}
        for row in _count_key_violations(
            warehouse, keys, FOREIGN_KEYS.keys() - {FACT}
        ).collect():
            counts[f"repeated values of {UNIQUE_KEYS[row['key']]}"] = row[
                "repeated_keys"
            ]
            counts[f"rows without a parent in {UNIQUE_KEYS[row['key']]}"] = row[
                "orphan_rows"
            ]
        return counts

    checks = [check_fact, check_dimension_nulls, check_dimension_keys]
    results = run_concurrently(warehouse.fact.sparkSession, checks)
    return {
        rule: count for counts in results for rule, count in counts.items() if count
    }

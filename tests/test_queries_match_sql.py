"""Test that queries with reference SQL return the same results as DuckDB."""

import pytest

from tallymart.catalog import get_all_queries
from tallymart.cross_check import get_reference_sql
from tallymart.sources.tables import literal_table
from tests.comparing import assert_matches_sql, assert_same_rows

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Together, these queries cover every operator with a separate code path for large data.
SIZE_DEPENDENT_QUERIES = [
    "assign_sequential_ids",
    "build_product_dimension",
    "check_unique",
    "filter_sales",
    "load_warehouse_from_csv",
    "lookup_product_key",
    "member_spelling_variants",
    "merge_into_warehouse",
    "order_history",
    "order_outliers",
    "product_abc_classes",
    "repair_transactions",
    "slice_preview",
    "stream_order_alerts",
    "stream_quality_monitor",
    "top_products",
]


def assert_query_matches_sql(spark, name: str, tables_dir: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, tables_dir), tables_dir, get_reference_sql(QUERIES[name])
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_on_large_data_code_paths(
    spark, as_if_large, awkward_tables, name
):
    assert_query_matches_sql(spark, name, awkward_tables)


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - {*QUERIES_WITH_SQL, "generate_transactions"})
)
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_tables, name
):
    assert QUERIES[name](spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "wrong", [[], [(1, 0.5), (1, 0.5)], [(2, 0.5)], [(1, 0.501)], [(1, None)]]
)
def test_assert_same_rows_detects_mismatches(spark, wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(literal_table(spark, [(1, 0.5)], "a int, b double"), wrong)

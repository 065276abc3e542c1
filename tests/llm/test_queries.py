"""Test the queries against their reference SQL and on empty tables."""

import duckdb
import pytest

from tallymart.catalog import get_package_queries
from tallymart.cross_check import get_reference_sql
from tallymart.llm.__main__ import main
from tallymart.sources.tables import table_path
from tests.comparing import assert_same_rows

QUERIES = get_package_queries("tallymart.llm")
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    result_df = QUERIES[name](spark, data_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "embeddings"):
            connection.read_parquet(table_path(data_dir, table)).to_view(table)
        expected = connection.execute(get_reference_sql(QUERIES[name]))
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, small_tables, name):
    assert_query_matches_sql(spark, name, small_tables)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases(
    spark, as_if_large, awkward_corpus, name
):
    assert_query_matches_sql(spark, name, awkward_corpus)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables_returns_no_rows(spark, empty_corpus, name):
    assert QUERIES[name](spark, empty_corpus).collect() == []


def test_cli_writes_training_sequences(spark, awkward_corpus, root):
    main(["training_sequences", awkward_corpus, root])
    sequence_lengths = {
        len(row.token_bytes) // 4 for row in spark.read.parquet(root).collect()
    }
    assert sequence_lengths == {2048}

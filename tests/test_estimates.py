"""Test that sketch, sampling and bootstrap estimates stay within their stated error bounds."""

import math
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest

from tallymart.analytics import margins, order_values, queries, sketches
from tallymart.sources.warehouse import open_warehouse
from tests import made_up
from tests.comparing import connect, collect_rows, fetch_sql_rows


@pytest.fixture(params=["large_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, tables):
    exact = fetch_sql_rows(tables, "exact_distinct_counts")
    actual = sorted(
        collect_rows(queries.approx_distinct_counts(spark, tables).drop("level"))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    assert [row[2:] for row in actual] == [
        pytest.approx(row[2:], rel=0.05, abs=2) for row in exact
    ]


def assert_frequent_items(reported: list[tuple], counts: Counter) -> None:
    row_count = counts.total()
    products = {row[:2] for row in reported}
    assert {
        product for product, count in counts.items() if count >= 0.005 * row_count
    } <= products
    for category, name, estimate, total in reported:
        assert total == row_count and counts[category, name] >= 0.004 * row_count
        assert abs(estimate - counts[category, name]) <= 0.001 * row_count


def test_finds_all_frequent_products(spark, tables):
    counts = Counter(
        {row[:2]: row[2] for row in fetch_sql_rows(tables, "exact_product_counts")}
    )
    assert_frequent_items(
        collect_rows(queries.approx_frequent_products(spark, tables)), counts
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 256 = 1 THEN 'out' ELSE string(id) END"
    ids_df = spark.range(300_000, numPartitions=3)
    feed_df = ids_df.selectExpr("'a:1' AS category", f"{name_expr} AS product_name")
    assert_frequent_items(
        collect_rows(sketches.frequent_products(feed_df)),
        Counter(collect_rows(feed_df)),
    )


def test_approximate_quantiles_are_within_rank_error(spark, tables):
    values_by_group = {
        row[:2]: row[2] for row in fetch_sql_rows(tables, "sorted_order_values")
    }
    actual = collect_rows(queries.approx_order_value_quantiles(spark, tables))
    expected_keys = [(*group, pct) for group in values_by_group for pct in (50, 90, 99)]
    assert sorted(row[:3] for row in actual) == sorted(expected_keys)
    for category, month, pct, order_count, value in actual:
        values = values_by_group[category, month]
        rank = values.index(value) + 1
        tolerance = 0.005 * order_count + 1
        assert order_count == len(values)
        assert (
            rank - tolerance
            <= order_count * pct / 100
            <= rank + values.count(value) - 1 + tolerance
        )


def test_approximate_quantiles_preserve_decimal_precision(spark):
    max_amount = Decimal("9999999999999999.99")
    warehouse = made_up.warehouse(spark, [made_up.order(1, revenue=max_amount)])
    assert (
        order_values.approximate_quantiles(warehouse).first()["order_value"]
        == max_amount
    )


def test_stratified_sample_has_exact_sizes_and_unbiased_totals(spark, tables):
    sample = queries.stratified_order_sample(spark, tables).toPandas()
    with connect(tables) as connection:
        fact = connection.table("fact_sales").df()
    strata = ["region_id", "channel_id"]
    sizes = fact.groupby(strata).size()
    quotas = np.minimum(sizes, np.maximum(30, -(-sizes // 100)))
    assert sample["order_id"].is_unique and sample.groupby(strata).size().equals(quotas)
    assert np.allclose(sample.groupby(strata)["weight"].sum(), sizes)
    for column in ("net_revenue", "order_id"):
        variance = (
            sizes * (sizes - quotas) / quotas * fact.groupby(strata)[column].var()
        ).sum()
        estimate = (sample[column].astype(float) * sample["weight"]).sum()
        assert abs(estimate - fact[column].astype(float).sum()) <= 5 * math.sqrt(
            variance
        )


def test_bootstrap_intervals_match_normal_approximation(spark, tables):
    reference = fetch_sql_rows(tables, "margin_standard_errors")
    actual = sorted(collect_rows(queries.margin_confidence_intervals(spark, tables)))
    assert actual and [row[:4] for row in actual] == [
        pytest.approx(row[:4]) for row in reference
    ]
    for (*_, lower, upper), (*_, order_count, margin, std_error) in zip(
        actual, reference
    ):
        assert lower <= margin <= upper
        if order_count >= 1000:
            expected = (margin - 1.96 * std_error, margin + 1.96 * std_error)
            assert (lower, upper) == pytest.approx(expected, abs=1.25 * std_error)


def test_samples_and_intervals_are_independent_of_partitioning(spark, small_tables):
    warehouse = open_warehouse(spark, small_tables)
    repartitioned = warehouse.replacing(
        fact_sales=warehouse.fact.repartition(7, "net_revenue")
    )
    for estimator in (
        margins.margin_intervals,
        lambda w: order_values.stratified_sample(w.fact),
    ):
        assert sorted(collect_rows(estimator(warehouse))) == sorted(
            collect_rows(estimator(repartitioned))
        )

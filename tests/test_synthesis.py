"""Tests that synthetic data follows its specified distributions and depends only on seed and key."""

import itertools
import math
from datetime import date
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tallymart.functions.draws import RandomDraws
from tallymart.policy import RETAILER_POLICY
from tallymart.quality.audits import find_inconsistent_measures
from tallymart.sources.tables import read_table
from tallymart.synthesis import columns, defaults, queries, transactions
from tallymart.synthesis.transactions import generate_orders
from tests import made_up
from tests.comparing import assert_same_rows, collect_rows


def assert_count_near(count: int, trials: int, probability: float) -> None:
    assert (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 3
    )


def assert_distributed_as(values: pd.Series, cdf) -> None:
    points, counts = np.unique(values.astype(float), return_counts=True)
    distance = np.abs(counts.cumsum() / len(values) - [cdf(point) for point in points])
    assert distance.max() <= 3 / math.sqrt(len(values))


@pytest.fixture(scope="module")
def catalog(spark, large_tables):
    return (
        read_table(spark, large_tables, "category_catalog")
        .toPandas()
        .set_index("category")
    )


@pytest.fixture(scope="module")
def drafts(spark, large_tables):
    return (
        read_table(spark, large_tables, "order_drafts").toPandas().set_index("draft_id")
    )


def test_volume_is_poisson_with_mean_scaled_by_month_weight(
    spark, large_tables, drafts
):
    expanded = (
        queries.expand_by_volume(spark, large_tables)
        .toArrow()
        .to_pandas(date_as_object=False)
    )
    volumes = expanded.groupby([expanded["order_date"].dt.month, "draft_id"])["copy_no"]
    assert (
        volumes.size().equals(volumes.max().astype("int64"))
        and volumes.size().min() >= 8
    )
    assert volumes.ngroups == drafts["order_date"].count()
    for month, weight in enumerate(defaults.MONTH_WEIGHTS, 1):
        counts, mean = volumes.size()[month], 30 * weight
        assert abs(counts.mean() - mean) <= 5 * math.sqrt(mean / len(counts))
        assert abs(counts.var() - mean) <= 5 * math.sqrt(
            (mean + 2 * mean**2) / len(counts)
        )


def test_weighted_columns_are_independent(spark, large_tables, catalog, drafts):
    samples = queries.assign_weighted(spark, large_tables).toPandas()
    assert sorted(samples["draft_id"]) == sorted(drafts.index)
    positive_weights = catalog["weight"].astype(float)[lambda weight: weight > 0]
    probs = {
        **defaults.MEMBER_WEIGHTS,
        "category": dict(positive_weights / positive_weights.sum()),
    }
    for col_a, col_b in itertools.combinations(probs, 2):
        counts = samples.value_counts([col_a, col_b], dropna=False)
        assert set(counts.index) == set(itertools.product(probs[col_a], probs[col_b]))
        for (a, b), count in counts.items():
            assert_count_near(count, len(samples), probs[col_a][a] * probs[col_b][b])


def test_category_is_null_when_catalog_is_empty(spark):
    empty_catalog_df = made_up.table(spark, "category_catalog", [])
    result_df = columns.assign_category(
        spark.range(3), empty_catalog_df, RandomDraws("id")
    )
    assert_same_rows(result_df, [(0, None), (1, None), (2, None)])


def test_products_are_sampled_uniformly_from_exactly_matching_category(
    spark, large_tables, catalog
):
    enriched = queries.attach_catalog(spark, large_tables).toPandas()
    unmatched = enriched[~enriched["category"].isin(catalog.index)]
    pricing_cols = ["base_price", "cost_ratio"]
    assert len(unmatched) and unmatched[[*pricing_cols, "product_name"]].isna().all(
        axis=None
    )
    for category, entry in catalog.iterrows():
        rows = enriched[enriched["category"] == category]
        assert (rows[pricing_cols] == entry[pricing_cols]).all(axis=None)
        assert set(rows["product_name"]) <= (set(entry["products"]) or {None})
        for name in entry["products"]:
            count = (rows["product_name"] == name).sum()
            assert_count_near(count, len(rows), 1 / len(entry["products"]))


def test_numeric_columns_follow_expected_distributions(spark, large_tables, catalog):
    samples = queries.synthesize_numeric_columns(spark, large_tables).toPandas()
    bulk_units = np.outer(range(1, 11), range(6, 15))
    assert_count_near(
        (samples["units_sold"] > 10).sum(),
        len(samples),
        0.008 * (bulk_units > 10).mean(),
    )
    assert_distributed_as(
        samples["units_sold"],
        lambda units: 0.0992 * min(units, 10) + 0.008 * (bulk_units <= units).mean(),
    )
    assert samples["unit_price"].min() == 3
    for category, rows in samples.groupby("category"):
        price, cost_ratio = map(
            float, catalog.loc[category, ["base_price", "cost_ratio"]]
        )
        assert_distributed_as(
            rows["unit_price"], NormalDist(price - 0.005, 0.14 * price).cdf
        )
        assert_distributed_as(rows["cost_ratio"], NormalDist(cost_ratio, 0.04).cdf)


def test_discounts_follow_channel_band_with_holiday_uplift(spark, large_tables, drafts):
    samples = (
        queries.apply_discount_policy(spark, large_tables)
        .toPandas()
        .set_index("draft_id")
    )
    has_band = samples["channel"].isin(RETAILER_POLICY.bands)
    assert (
        samples.loc[~has_band, ["base_discount", "discount_pct"]].isna().all(axis=None)
    )
    for channel, (low, high) in RETAILER_POLICY.bands.items():
        base_discounts = samples.loc[
            samples["channel"] == channel, "base_discount"
        ].astype(float)
        assert base_discounts.between(low, high).all()
        assert_distributed_as((base_discounts - low) / (high - low), lambda x: x)

    uplift = (samples["discount_pct"] - samples["base_discount"])[has_band].astype(
        float
    )
    is_holiday = pd.to_datetime(drafts.loc[uplift.index, "order_date"]).dt.month >= 11
    assert (uplift[~is_holiday] == 0).all() and uplift[uplift != 0].between(
        0.02, 0.08
    ).all()
    assert_count_near((uplift != 0).sum(), is_holiday.sum(), 0.18)


@pytest.mark.parametrize(
    "query",
    [
        queries.expand_by_volume,
        queries.assign_weighted,
        queries.attach_catalog,
        queries.synthesize_numeric_columns,
        queries.apply_discount_policy,
    ],
)
def test_sampled_values_do_not_depend_on_other_rows(
    spark, awkward_tables, tmp_path, query
):
    tables = made_up.awkward_tables()
    tables["order_drafts"] = tables["order_drafts"][::-3]
    subset_ids = {draft["draft_id"] for draft in tables["order_drafts"]}
    expected = [
        row
        for row in collect_rows(query(spark, awkward_tables))
        if row[0] in subset_ids
    ]
    assert_same_rows(query(spark, made_up.write_tables(tmp_path, tables)), expected)


def test_generated_orders_cover_three_years_with_consecutive_ids(
    spark, large_tables, catalog
):
    generated_df = queries.generate_transactions(spark, large_tables)
    assert find_inconsistent_measures(generated_df, tolerance=0).isEmpty()
    orders = generated_df.toPandas().sort_values("order_id")
    assert list(orders["order_id"]) == list(range(100000, 100000 + len(orders)))
    assert orders["order_date"].is_monotonic_increasing

    days = pd.date_range("2023-01-01", "2025-12-31")
    expected_count = sum(30 * defaults.MONTH_WEIGHTS[month - 1] for month in days.month)
    assert set(orders["order_date"]) == set(days.date)
    assert abs(len(orders) - expected_count) <= 5 * math.sqrt(expected_count)

    cost_ratio = (orders["cost"] / orders["gross_revenue"]).astype(float)
    assert cost_ratio.between(0.348, 0.902).all()
    medians = cost_ratio.groupby(orders["category"]).median()
    assert (medians - catalog["cost_ratio"].astype(float)).abs().max() < 0.01
    for channel, (low, high) in defaults.DEMO_POLICY.bands.items():
        discounts = orders.loc[orders["channel"] == channel, "discount_pct"].astype(
            float
        )
        assert discounts.min() >= low and high < discounts.max() <= high + 0.08


def test_generate_orders_is_deterministic_for_given_arguments(spark, configure):
    catalog_df = defaults.demo_catalog(spark)
    params = {"start": date(2024, 9, 1), "end": date(2024, 9, 7), "volume": 20}
    baseline_rows = collect_rows(generate_orders(catalog_df, **params))
    assert abs(len(baseline_rows) - 7 * 20 * 30) <= 5 * math.sqrt(7 * 20 * 30)

    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_same_rows(generate_orders(catalog_df, **params), baseline_rows)
    assert not set(collect_rows(generate_orders(catalog_df, **params, seed=7))) & set(
        baseline_rows
    )
    assert generate_orders(catalog_df, params["end"], params["start"]).isEmpty()


def test_generate_matching_orders_preserves_warehouse_daily_counts(spark, monkeypatch):
    monkeypatch.setattr(transactions, "_ORDERS_PER_SHOP", 3)
    days = [date(2024, 2, 29)] * 7 + [date(2024, 3, 1)] * 3 + [date(2025, 1, 1)]
    warehouse = made_up.warehouse(
        spark, [made_up.order(i, day) for i, day in enumerate(days)]
    )
    generated_df = transactions.generate_matching_orders(
        warehouse, defaults.demo_catalog(spark)
    )
    assert_same_rows(
        generated_df.dropna()["order_id", "order_date"], enumerate(days, 100000)
    )

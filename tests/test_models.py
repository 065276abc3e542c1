"""Test the models against brute-force results, synthetic ground truth and held-out data."""

import random
from datetime import date, datetime, timedelta
from fractions import Fraction
from statistics import mean, pvariance

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallymart.analytics.outliers import iterative_daily_outliers
from tallymart.cross_check import with_definitions
from tallymart.models import anomalies, clusters, factors, forecast, losses, segments
from tallymart.sources.tables import read_feed
from tallymart.sources.warehouse import open_warehouse
from tests import made_up
from tests.comparing import assert_same_rows, connect, collect_rows, fetch_sql_rows
from tests.made_up import order, compute_order_measures


@pytest.fixture(params=["small_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_to_pandas(tables_dir: str, sql: str) -> pd.DataFrame:
    with connect(tables_dir) as connection:
        return connection.execute(with_definitions(sql)).df()


def scramble_amounts(warehouse, first_date_id: int, *columns: str):
    """Return the warehouse with facts repartitioned and `columns` negated from a date onward."""
    in_range = F.col("date_id") >= first_date_id
    negated = {
        name: F.when(in_range, -F.col(name)).otherwise(F.col(name)) for name in columns
    }
    return warehouse.replacing(
        fact_sales=warehouse.fact.withColumns(negated).repartition(5)
    )


def test_iterative_outlier_removal_matches_brute_force(spark, tables):
    daily_revenue = query_to_pandas(
        tables,
        """SELECT region, category, order_date, (sum(net_revenue) * 100)::BIGINT AS cents
           FROM wide_orders GROUP BY ALL""",
    )
    expected = []
    for key, series in daily_revenue.groupby(["region", "category"]):
        remaining = {
            row.order_date.date(): Fraction(row.cents) for row in series.itertuples()
        }
        for iteration in range(1, len(series)):
            avg, variance = mean(remaining.values()), pvariance(remaining.values())
            outliers = [
                day
                for day, x in remaining.items()
                if (x - avg) ** 2 >= 9 * variance > 0
            ]
            for day in outliers:
                expected.append(
                    (*key, day, iteration, (remaining.pop(day) - avg) / variance**0.5)
                )
            if not outliers:
                break
    assert max(row[3] for row in expected) > 2
    outliers_df = iterative_daily_outliers(open_warehouse(spark, tables))
    assert_same_rows(outliers_df.drop("revenue"), expected)


def test_day_at_exactly_three_standard_deviations_is_outlier(spark):
    orders = [
        order(day, date(2024, 1, day), 0.7 if day == 10 else 0.1)
        for day in range(1, 11)
    ]
    outliers_df = iterative_daily_outliers(made_up.warehouse(spark, orders))
    assert collect_rows(outliers_df["order_date", "z_score"]) == [
        (date(2024, 1, 10), 3.0)
    ]


def assert_factors_fit(result: pd.DataFrame, orders: pd.DataFrame) -> None:
    by_dimension = {
        name: rows.set_index("member") for name, rows in result.groupby("dimension")
    }
    base = by_dimension.pop("base").loc["all"]
    order_factors = {
        name: orders[name].map(rows["factor"]) for name, rows in by_dimension.items()
    }
    orders = orders.assign(
        fitted=base["factor"] * np.prod(list(order_factors.values()), axis=0)
    )
    assert base["orders"] == len(orders) and len(order_factors) == 5
    for name, rows in by_dimension.items():
        members = orders.groupby(name)
        assert dict(members.size()) == dict(rows["orders"])
        revenue = members["net_revenue"].sum().astype(float)
        assert np.allclose(members["fitted"].sum(), revenue, rtol=1e-8, atol=0)
        assert np.log(order_factors[name]).mean() == pytest.approx(0, abs=1e-9)


def test_factors_reproduce_revenue_per_dimension_member(spark, tables):
    orders = query_to_pandas(
        tables,
        "SELECT * REPLACE (month_name AS month) FROM wide_orders WHERE net_revenue > 0",
    )
    assert_factors_fit(
        factors.revenue_factors(open_warehouse(spark, tables)).toPandas(), orders
    )


@pytest.mark.parametrize(
    "orders",
    [
        [order(1)],
        [
            order(1, revenue=0.01),
            order(2, revenue=10**9, region="East", channel="Phone"),
        ],
        [
            order(1, revenue=0.01),
            order(2, revenue=10**4, region="East"),
            order(3, revenue=10**4, channel=""),
        ],
        [
            order(1, revenue=0.01),
            order(2, revenue=9 * 10**15, region="East"),
            order(3, revenue=9 * 10**15, channel=""),
            order(4, revenue=5, region="East", channel="", category="Toys"),
        ],
    ],
    ids=[
        "one order",
        "factors that can't be told apart",
        "amounts far apart",
        "extreme amounts",
    ],
)
def test_factors_fit_degenerate_data(spark, orders):
    result = factors.revenue_factors(made_up.warehouse(spark, orders)).toPandas()
    assert_factors_fit(result, pd.DataFrame(orders).assign(month="Jan"))


def test_factors_fit_high_cardinality_dimensions(spark):
    rng = np.random.default_rng(1)
    draws = enumerate(rng.integers(1, 1000, (20_000, 2)).tolist())
    orders = [
        order(i, revenue=a * b, region=str(i % 4000), category=str(a))
        for i, (a, b) in draws
    ]
    result = factors.revenue_factors(made_up.warehouse(spark, orders)).toPandas()
    assert len(result) > 5000
    assert_factors_fit(result, pd.DataFrame(orders).assign(month="Jan"))


def test_seasonality_clusters_are_compact_converged_and_deterministic(
    spark, large_tables
):
    warehouse = open_warehouse(spark, large_tables)
    result = (
        clusters.cluster_by_seasonality(warehouse)
        .toPandas()
        .set_index("product_id")
        .sort_index()
    )
    facts = query_to_pandas(large_tables, "SELECT product_id, month FROM dated_facts")
    counts = pd.crosstab(facts["product_id"], facts["month"])
    counts = counts[counts.sum(axis=1) >= 24]
    assert dict(result["orders"]) == dict(counts.sum(axis=1))
    assert list(result["cluster_no"].unique()) == [1, 2, 3, 4, 5]

    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result["cluster_no"]).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_dist = distances[np.arange(len(result)), result["cluster_no"] - 1]
    assert np.allclose(result["distance"], assigned_dist)
    assert (assigned_dist == distances.min(axis=1)).mean() >= 0.98
    assert (assigned_dist**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()

    rerun = clusters.cluster_by_seasonality(
        warehouse.replacing(fact_sales=warehouse.fact.repartition(5))
    )
    assert rerun.toPandas().set_index("product_id").sort_index().equals(result)


def build_single_month_product_warehouse(spark, months: list[int]):
    orders = [
        order(i, date(2024, month, 1), product_name=str(i))
        for i, month in enumerate(months)
    ]
    return made_up.warehouse(spark, orders)


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark):
    result = clusters.cluster_by_seasonality(
        build_single_month_product_warehouse(spark, [3, 3, 7, 3, 1]), min_orders=1
    )
    assert [row[2:] for row in sorted(collect_rows(result))] == [
        (1, 0),
        (1, 0),
        (2, 0),
        (1, 0),
        (3, 0),
    ]


def test_empty_clusters_are_reinitialized(spark, monkeypatch):
    monkeypatch.setattr(clusters, "_k_means", lambda *_: [[1 / 12] * 12] * 5)
    warehouse = build_single_month_product_warehouse(spark, [1, 1, 2, 3, 4, 5, 6])
    result = clusters.cluster_by_seasonality(warehouse, min_orders=1)
    assert {row["cluster_no"] for row in result.collect()} == {1, 2, 3, 4, 5}


def test_cluster_refinement_assigns_products_to_nearest_centroid(spark, monkeypatch):
    # Product n has n of 20 orders in January, the rest in February. Initial centroids are skewed.
    monkeypatch.setattr(
        clusters, "_k_means", lambda *_: [[x, 1 - x] + [0] * 10 for x in (0, 0.04)]
    )
    january_counts = [0, 1, 2, 3, 17, 18, 19, 20]
    months = [(n, 1 if sale < n else 2) for n in january_counts for sale in range(20)]
    orders = [
        order(i, date(2024, m, 1), product_name=str(n))
        for i, (n, m) in enumerate(months)
    ]
    result = clusters.cluster_by_seasonality(
        made_up.warehouse(spark, orders), clusters=2, min_orders=1
    )
    assert [row[2] for row in sorted(collect_rows(result))] == [1] * 4 + [2] * 4


def test_forecast_beats_baseline_without_test_data_leakage(spark, large_tables):
    warehouse = open_warehouse(spark, large_tables)
    keys = ["category", "order_date"]
    result = forecast.backtest_daily_revenue(warehouse).orderBy(*keys).toPandas()
    residuals = result[["forecast", "baseline"]].sub(
        result["actual"].astype(float), axis=0
    )
    squared_error = (residuals**2).sum()
    assert squared_error["forecast"] <= 0.7 * squared_error["baseline"]

    first_test_date_id = int(f"{result['order_date'].min():%Y%m%d}")
    scrambled_warehouse = scramble_amounts(warehouse, first_test_date_id, "net_revenue")
    rerun = forecast.backtest_daily_revenue(scrambled_warehouse)
    assert rerun.orderBy(*keys).toPandas()["forecast"].equals(result["forecast"])


def test_forecast_covers_every_category_and_test_day(spark, tables):
    result = forecast.backtest_daily_revenue(open_warehouse(spark, tables))
    assert np.isfinite(result.toPandas()["forecast"]).all()
    assert_same_rows(
        result.drop("forecast"), fetch_sql_rows(tables, "forecast_actuals")
    )


def test_forecast_learns_trend_weekday_and_holiday_effects(spark):
    days = [date(2021, 1, 1) + timedelta(offset) for offset in range(3 * 365)]
    orders = [
        order(
            offset,
            day,
            round(100 * 1.2 ** (offset / 365) * (2 if day.weekday() == 5 else 1), 2),
        )
        for offset, day in enumerate(days)
        if (day.month, day.day) != (12, 25)
    ]
    result = forecast.backtest_daily_revenue(
        made_up.warehouse(spark, orders)
    ).toPandas()
    assert np.allclose(result["forecast"], result["actual"].astype(float), rtol=0.05)


def test_loss_probabilities_beat_base_rate_without_target_leakage(spark, small_tables):
    warehouse = open_warehouse(spark, small_tables)
    scored = losses.score_latest_year(warehouse).orderBy("order_id").toPandas()
    base_rate = query_to_pandas(
        small_tables,
        "SELECT avg((profit < 0)::INT) FROM wide_orders WHERE units_sold > 0 AND year < 2023",
    ).iat[0, 0]
    brier_score = ((scored["loss_probability"] - scored["is_loss"]) ** 2).mean()
    assert brier_score <= 0.8 * ((base_rate - scored["is_loss"]) ** 2).mean()

    rescored = losses.score_latest_year(
        scramble_amounts(warehouse, 20230101, "cost", "profit")
    )
    rescored = rescored.orderBy("order_id").toPandas()
    assert rescored["loss_probability"].equals(scored["loss_probability"])


def test_loss_model_scores_every_sale_in_latest_year(spark, awkward_tables):
    scored = losses.score_latest_year(open_warehouse(spark, awkward_tables)).toPandas()
    latest_year_sales = query_to_pandas(
        awkward_tables,
        "FROM wide_orders WHERE units_sold > 0 QUALIFY year = max(year) OVER ()",
    )
    expected = sorted(
        zip(latest_year_sales["order_id"], latest_year_sales["profit"] < 0)
    )
    assert sorted(zip(scored["order_id"], scored["is_loss"])) == expected
    assert scored["loss_probability"].between(0, 1).all()
    untrained = losses.score_latest_year(made_up.warehouse(spark, [order(1)]))
    assert 0 < untrained.first()["loss_probability"] < 1


def test_segment_imputation_beats_majority_class_baseline(spark, small_tables):
    predicted = segments.impute_segments(read_feed(spark, small_tables)).toPandas()
    messages = query_to_pandas(
        small_tables,
        """SELECT *, received_at::DATE > max(received_at::DATE) OVER () - 90 AS test
           FROM feed_messages""",
    )
    needs_prediction = messages["test"] | messages["customer_segment"].isna()
    assert sorted(predicted["feed_seq"]) == sorted(
        messages.loc[needs_prediction, "feed_seq"]
    )
    train_labels = messages.loc[~needs_prediction, "customer_segment"]
    assert set(predicted["predicted_segment"]) <= set(train_labels)
    labeled = predicted.dropna(subset="customer_segment")
    accuracy = (labeled["predicted_segment"] == labeled["customer_segment"]).mean()
    assert (
        accuracy
        >= (labeled["customer_segment"] == train_labels.mode()[0]).mean() + 0.05
    )


def test_segment_imputation_handles_nulls_without_test_data_leakage(spark):
    holdout = {"received_at": datetime(2025, 1, 1), "customer_segment": "Club"}
    test_rows = [
        order(2, channel=None, units_sold=None, **holdout),
        order(3, channel="New", **holdout),
    ]
    predicted = segments.impute_segments(
        made_up.feed(spark, [order(1), *test_rows * 2])
    )
    assert_same_rows(predicted, [(2, "Club", "Household"), (3, "Club", "Household")])
    untrained = segments.impute_segments(made_up.feed(spark, test_rows))
    assert_same_rows(untrained, [(2, "Club", None), (3, "Club", None)])


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    rng = random.Random(6)

    def make_order(order_id: int, product: str = "Rake", **overrides) -> dict:
        defaults = {
            "units": rng.randint(1, 4),
            "price": rng.gauss(1, 0.05) * {"Rake": 20, "Mower": 900}[product],
            "discount": rng.uniform(0.05, 0.18),
            "cost_ratio": rng.gauss(0.6, 0.03),
        }
        return order(
            order_id,
            product_name=product,
            **compute_order_measures(**defaults | overrides),
        )

    normal_orders = [
        make_order(i, rng.choice(["Rake", "Mower"])) for i in range(10, 1500)
    ]
    anomaly_overrides = [
        {"units": 200},
        {"price": 900},
        {"discount": 0.8},
        {"cost_ratio": 1.5},
    ]
    injected = [
        make_order(i, **overrides) for i, overrides in enumerate(anomaly_overrides, 1)
    ]
    warehouse = made_up.warehouse(spark, normal_orders + injected)
    ranked = anomalies.unusual_orders(warehouse).orderBy("sort_order")
    detected = collect_rows(ranked["order_id", "main_reason"])
    assert dict(detected[:4]) == {1: "units", 2: "price", 3: "discount", 4: "cost"}
    assert len(detected) < 15


def test_anomaly_scoring_handles_int_min_units_sold(spark):
    orders = [order(i, units_sold=i % 5 + 1) for i in range(200)]
    warehouse = made_up.warehouse(spark, [*orders, order(999, units_sold=-(2**31))])
    assert collect_rows(anomalies.unusual_orders(warehouse).select("order_id")) == [
        (999,)
    ]


def test_anomalies_are_ranked_by_finite_score(spark, tables):
    anomalies_df = anomalies.unusual_orders(open_warehouse(spark, tables))
    ranked = anomalies_df.orderBy("sort_order").toPandas()
    assert list(ranked["sort_order"]) == list(range(1, len(ranked) + 1))
    assert ranked["order_id"].is_unique
    assert len(ranked) and np.isfinite(ranked["anomaly_score"]).all()
    assert ranked["anomaly_score"].is_monotonic_decreasing

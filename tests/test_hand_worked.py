"""Test queries on small synthetic inputs against results hand-computed from their definitions."""

from datetime import date, datetime
from decimal import Decimal as D
from math import sqrt

import pytest

from tallymart.catalog import get_all_queries
from tallymart.schemas import FEED, SCHEMAS
from tests import made_up
from tests.comparing import assert_same_rows
from tests.made_up import order

QUERIES = get_all_queries()


def month(number: int, year: int = 2024) -> date:
    return date(year + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def make_sale(day="2024-01-15", revenue=100, **overrides) -> dict:
    return order(0, day, revenue, **overrides)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given sales (IDs from 1) and any other tables."""

    def run_query(name: str, sales=(), **tables):
        orders = [row | {"order_id": order_id} for order_id, row in enumerate(sales, 1)]
        data_dir = made_up.write_tables(
            tmp_path, made_up.build_star_schema_rows(orders) | tables
        )
        return QUERIES[name](spark, data_dir)

    return run_query


def test_restated_months(answer):
    cutoff = datetime(2024, 2, 1)
    messages = [
        *[order(1, revenue=10)] * 2,
        order(2, revenue=20, received_at=cutoff),
        order(3, revenue=40),
        order(3, "2024-02-02", 45, feed_seq=30, received_at=cutoff),
        order(4, revenue=80, cost=None),
    ]
    # Order 2 arrives exactly at January's exclusive cutoff; order 3 moves to February after close.
    expected = [(month(1), 2, 50, 2, 30, -20), (month(2), 1, 45, 1, 45, 0)]
    assert_same_rows(answer("restated_months", **{FEED: messages}), expected)


def test_reconcile_feed_with_warehouse(answer):
    existing_sales = [make_sale(), make_sale(), make_sale(region="Lost"), make_sale()]
    messages = [
        order(1),
        order(2, region="west", net_revenue=90),
        order(3, region="Lost"),
    ]
    messages += [order(4, cost=None), order(9, revenue=7)]
    tables = {FEED: messages, "dim_region": [{"region_id": 1, "region_name": "West"}]}
    assert_same_rows(
        answer("reconcile_feed_with_warehouse", existing_sales, **tables),
        [
            (1, "same", None, 0),
            (2, "changed", "region,net_revenue", -10),
            (3, "changed", "region", 0),
            (9, "new", None, 7),
        ],
    )


def test_price_volume_bridge(answer):
    sales = [
        make_sale("2022-05-01", 100, units_sold=10),
        make_sale("2023-05-01", 180, units_sold=15),
        make_sale("2023-06-01", -50, units_sold=-1),
        make_sale("2022-05-01", 30, product_name="Dropped"),
        make_sale("2023-05-01", 7, product_name="New"),
        make_sale("2025-05-01", 999),
    ]
    # Volume effect: 5 more units at 10. Price effect: 15 units at +2. 2025 has no prior-year data.
    expected = [("Garden", 2023, 130, 187, 50.0, 30.0, 7, -30)]
    assert_same_rows(answer("price_volume_bridge", sales), expected)


def test_seasonal_decomposition(answer):
    revenues = {n: 240 if n % 12 == 0 else 120 for n in range(1, 25)}
    sales = [make_sale(month(n), revenue) for n, revenue in revenues.items()]
    sales += [make_sale(month(n), 24, category="Short") for n in (1, 13)]
    # Revenue is 120 (240 in December): trend is 130, seasonality is +110 in December, else -10.
    expected = [
        (
            ("Garden", month(n), revenue, 130.0, revenue - 130.0, 0.0, 130.0)
            if 7 <= n <= 18
            else ("Garden", month(n), revenue, None, revenue - 130.0, None, 130.0)
        )
        for n, revenue in revenues.items()
    ]
    expected += [
        (
            "Short",
            month(n),
            24 * (n in (1, 13)),
            2.0 if n == 7 else None,
            None,
            None,
            None,
        )
        for n in range(1, 14)
    ]
    assert_same_rows(answer("seasonal_decomposition", sales), expected)


def test_calendar_rollup(answer):
    sales = [
        make_sale("2024-03-31", 800, profit=1),
        make_sale("2024-04-01", 0, profit=-2),
    ]
    sales += [make_sale("2024-04-02", 0, product_name="Hoe", profit=0)]
    # A margin of 0.125% rounds away from zero.
    assert_same_rows(
        answer("calendar_rollup", sales),
        [
            ("month", "2024-03", 1, 1, 800, 1, D("0.13")),
            ("month", "2024-04", 2, 2, 0, -2, None),
            ("quarter", "2024-Q1", 1, 1, 800, 1, D("0.13")),
            ("quarter", "2024-Q2", 2, 2, 0, -2, None),
            ("year", "2024", 3, 2, 800, -1, D("-0.13")),
            ("all", "all", 3, 2, 800, -1, D("-0.13")),
        ],
    )


def test_monthly_growth(answer):
    sales = [
        make_sale(month(1), -50),
        make_sale(month(2), 100),
        make_sale(month(13), 25),
    ]
    expected = [
        ("Garden", month(1), -50, None, None, -50),
        ("Garden", month(2), 100, 300, None, 50),
        ("Garden", month(3), 0, -100, None, 50),
        *(("Garden", month(n), 0, None, None, 50) for n in range(4, 13)),
        ("Garden", month(13), 25, None, 150, 25),
    ]
    assert_same_rows(answer("monthly_growth", sales), expected)


def test_rolling_daily_revenue(answer):
    day_revenues = [(1, 1), (7, 4), (7, 6), (8, 100), (28, 1000), (29, 10000)]
    assert_same_rows(
        answer(
            "rolling_daily_revenue",
            [make_sale(date(2024, 1, d), revenue) for d, revenue in day_revenues],
        ),
        [
            (1, date(2024, 1, 1), 1, 1, 1, 1),
            (1, date(2024, 1, 7), 10, 11, 11, 2),
            (1, date(2024, 1, 8), 100, 110, 111, 3),
            (1, date(2024, 1, 28), 1000, 1000, 1111, 4),
            (1, date(2024, 1, 29), 10000, 11000, 11110, 4),
        ],
    )


def test_category_seasonal_index(answer):
    # Two Mondays in January, a year apart, and a Sunday in February. Mean daily revenue is 20.
    sales = [
        make_sale("2024-01-01", 4),
        make_sale("2024-01-01", 6),
        make_sale("2025-01-06", 20.01),
    ]
    sales += [
        make_sale("2024-02-04", 29.99),
        make_sale("2024-01-01", 0, category="Gifts"),
    ]
    assert_same_rows(
        answer("category_seasonal_index", sales),
        [
            ("Garden", "month", 1, 2, D("15.01"), 0.75025),
            ("Garden", "month", 2, 1, D("29.99"), 1.4995),
            ("Garden", "weekday", 1, 2, D("15.01"), 0.75025),
            ("Garden", "weekday", 7, 1, D("29.99"), 1.4995),
            ("Gifts", "month", 1, 1, 0, None),
            ("Gifts", "weekday", 1, 1, 0, None),
        ],
    )


def test_outlier_month_drivers(answer):
    # Four months of 100 and one of 20, exactly two standard deviations (64) below the mean.
    baseline = {"A": 30, "B": 30, "C": 20, "D": 10, "E": 6, "F": 4}
    sales = [
        make_sale(month(n), baseline[name], region=name)
        for n in range(1, 5)
        for name in baseline
    ]
    assert_same_rows(
        answer("outlier_month_drivers", [*sales, make_sale(month(9), 20, region="C")]),
        [
            (month(9), "A", "Garden", 0, -24.0, 0.375, 1),
            (month(9), "B", "Garden", 0, -24.0, 0.375, 2),
            (month(9), "D", "Garden", 0, -8.0, 0.125, 3),
            (month(9), "E", "Garden", 0, -4.8, 0.075, 4),
            (month(9), "F", "Garden", 0, -3.2, 0.05, 5),
        ],
    )


def test_product_monthly_outliers(answer):
    sales = [make_sale(month(n), 0.1) for n in (1, 2, 4, 5)]
    sales += [
        make_sale(month(n), 1 + 999 * (n == 4), product_name="Short")
        for n in range(1, 5)
    ]
    sales += [make_sale(month(n), 5, product_name="Flat") for n in range(1, 7)]
    assert_same_rows(
        answer("product_monthly_outliers", sales), [(1, month(3), 0, 5, -2.0)]
    )


@pytest.mark.parametrize(
    ("revenue", "profit", "shortfall"),
    [(100, D("0.01"), D("0.01")), (9 * 10**15, 9 * 10**15 - D("0.01"), 45 * 10**14)],
)
def test_margin_driver_search(answer, revenue, profit, shortfall):
    # East's expected profit is half of West's profit, which produces a half-cent rounding tie.
    sales = [
        make_sale(revenue=revenue, profit=profit),
        make_sale(revenue=revenue, profit=0, region="East"),
    ]
    filters = [
        (channel, category, segment)
        for channel in (None, "Webshop")
        for category in (None, "Garden")
        for segment in (None, "Household")
    ]
    expected = [
        (n, "East", *names, 1, revenue, 0, shortfall)
        for n, names in enumerate(filters, 1)
    ]
    assert_same_rows(answer("margin_driver_search", sales), expected)


def test_product_abc_classes(answer):
    revenues = [40, 40, 15, 5, 0, -30]
    sales = [
        make_sale(revenue=revenue, product_name=str(n))
        for n, revenue in enumerate(revenues)
    ]
    # The cumulative share of positive revenue is exactly 80% before product 3 and 95% before 4.
    expected = zip(
        range(1, 7), revenues, range(1, 7), [40, 80, 95, 100, 100, 70], "AABCCC"
    )
    assert_same_rows(answer("product_abc_classes", sales), expected)


def test_loss_making_products(answer):
    sales = [
        make_sale(cost=100, profit=-5),
        make_sale(cost=100.01, profit=-7),
        make_sale(profit=0),
    ]
    sales += [
        make_sale(profit=30),
        make_sale(units_sold=-1, profit=-99),
        make_sale(product_name="Hoe", profit=0),
    ]
    expected = [(1, "Rake", "Garden", 4, 18, 2, -12, 1)]
    assert_same_rows(answer("loss_making_products", sales), expected)


def test_discount_band_margin(answer):
    sales = [
        make_sale(discount_pct=rate, net_revenue=90, profit=9)
        for rate in (0.1, 0.1499, 0.0999)
    ]
    sales += [
        make_sale(discount_pct=-0.01, net_revenue=101),
        make_sale(discount_pct=1, net_revenue=0),
    ]
    assert_same_rows(
        answer("discount_band_margin", sales).drop("channel", "customer_segment"),
        [
            (D("-0.05"), 1, 1, 101, 100, -1, D("99.01")),
            (D("0.05"), 1, 1, 90, 9, 10, 10),
            (D("0.10"), 2, 2, 180, 18, 20, 10),
            (1, 1, 1, 0, 100, 100, None),
        ],
    )


def test_price_elasticity(answer):
    # Halving the net price quadruples units sold, regardless of a product's baseline volume.
    sales = [
        make_sale(unit_price=8),
        make_sale(unit_price=8, discount_pct=0.5, units_sold=4),
    ]
    sales += [
        make_sale(unit_price=p, units_sold=u, product_name="Hoe")
        for p, u in ((90, 5), (45, 20))
    ]
    sales += [
        make_sale(discount_pct=1),
        make_sale(units_sold=0),
        make_sale(unit_price=0),
    ]
    sales += [make_sale(category="One price", units_sold=units) for units in (1, 2)]
    sales += [make_sale(category="One size", unit_price=price) for price in (1, 2)]
    expected = [
        ("Garden", 4, -2.0, 1.0),
        ("One price", 2, None, None),
        ("One size", 2, 0.0, None),
    ]
    assert_same_rows(answer("price_elasticity", sales), expected)


def test_check_discount_policy(answer):
    sales = [
        make_sale("2024-10-31", 50, discount_pct=rate)
        for rate in (0.0499, 0.05, 0.18, 0.1801)
    ]
    sales += [make_sale("2024-11-01", 50, discount_pct=rate) for rate in (0.26, 0.3)]
    sales += [make_sale(channel="webshop", discount_pct=0.9)]
    expected = [
        ("Webshop", month(10), 4, 1, 1, D("0.01")),
        ("Webshop", month(11), 2, 0, 1, 2),
    ]
    assert_same_rows(answer("check_discount_policy", sales), expected)


def test_check_unique(answer):
    messages = [
        order(1),
        order(1),
        order(2),
        order(None, feed_seq=7),
        order(None, feed_seq=8),
    ]
    messages += [order(3, cost=None), order(3, cost=None, feed_seq=30)]
    messages += [
        order(4),
        order(4),
        order(4, feed_seq=40),
        order(4, region="west", feed_seq=41),
    ]
    expected = [(1, 2, 1, 1, False), (3, 2, 2, 1, False), (4, 4, 3, 2, True)]
    assert_same_rows(answer("check_unique", **{FEED: messages}), expected)


def test_profile_measures(answer):
    rows = [(1, -2, 6), (2, 0, 2), (2, 0, 2), (3, 5, None), (4, None, 4)]
    messages = [
        order(n, units_sold=units, profit=profit, cost=None)
        for n, units, profit in rows
    ]
    assert_same_rows(
        answer("profile_measures", **{FEED: messages}).filter(
            "measure NOT LIKE '%revenue'"
        ),
        [
            ("units_sold", 3, 3, 1, 1, -2, 5, 1.0, sqrt(26 / 3), -1.0),
            ("unit_price", 4, 1, 0, 0, 100, 100, 100.0, 0.0, None),
            ("discount_pct", 4, 1, 0, 4, 0, 0, 0.0, 0.0, None),
            ("cost", 0, 0, 0, 0, None, None, None, None, None),
            ("profit", 3, 3, 0, 0, 2, 6, 4.0, sqrt(8 / 3), 1.0),
        ],
    )


def test_member_spelling_variants(answer):
    regions = [
        "Far West",
        " far\t\nwest",
        " far\t\nwest",
        "FarWest",
        None,
        "\xc9st",
        "Ést",
    ]
    messages = [order(n, region=name) for n, name in enumerate(regions)]
    assert_same_rows(
        answer("member_spelling_variants", **{FEED: messages + messages[:1] * 5}),
        [
            ("region", "Far West", 1, " far\t\nwest"),
            ("region", " far\t\nwest", 2, " far\t\nwest"),
            ("region", "\xc9st", 1, "Ést"),
            ("region", "Ést", 1, "Ést"),
        ],
    )


def test_derive_measures(answer):
    columns = ["draft_id", "units_sold", "unit_price", "discount_pct", "cost_ratio"]
    drafts = [
        (1, 1, D("0.05"), D("0.5"), D("0.1")),
        (2, -3, D("0.35"), D("0.5"), D("1.3")),
        (3, 2, D(10), D(0), None),
        (4, 2, D(10), None, D("0.5")),
        (5, 2, D(5 * 10**15), D("0.5"), D("0.5")),
    ]
    assert_same_rows(
        answer(
            "derive_measures",
            order_drafts=[dict(zip(columns, draft)) for draft in drafts],
        ),
        [
            (1, D("0.05"), D("0.03"), D("0.02"), D("0.01")),
            (2, D("-1.05"), D("-0.53"), D("-0.95"), D("0.42")),
            (3, 20, 20, None, None),
            (4, 20, None, 10, None),
            (5, None, None, None, None),
        ],
    )


def test_chart_series(answer):
    # The last sale has an orphaned channel key: reports include it, but the dashboard excludes it.
    sales = [
        make_sale("2024-01-01", 10, profit=1),
        make_sale("2024-03-01", 0, profit=-4, region="Gifts"),
    ]
    sales += [make_sale("2024-01-02", 20.01, profit=2, channel="Lost")]
    trend = {"2024-01-01": (10, 1), "2024-02-01": (0, 0), "2024-03-01": (0, -4)}
    assert_same_rows(
        answer(
            "chart_series",
            sales,
            dim_channel=[{"channel_id": 1, "channel_name": "Webshop"}],
        ),
        [
            ("report_trend", "value", "2024-01-01", D("30.01")),
            ("report_trend", "value", "2024-03-01", 0),
            ("report_region_margin", "value", "West", 10),
            ("report_region_margin", "value", "Gifts", None),
            ("report_category", "value", "Garden", D("30.01")),
            ("report_seasonality", "value", "Jan", D("15.01")),
            ("report_seasonality", "value", "Mar", 0),
            ("dashboard_region", "value", "West", 10),
            ("dashboard_region", "value", "Gifts", 0),
            ("dashboard_category", "value", "Garden", 10),
            *(("dashboard_trend", "Net Revenue", x, y) for x, (y, _) in trend.items()),
            *(("dashboard_trend", "Profit", x, y) for x, (_, y) in trend.items()),
        ],
    )


def test_dashboard_cube(answer):
    sales = [make_sale(revenue=10), make_sale(revenue=5, region="", units_sold=3)]
    totals = {"West": (1, 1, 10, 10), "": (1, 3, 5, 5), None: (2, 4, 15, 15)}
    expected = [
        (month(1), region, channel, category, segment, *measures)
        for region, measures in totals.items()
        for channel in (None, "Webshop")
        for category in (None, "Garden")
        for segment in (None, "Household")
    ]
    assert_same_rows(answer("dashboard_cube", sales), expected)


def test_filter_date_range(answer):
    start, end = date(2024, 1, 1), date(2024, 6, 1)
    ranges = [
        (None, None),
        (start, start),
        (start, None),
        (end, start),
        (date.min, date.max),
    ]
    slices = [
        dict(zip(SCHEMAS["saved_slices"].names, (n, *r))) for n, r in enumerate(ranges)
    ]
    filtered_df = answer(
        "filter_date_range", [make_sale(start), make_sale(end)], saved_slices=slices
    )
    assert_same_rows(
        filtered_df["slice_id", "order_id"], [(0, 1), (0, 2), (1, 1), (4, 1), (4, 2)]
    )


def test_republish_reports(answer):
    existing_sales = [
        make_sale("2024-01-10", 10),
        make_sale("2024-02-10", 20, region="Old"),
    ]
    correction = order(2, "2024-02-10", 25, region="")
    diff_df = answer("republish_reports", existing_sales, **{FEED: [correction]})
    assert_same_rows(
        diff_df.drop("report"),
        [
            ("all", "kpi_summary.csv", 30, 35, "changed"),
            ("2024-01 Jan", "monthly_performance.csv", 10, 10, "same"),
            ("2024-02 Feb", "monthly_performance.csv", 20, 25, "changed"),
            ("West", "region_performance.csv", 10, 10, "same"),
            ("Old", "region_performance.csv", 20, None, "removed"),
            ("", "region_performance.csv", None, 25, "added"),
            ("Garden", "category_performance.csv", 30, 35, "changed"),
            ("01 Jan", "seasonality_profile.csv", 10, 10, "same"),
            ("02 Feb", "seasonality_profile.csv", 20, 25, "changed"),
        ],
    )


def test_dashboard_first_use(answer):
    messages = [
        order(7, "2024-01-31", 0, region=""),
        order(8, "2024-05-02", 50, units_sold=2),
    ]
    zeros = (0, 0, 0, 0)
    free = (1, 0, 0, 1)
    paid = (1, 50, 50, 2)
    total = (2, 50, 50, 3)
    rows = [
        ("kpi", "all", *total),
        *(
            ("trend", f"2024-0{n}", *row)
            for n, row in enumerate([free, *[zeros] * 3, paid], 1)
        ),
        ("outlier", "2024-05", *paid),
        ("region", "", *free),
        ("region", "West", *paid),
        ("category", "Garden", *total),
        ("preview", "7", *free),
        ("preview", "8", *paid),
    ]
    expected = [(*row, date(2024, 1, 31), date(2024, 5, 2)) for row in rows]
    assert_same_rows(answer("dashboard_first_use", **{FEED: messages}), expected)

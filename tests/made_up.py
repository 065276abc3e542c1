"""Synthetic test data, including deliberately corrupted records. Contains no real data."""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallymart.schemas import FEED, MEASURES, NAMED_DIMENSIONS, ORDER_COLUMNS, SCHEMAS
from tallymart.sources.warehouse import Warehouse

HEADER = ",".join(ORDER_COLUMNS)

# Includes one name in both NFC and NFD form, and two names that sort differently in UTF-16.
EDGE_CASE_NAMES = [
    "",
    "NA",
    "*",
    "=West",
    " West",
    "west",
    "\xc9st",
    "E\u0301st",
    "\uff21",
    "\U0001f600",
]
EDGE_CASE_PRODUCTS = [
    '12" pan, deep',
    "S\\M",
    "two\nlines",
    "cr\r\nlf ",
    '"',
    "3:a:b",
    "x" * 2500,
]


def cents(amount) -> Decimal:
    """Round an amount to two decimal places, with ties rounded away from zero."""
    return Decimal(str(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def order(order_id, day="2024-01-15", revenue=100, **values) -> dict:
    """Build a feed row, using valid defaults for unspecified columns."""
    row = {
        "order_id": order_id,
        "order_date": date.fromisoformat(day) if isinstance(day, str) else day,
        "region": "West",
        "channel": "Webshop",
        "customer_segment": "Household",
        "category": "Garden",
        "product_name": "Rake",
        "units_sold": 1,
        "unit_price": revenue,
        "discount_pct": 0,
        "gross_revenue": revenue,
        "net_revenue": revenue,
        "cost": 0,
        "profit": revenue,
        "feed_seq": order_id,
        "received_at": datetime(2024, 1, 16),
        **values,
    }
    return row | {m: Decimal(str(row[m])) for m in MEASURES[1:] if row[m] is not None}


def compute_order_measures(units: int, price, discount, cost_ratio) -> dict:
    """Compute the seven measures of an order so that the amounts reconcile."""
    price = cents(price)
    discount = Decimal(f"{discount:.4f}")
    gross = units * price
    net = cents(gross * (1 - discount))
    cost = cents(gross * Decimal(str(cost_ratio)))
    return dict(zip(MEASURES, (units, price, discount, gross, net, cost, net - cost)))


def make_csv_line(order_id, /, **fields) -> str:
    """Build a CSV export line matching `HEADER`, without quoting or escaping fields."""
    row = order(order_id) | fields
    return ",".join(str(row[column]) for column in ORDER_COLUMNS)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table from rows, using the named table's schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from rows, using the named table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def feed(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a feed DataFrame from rows built by `order`."""
    return table(spark, FEED, rows)


def build_star_schema_rows(orders: list[dict]) -> dict[str, list[dict]]:
    """Build the seven warehouse tables from complete orders, assigning keys in first-seen order."""

    def assign_ids(values) -> dict:
        return {value: key for key, value in enumerate(dict.fromkeys(values), 1)}

    dim_ids = {d: assign_ids(row[d.column] for row in orders) for d in NAMED_DIMENSIONS}
    facts = [
        row | {d.key: dim_ids[d][row[d.column]] for d in dim_ids} for row in orders
    ]
    product_ids = assign_ids(
        (fact["category_id"], fact["product_name"]) for fact in facts
    )
    for fact in facts:
        fact["product_id"] = product_ids[fact["category_id"], fact["product_name"]]
        fact["date_id"] = int(f"{fact['order_date']:%Y%m%d}")
    return {
        "fact_sales": facts,
        **{
            d.table: [{d.key: i, d.label: name} for name, i in dim_ids[d].items()]
            for d in dim_ids
        },
        "dim_product": [
            {"product_id": product_id, "category_id": category_id, "product_name": name}
            for (category_id, name), product_id in product_ids.items()
        ],
        "dim_date": [
            {
                "date_id": int(f"{day:%Y%m%d}"),
                "order_date": day,
                "year": day.year,
                "month": day.month,
                "month_name": f"{day:%b}",
                "quarter": f"Q{(day.month + 2) // 3}",
            }
            for day in assign_ids(row["order_date"] for row in orders)
        ],
    }


def warehouse(spark: SparkSession, orders: list[dict]) -> Warehouse:
    """Build a warehouse from complete orders."""
    return build_warehouse(spark, build_star_schema_rows(orders))


def build_warehouse(spark: SparkSession, tables: dict[str, list[dict]]) -> Warehouse:
    """Build a warehouse from a mapping of table names to rows."""
    return Warehouse.of(
        **{name: table(spark, name, rows) for name, rows in tables.items()}
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in `SCHEMAS` as Parquet. Tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_edge_case_order(
    rng: random.Random, order_id: int, start_date: date, num_days: int
) -> dict:
    """Generate an order. A third go to one hot product; low-cardinality amounts cause many ties."""
    region = rng.choice(["West"] * 12 + ["Gifts"] + EDGE_CASE_NAMES)
    discount = (
        1
        if region == "Gifts"
        else rng.choice([0, 0.05, 0.1, 0.18, 0.26, 0.5, -0.02, 1.2])
    )
    product = (
        rng.choice(["Garden", "Toys", "", "toys"]),
        rng.choice(["Rake", "", *EDGE_CASE_PRODUCTS]),
    )
    category, product_name = ("Garden", "Rake") if rng.random() < 1 / 3 else product
    return order(
        order_id,
        start_date + timedelta(rng.randrange(0, num_days, 9)),
        region=region,
        channel=rng.choice(
            ["Webshop", "Webshop", "Storefront", "Trade Desk", "webshop"]
        ),
        customer_segment=rng.choice(
            ["Household", "Household", "Enterprise", "Household\t"]
        ),
        category=category,
        product_name=product_name,
        **compute_order_measures(
            rng.choice([1, 1, 1, 2, 2, 3, 5] * 5 + [0, -2, 140]),
            rng.choice([0, 0.01, 9.99, 10, 10.05, 250]),
            discount,
            rng.choice([0.5, 0.85, 1.1]),
        ),
    )


def _generate_edge_case_warehouse(rng: random.Random) -> dict[str, list[dict]]:
    ids = [-(2**61), -65, -64, -1, 0, 2**20 - 1, 2**20, 2**42 + 1, 2**61]
    ids += rng.sample(range(1, 900), 800)
    orders = [
        _generate_edge_case_order(rng, order_id, date(2020, 2, 29), 1200)
        for order_id in ids
    ]
    tables = build_star_schema_rows(
        [row for row in orders if f"{row['order_date']:%Y-%m}" != "2021-03"]
    )
    facts = tables["fact_sales"]
    for foreign_key in (
        "date_id",
        "region_id",
        "channel_id",
        "segment_id",
        "product_id",
    ):
        for fact in rng.sample(facts, 4):
            fact[foreign_key] = rng.choice([-3, 700])
    for fact in rng.sample(facts, 9):
        fact[rng.choice(MEASURES[3:])] += rng.choice(
            [Decimal("0.01"), Decimal("-0.02"), 5]
        )
    tables["dim_product"][-1]["category_id"] = 55
    # Give some dates surrogate keys that do not encode the date.
    date_id_map = {
        row["date_id"]: new_id for new_id, row in enumerate(tables["dim_date"][:9], 1)
    }
    for row in facts + tables["dim_date"]:
        row["date_id"] = date_id_map.get(row["date_id"], row["date_id"])
    return tables


def _generate_edge_case_feed(rng: random.Random, facts: list[dict]) -> list[dict]:
    """Generate an unordered feed with many versions of one order and duplicates of one message."""
    ids = [rng.randrange(850, 1100) for _ in range(300)] + [2**40] * 100
    rows = [
        _generate_edge_case_order(rng, order_id, date(2023, 3, 1), 400)
        for order_id in ids
    ]
    rows += [dict(fact) for fact in rng.sample(facts, 120)]
    rows += [
        order(1, "1970-01-01", region="Far"),
        order(2, "2099-12-31", category="Aquatics"),
    ]
    for feed_seq, row in zip(rng.sample(range(-50, 5000), len(rows)), rows):
        row["feed_seq"] = feed_seq
        row["received_at"] = datetime(2023, 3, 1) + timedelta(
            hours=12 * rng.randrange(900)
        )
    for column in ORDER_COLUMNS * 2:
        rng.choice(rows)[column] = None
    rows += rng.choices(rows, k=40) + [rows[0]] * 250
    return rng.sample(rows, len(rows))


def _generate_edge_case_exports() -> list[dict]:
    reordered_cols = ("till", *reversed(ORDER_COLUMNS))
    long_note = 'a ""b"", ' * 4000
    duplicates = [
        make_csv_line(1),
        make_csv_line(1),
        make_csv_line(1, unit_price="100.000"),
        make_csv_line(2),
        make_csv_line(2, cost=1),
    ]
    edge_case_values = {
        "order_id": ["006", 2**63],
        "order_date": ["2023-02-29", "2024-1-5"],
        "region": ["NA", " ", "", '""', '"a"b'],
        "product_name": ['"a, ""b"""', '5" \\'],
        "units_sold": ["1.0", 2**31],
        "discount_pct": ["0.12345", "9.99995"],
        "cost": ["-0.005", "1e2", "+1", " 1", ".5", "$1"],
        "profit": ['"1', "1,"],
    }
    overrides = [
        {column: value}
        for column, values in edge_case_values.items()
        for value in values
    ]
    edge_case_lines = [
        make_csv_line(order_id, **fields)
        for order_id, fields in enumerate(overrides, 100)
    ]
    files = {
        "plain.csv": [HEADER, *duplicates, "", " ", HEADER, *edge_case_lines],
        "bär +50%/=*.csv": [
            ",".join(f'"{name}"' for name in reordered_cols),
            *(
                ",".join(f'"{order(i).get(name, "")}"' for name in reordered_cols)
                for i in (1, 30, 31)
            ),
        ],
        "_no-cost.csv": [HEADER.replace(",cost", ""), make_csv_line(40), "", '"'],
        "note.csv": [
            f"{HEADER},note",
            f'{make_csv_line(50)},"{long_note}"',
            f"{make_csv_line(51)},",
        ],
        "returns.csv": [
            HEADER,
            make_csv_line(70) + "\r",
            make_csv_line(71, region="a\rb"),
            "\r",
        ],
        "marked.csv": [
            f"\ufeff{HEADER}",
            make_csv_line(80),
            f"\ufeff{make_csv_line(81)}",
        ],
        "marked-extra.csv": [f"\ufefftill,{HEADER}", f"\ufeff1,{make_csv_line(82)}"],
        "\u0444\u0438\u043b\u0438\u0430\u043b_" * 60
        + ".csv": [HEADER, make_csv_line(90), "short"],
        "": [HEADER, make_csv_line(91)],
        "header-only.csv": [HEADER],
        "blank-first.csv": ["", HEADER, make_csv_line(60)],
    }
    return [
        {"file_name": name, "line_no": 7 + 3 * index, "line_text": line}
        for name, lines in files.items()
        for index, line in reversed(list(enumerate(lines)))
    ]


def _generate_edge_case_drafts(rng: random.Random) -> list[dict]:
    choices = {
        "order_date": [
            date(2024, 12, 1),
            date(2024, 12, 1),
            date(2024, 2, 29),
            date(1970, 1, 1),
        ],
        "channel": ["Webshop", "Trade Desk", "webshop"],
        "category": ["Garden", "Toys", "Garden "],
        "units_sold": [1, 3, 0, -7, 2**31 - 1],
        "unit_price": map(Decimal, ["0.05", "1.01", "10.10", "9999999999999999.99"]),
        "discount_pct": map(Decimal, ["0.5", "0.1", "-0.3", "9.9999"]),
        "cost_ratio": map(Decimal, ["0.1", "0.35", "0.65", "1.3"]),
    }
    choices = {column: [*values, None] for column, values in choices.items()}
    return [
        {
            "draft_id": draft_id,
            **{column: rng.choice(values) for column, values in choices.items()},
        }
        for draft_id in rng.sample(range(-500, 500), 400)
    ]


def awkward_tables() -> dict[str, list[dict]]:
    """Build small tables with nulls, duplicates, orphans, ties, skew, extreme IDs and dirty text."""
    rng = random.Random(7)
    tables = _generate_edge_case_warehouse(rng)
    leap_day = date(2020, 2, 29)
    selections = [
        {},
        {"start_date": leap_day, "end_date": leap_day},
        {
            "start_date": date(2020, 11, 5),
            "end_date": date(2023, 9, 30),
            "channels": ["Webshop"],
        },
        {"start_date": date(2022, 1, 1), "end_date": leap_day},
        {"start_date": leap_day},
        {"end_date": date(2030, 1, 1)},
        {"regions": []},
        {"segments": [None]},
        {"regions": ["Gifts"]},
        {"regions": ["*", "", "", None, "Nowhere"]},
        {
            "regions": ["West"],
            "categories": ["toys", None, ""],
            "segments": ["Enterprise"],
        },
    ]
    catalog = [
        ("Garden", "0.3", ["Rake", "Hoe"]),
        ("Toys", "0.1", []),
        ("Ponds", "0", ["Pump"]),
    ]
    pricing = {"base_price": Decimal(4), "cost_ratio": Decimal("0.6")}
    return {
        **tables,
        FEED: _generate_edge_case_feed(rng, tables["fact_sales"]),
        "export_lines": _generate_edge_case_exports(),
        "order_drafts": _generate_edge_case_drafts(rng),
        "saved_slices": [
            {"slice_id": i, **selection} for i, selection in enumerate(selections)
        ],
        "category_catalog": [
            {
                "category": name,
                "weight": Decimal(weight),
                "products": products,
                **pricing,
            }
            for name, weight, products in catalog
        ],
    }

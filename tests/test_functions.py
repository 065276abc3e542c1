"""Test column functions against exact arithmetic and a reference CSV parser."""

import itertools
import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from tallymart.functions.labels import format_count, format_dollars, format_percent
from tallymart.functions.money import percent, rounded_ratio, sum_order_amounts
from tallymart.functions.parsing import parse_value, split_fields, unquote
from tallymart.operators.series import find_outliers
from tallymart.schemas import MONEY
from tallymart.sources.tables import literal_table
from tests.comparing import collect_rows

amounts = st.integers(-(10**20), 10**20).map(lambda cents: Decimal(cents).scaleb(-2))

TIES_AND_NEAR_TIES = [
    (Decimal(a) * a_sign, Decimal(b) * b_sign)
    for a, b in [
        ("2.01", 2),
        ("2.03", 2),
        ("1004999999999.99", 1e12),
        ("1005000000000.01", 1e12),
    ]
    for a_sign, b_sign in itertools.product((1, -1), (1, 0, -1))
]


def compute_exact_ratio(
    a: Decimal, b: Decimal, half_even: bool = False
) -> Fraction | None:
    if b == 0:
        return None
    hundredths = Fraction(a) / Fraction(b) * 100
    rounded_half_up = math.floor(abs(hundredths) + Fraction(1, 2)) * (
        1 if hundredths > 0 else -1
    )
    return Fraction(round(hundredths) if half_even else rounded_half_up, 100)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(amounts, amounts), min_size=30))
def test_ratios_are_rounded_only_once(spark, pairs):
    pairs = pairs + TIES_AND_NEAR_TIES
    df = literal_table(spark, pairs, "a decimal(28,2), b decimal(28,2)")
    actual_df = df.select(
        rounded_ratio("a", "b"), rounded_ratio("a", "b", True), percent("a", "b")
    )
    assert collect_rows(actual_df) == [
        (
            compute_exact_ratio(a, b),
            compute_exact_ratio(a, b, True),
            compute_exact_ratio(a * 100, b),
        )
        for a, b in pairs
    ]


def test_labels_round_half_to_even_without_negative_zero(spark):
    values = ["1234.50", "-1235.50", "-0.49", "12345678901234567890.50"]
    df = literal_table(spark, [(Decimal(v),) for v in values], "x decimal(28,2)")
    assert collect_rows(
        df.select(format_dollars("x"), format_dollars("x", 2), format_percent("x"))
    ) == [
        ("$1,234", "$1,234.50", "1234.50%"),
        ("$-1,236", "$-1,235.50", "-1235.50%"),
        ("$0", "$-0.49", "-0.49%"),
        (
            "$12,345,678,901,234,567,890",
            "$12,345,678,901,234,567,890.50",
            "12345678901234567890.50%",
        ),
    ]
    assert (
        spark.range(1234567, 1234568).select(format_count("id")).first()[0]
        == "1,234,567"
    )


def test_sum_order_amounts_is_exact_with_long_arithmetic(spark):
    rng = random.Random(3)
    cents = [rng.randrange(1 - 10**n, 10**n) for n in range(1, 19) for _ in range(50)]
    amounts = [Decimal(amount).scaleb(-2) for amount in cents + [10**18 - 1] * 2000]
    df = literal_table(spark, zip([*amounts, None]), "x decimal(18,2)")
    assert df.agg(sum_order_amounts("x")).first()[0] == sum(amounts)
    assert df.limit(0).agg(sum_order_amounts("x")).first()[0] is None


def collect_outliers(spark, series: list[list], threshold: float = 2.0) -> list[tuple]:
    rows = [
        (key, Decimal(str(value)))
        for key, values in enumerate(series)
        for value in values
    ]
    df = literal_table(spark, rows, "key int, amount decimal(28,2)")
    return sorted(collect_rows(find_outliers(df, ["key"], "amount", threshold)))


def test_z_score_at_threshold_is_outlier_regardless_of_row_order(spark):
    rng = random.Random(1)
    pairs = [
        [Decimal(c).scaleb(-2) for c in rng.sample(range(10**13), 2)]
        for _ in range(200)
    ]
    series = [rng.sample([baseline] * 4 + [outlier], 5) for baseline, outlier in pairs]
    assert collect_outliers(spark, series) == [
        (key, outlier, pytest.approx(2 if outlier > baseline else -2))
        for key, (baseline, outlier) in enumerate(pairs)
    ]


def test_z_score_just_below_threshold_is_not_outlier(spark):
    assert collect_outliers(spark, [[0, 0, 0, 0.01, 10**12]]) == []


def test_constant_series_has_zero_z_scores(spark):
    assert collect_outliers(spark, [[0.1] * 7, [5]]) == []
    assert [
        score for *_, score in collect_outliers(spark, [[0.1] * 2, [5]], threshold=0)
    ] == [0, 0, 0]


def test_z_score_handles_amounts_whose_squares_exceed_decimal_precision(spark):
    assert collect_outliers(spark, [[10**24] * 9 + [10**25]]) == [
        (0, 10**25, pytest.approx(3))
    ]


def test_threshold_comparison_is_exact_at_any_magnitude(spark):
    rng = random.Random(2)
    pairs = [(rng.randrange(10**25), -rng.randrange(10**25)) for _ in range(20)]
    pairs += [(10**25, 10**25 + 1), (3 * 10**15, 10**16)]
    at_threshold = [[baseline] * 4 + [outlier] for baseline, outlier in pairs]
    below_threshold = [[0, 0, 0, 0.01, 10**exponent] for exponent in (16, 25)]
    actual = [
        row[:2] for row in collect_outliers(spark, at_threshold + below_threshold)
    ]
    assert actual == [(key, outlier) for key, (_, outlier) in enumerate(pairs)]


def parse_csv_line(line: str) -> list[str] | None:
    """Parse a CSV line into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(8)
        for chars in itertools.product('",\\', repeat=n)
    ]
    fields = split_fields(F.col("line"))
    parsed = F.when(
        F.concat_ws(",", fields) == F.col("line"), F.transform(fields, unquote)
    )
    actual_df = literal_table(spark, [(line,) for line in lines], "line string").select(
        parsed
    )
    assert collect_rows(actual_df) == [(parse_csv_line(line),) for line in lines]


@pytest.mark.parametrize(
    ("kind", "accepted", "refused"),
    [
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2023-02-29",
                "2024-1-5",
                "2024-01-05 10:00:00",
                "0000-01-01",
                "2024-01-05\n",
            ],
        ),
        (
            IntegerType(),
            {"-007": -7, "2147483647": 2**31 - 1},
            ["2147483648", "1.0", "+1", "٣"],
        ),
        (
            MONEY,
            {"1": 1, "-0.005": Decimal("-0.01"), "1.004" + "9" * 50: 1},
            ["1,5", "1.", ".5", "1e2", "NaN", " 1", "9999999999999999.995", "9" * 60],
        ),
    ],
)
def test_parse_value_accepts_only_strict_formats(spark, kind, accepted, refused):
    df = literal_table(
        spark, [(text,) for text in [*accepted, *refused]], "text string"
    )
    actual = dict(collect_rows(df.select("text", parse_value(F.col("text"), kind))))
    assert actual == accepted | dict.fromkeys(refused)

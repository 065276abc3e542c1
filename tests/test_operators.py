"""Test distributed operators against brute-force results, with hot keys and many partitions."""

import itertools
import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymart.dashboard import panels
from tallymart.operators.dimensions import build_star_schema, build_dimension_members
from tallymart.operators.feed import get_latest_valid_orders
from tallymart.operators.id_sets import build_bitmap, semi_join_batch, anti_join_bitmap
from tallymart.operators.joins import skew_safe_join
from tallymart.operators.quantiles import exact_percentiles
from tallymart.operators.ranking import number_rows, running_totals, top_k
from tallymart.operators.series import date_spine
from tallymart.operators.star import denormalize_orders
from tallymart.quality.audits import find_id_gaps
from tallymart.schemas import ORDER_COLUMNS, REGION
from tallymart.sources.tables import literal_table, read_feed
from tests import made_up
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import order


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows (1/3 key 7, 1/3 null key) and a lookup table with a narrower key type."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 1000 END")
    df = spark.range(60_000, numPartitions=32).select(key.alias("key"))
    return df, spark.range(900).selectExpr("int(id) AS key", "id * 2 AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(as_if_large, skewed, how):
    df, lookup_df = skewed
    assert_same_rows(
        skew_safe_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_salted_join_spreads_hot_keys_across_partitions(as_if_large, configure, skewed):
    configure("spark.sql.shuffle.partitions", 32)
    joined_df = skew_safe_join(*skewed, ["key"], "left")
    by_partition = joined_df.groupBy(F.spark_partition_id())
    partition_stats = by_partition.agg(F.count("*").alias("rows"), F.max("value"))
    assert max(row["rows"] for row in partition_stats.collect()) < 60_000 / 8


def test_row_numbers_are_contiguous_across_range_partitions(spark, as_if_large):
    rng = random.Random(2)
    rows = [(rng.choice("aaaabc"), value) for value in rng.sample(range(10**6), 3000)]
    df = literal_table(spark, rows, "kind string, value int")
    overall = [
        (*row, n) for n, row in enumerate(sorted(rows, key=lambda row: -row[1]), 50)
    ]
    assert_same_rows(number_rows(df, [F.desc("value")], "n", first=50), overall)
    groups = itertools.groupby(sorted(rows), key=lambda row: row[0])
    per_kind = [(*row, n) for _, group in groups for n, row in enumerate(group, 1)]
    assert_same_rows(number_rows(df, ["value"], "n", within="kind"), per_kind)
    assert_same_rows(
        top_k(df, ["kind"], ["value"], 5), [row for row in per_kind if row[2] <= 5]
    )


def test_running_totals_are_exact_across_range_partitions(spark, as_if_large):
    rng = random.Random(3)
    amounts = [
        Decimal(rng.randrange(-(10**22), 10**22)).scaleb(-2) for _ in range(2000)
    ]
    df = literal_table(spark, enumerate(amounts), "place int, amount decimal(28,2)")
    result = running_totals(df, ["place"], so_far=F.col("amount"))
    assert_same_rows(
        result, zip(itertools.count(), amounts, itertools.accumulate(amounts))
    )


def test_exact_percentiles_match_nearest_rank_reference(spark, as_if_large):
    rng = random.Random(4)
    groups = defaultdict(
        list, {0: [5], 1: [7] * 30, 2: [-(10**18) + 1, 0, 10**18 - 2, 10**18 - 1]}
    )
    for _ in range(6000):
        key = rng.choice([3, rng.randrange(4, 60)])
        groups[key].append(int(rng.gauss(1, 1) * 10 ** rng.randrange(7)))
    rows = [
        (key, Decimal(cents).scaleb(-2))
        for key, values in groups.items()
        for cents in values
    ]
    df = literal_table(spark, [*rows, (3, None)], "key int, amount decimal(18,2)")
    percents = {f"p{percent}": percent for percent in (0, 1, 25, 50, 99, 100)}

    def get_percentile(values: list[int], percent: int) -> Decimal:
        return Decimal(
            sorted(values)[max(-(-len(values) * percent // 100), 1) - 1]
        ).scaleb(-2)

    assert_same_rows(
        exact_percentiles(df, ["key"], "amount", percents),
        [
            (key, len(v), *(get_percentile(v, p) for p in percents.values()))
            for key, v in groups.items()
        ],
    )


def test_finds_id_gaps_across_bitmap_word_and_block_boundaries(spark, as_if_large):
    rng = random.Random(5)
    boundaries = [-(2**42), -64, 0, 64, 2**20, 2**21, 2**42, 2**62]
    boundary_ids = {
        bound + rng.randrange(-70, 70) for bound in boundaries for _ in range(200)
    }
    ids = sorted(boundary_ids.union(range(512, 900)))
    expected = [
        (a + 1, b - 1, b - a - 1) for a, b in itertools.pairwise(ids) if b - a > 1
    ]
    assert_same_rows(
        find_id_gaps(literal_table(spark, zip(ids), "order_id bigint")), expected
    )


def test_semi_and_anti_joins_filter_stored_rows_by_batch_ids(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    stored = literal_table(spark, zip(ids + ids), "order_id bigint")
    batch = literal_table(spark, zip([*ids[::2], 0, 62, None]), "order_id bigint")
    assert_same_rows(semi_join_batch(stored, batch), zip(ids[::2] * 2))
    assert_same_rows(
        anti_join_bitmap(stored, build_bitmap(batch), "order_id"), zip(ids[1::2] * 2)
    )


def test_semi_join_matches_sparse_ids_across_many_ranges(spark):
    stored = spark.range(-9000, 9000).selectExpr("id * id * id AS order_id")
    batch = stored.filter("order_id % 3 = 0")
    assert_same_rows(semi_join_batch(stored, batch), collect_rows(batch))


def test_date_spine_includes_endpoints_and_leap_days(spark):
    start = date(2024, 2, 28)
    leap_day = date(2024, 2, 29)
    end = date(2024, 3, 1)
    ranges = [(1, start, end), (2, leap_day, leap_day), (3, end, start), (4, None, end)]
    spine = date_spine(
        literal_table(spark, ranges, "id int, start_date date, end_date date")
    )
    expected = [(1, start, 1), (1, leap_day, 2), (1, end, 3), (2, leap_day, 1)]
    assert_same_rows(spine.select("id", "day", "day_number"), expected)


def test_dimension_member_ids_follow_code_point_order(spark):
    names = ["", "Z", "a", "b", "É", "Ａ", "\U0001f600"]
    feed = made_up.feed(
        spark, [order(1, region=name) for name in [None, *names[::-1], "a"]]
    )
    members_df = build_dimension_members(feed, [REGION]).select(
        "member_id", "member_name"
    )
    assert_same_rows(members_df, enumerate(names, 1))


def test_incomplete_update_does_not_replace_latest_valid_version(spark):
    rows = [
        order(1, revenue=1),
        order(1, revenue=2, feed_seq=5),
        order(1, feed_seq=9, cost=None),
    ]
    latest_df = get_latest_valid_orders(made_up.feed(spark, rows * 2))
    assert collect_rows(latest_df.select("feed_seq", "net_revenue")) == [(5, 2)]


def test_star_schema_round_trip_preserves_orders(spark, awkward_tables):
    orders = get_latest_valid_orders(read_feed(spark, awkward_tables)).select(
        *ORDER_COLUMNS
    )
    denormalized_df = denormalize_orders(build_star_schema(orders))
    assert_same_rows(denormalized_df.select(*ORDER_COLUMNS), collect_rows(orders))


@pytest.mark.parametrize("ids_follow_dates", [True, False])
def test_preview_returns_lowest_order_ids_for_dense_cells(spark, ids_follow_dates):
    rng = random.Random(6)
    days = [date(2024, rng.randint(1, 4), rng.randint(1, 28)) for _ in range(1500)]
    days = sorted(days) if ids_follow_dates else days
    orders = [
        order(i, day, region=rng.choice("AAAAAAAAB"))
        for i, day in enumerate(days, -700)
    ]
    ranges = [
        (date(2024, 1, 1), date(2024, 4, 28)),
        (date(2024, 2, 27), date(2024, 3, 2)),
    ]
    saved_slices = [
        {
            "slice_id": slice_id,
            "start_date": start,
            "end_date": end,
            "regions": list(regions),
        }
        for slice_id, ((start, end), regions) in enumerate(
            itertools.product(ranges, ["AB", "B"])
        )
    ]
    expected = []
    for selection in saved_slices:
        slice_id, start, end, regions = selection.values()
        matches = (
            o
            for o in orders
            if start <= o["order_date"] <= end and o["region"] in regions
        )
        expected += [
            (slice_id, o["order_id"], o["order_date"])
            for o in itertools.islice(matches, 40)
        ]

    warehouse = made_up.warehouse(spark, orders)
    cells = panels.selected_cells(
        warehouse, made_up.table(spark, "saved_slices", saved_slices)
    )
    preview_df = panels.preview(cells, warehouse, rows=40)
    assert_same_rows(preview_df["slice_id", "order_id", "order_date"], expected)

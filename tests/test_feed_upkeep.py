"""Test feed repair and order version history. The invalid orders are synthetic."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from tallymart.plans import history, load, repair
from tallymart.sources.publishing import PendingSnapshot
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import feed, order


def test_repair_derives_missing_amounts_and_normalizes_names(spark, root, tmp_path):
    null_amounts = {"gross_revenue": None, "net_revenue": None, "profit": None}
    messages = [
        *[order(1, region="west ")] * 3,
        order(
            2, units_sold=-3, unit_price=0.35, discount_pct=0.5, cost=1, **null_amounts
        ),
        order(3, cost=None, profit=None),
        order(4, units_sold=2, unit_price=5 * 10**15, **null_amounts),
        order(5, cost=None, profit=30, order_date=None),
        order(6, net_revenue=-1),
    ]
    snapshot = repair.repair_feed(feed(spark, messages), root)
    assert_same_rows(
        repair.repair_report(snapshot)[
            "feed_seq", "profit", "changed_columns", "status"
        ],
        [
            (1, 100, "region", "repaired"),
            (2, Decimal("-1.53"), "gross_revenue,net_revenue,profit", "repaired"),
            (3, None, None, "incomplete"),
            (4, None, None, "incomplete"),
            (5, 30, "cost", "incomplete"),
            (6, 100, None, "clean"),
        ],
    )
    changes_df = snapshot.read("changes").filter("feed_seq != 2")
    assert_same_rows(
        changes_df, [(1, "region", "west ", "West"), (5, "cost", None, "70.00")]
    )
    loaded = load.load_untrusted_orders(
        snapshot.read("feed"), str(tmp_path / "warehouse")
    )
    assert loaded.read("fact_sales").count() == 3

    rerun = repair.repair_feed(
        snapshot.read("feed").union(snapshot.read("quarantine")), root
    )
    assert rerun.read("changes").isEmpty() and rerun.read("quarantine").count() == 3


def message(feed_seq: int, revenue: int | None, day: int) -> dict:
    return order(
        1, revenue=revenue, feed_seq=feed_seq, received_at=datetime(2024, 1, day)
    )


# An order, a resend, an out-of-order correction, an invalid message and a revert to the original.
MESSAGES = [message(1, 5, 10), message(2, 5, 11), message(3, 6, 9)]
MESSAGES += [message(4, None, 12), message(5, 5, 20)]


@pytest.mark.parametrize(
    "deliveries", [[[0, 1, 2, 3, 4]], [[1, 4, 3], [0, 4], [2, 2, 3]]]
)
def test_history_is_independent_of_delivery_order_and_batching(spark, root, deliveries):
    for indices in deliveries:
        snapshot = history.record_delivery(
            feed(spark, [MESSAGES[i] for i in indices]), root
        )
    versions_df = history.read_history(snapshot)
    assert_same_rows(
        versions_df.selectExpr(
            "version_no", "feed_seq", "day(valid_from)", "day(valid_to)"
        ),
        [(1, 1, 10, 9), (2, 3, 9, 20), (3, 5, 20, None)],
    )
    assert collect_rows(
        history.orders_as_of(versions_df, datetime(2024, 1, 20))[["version_no"]]
    ) == [(3,)]
    assert collect_rows(snapshot.read("quarantine")[["feed_seq"]]) == [(4,)]


def test_record_delivery_is_idempotent_on_retry_and_replay(spark, root, monkeypatch):
    delivery_df = feed(spark, MESSAGES)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(PendingSnapshot, "publish", None)
        history.record_delivery(delivery_df, root)
    snapshot = history.record_delivery(delivery_df, root)
    assert history.record_delivery(delivery_df, root).tables == snapshot.tables
    assert history.read_history(snapshot).count() == 3


def test_builds_versions_of_single_order_across_partitions(spark, as_if_large):
    revenues = random.Random(1).choices([1, 2], k=2000)
    feed_df = feed(
        spark, [message(n, revenue, 1) for n, revenue in enumerate(revenues)]
    )
    change_seqs = [
        n for n, revenue in enumerate(revenues) if revenues[n - 1 : n] != [revenue]
    ]
    assert_same_rows(
        history.build_order_versions(feed_df)["version_no", "feed_seq"],
        enumerate(change_seqs, 1),
    )

"""Test top-k search against a brute-force reference."""

import random

import numpy as np
import pytest

from tallymart.llm import top_k_search
from tallymart.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        literal_table(spark, rows, "vec_id long, embedding array<double>")
    )


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def clamped_dot_product(a: list, b: list) -> int:
        return max(-(2**63), min(2**63 - 1, sum(int(x) * int(y) for x, y in zip(a, b))))

    hits = []
    for query_id, query in queries:
        ranked = sorted(
            (-clamped_dot_product(query, v), i) for i, v in candidates if i != query_id
        )
        hits += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(ranked[:k], 1)]
    return hits


@pytest.mark.parametrize("largest", [1, 100, 2**28, 2**40])
def test_tiled_search_matches_brute_force_with_ties_and_duplicates(
    spark, as_if_large, largest
):
    rng = random.Random(largest)
    vectors = [
        [float(rng.randint(-largest, largest)) for _ in range(5)] for _ in range(200)
    ]
    vectors += [vectors[0]] * 100 + [[0.0] * 5]
    rows = list(zip(rng.sample(range(-999, 999), len(vectors)), vectors))
    result_df = top_k_search.search(
        table(spark, rows[::3]), table(spark, rows), 5, block_size=64
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::3], rows, 5))


def test_stops_early_when_no_remaining_candidate_can_reach_top_k():
    rng = np.random.default_rng(1)
    candidates = rng.integers(0, 10, (1000, 3)).astype(float)
    candidates[[7, 500]] = [[900, 900, 0], [800, 800, 1]]
    top_indices, scores, depths = top_k_search.top_k_in_block(
        candidates, np.array([[1.0, 2, 1]]), 2
    )
    assert dict(zip(top_indices[0], scores[0])) == {7: 2700, 500: 2401}
    assert depths[0] <= len(candidates) / 20


def test_handles_invalid_short_and_duplicate_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [-1.0, 5.0, 9.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [-float("inf")]),
    ]
    input_df = table(
        spark, [*valid_rows, *invalid_rows, (None, [9.0]), valid_rows[0], (2, [2.0])]
    )
    assert_same_rows(
        top_k_search.search(input_df, input_df, 5),
        brute_force_top_k(valid_rows, valid_rows, 5),
    )
    self_match_df = top_k_search.search(
        table(spark, valid_rows[3:]), input_df, 1, skip_own_id=False
    )
    assert collect_rows(self_match_df) == [(4, 1, 4, 107)]


def test_quantise_rounds_down_at_any_magnitude(spark):
    input_df = table(spark, [(1, [0.999, -0.001, 0.5, 1e30])])
    quantised_df = input_df.select(top_k_search.quantise("embedding", 256))
    assert collect_rows(quantised_df) == [([255, -1, 128, 2.56e32],)]

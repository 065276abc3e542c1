"""Test exact deduplication against a brute-force reference."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallymart.llm.exact_dedup import exact_duplicates
from tallymart.sources.tables import literal_table
from tests.comparing import assert_same_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, with_conflicting_columns


def expected_dedup_rows(rows: list[tuple], choose) -> list[tuple]:
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    canonical_ids = {text: choose(ids) for text, ids in ids_by_text.items()}
    return [
        (doc_id, canonical_ids[text], len(ids), doc_id == canonical_ids[text])
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


@pytest.fixture(scope="module")
def rows():
    """Skewed rows: a third share one text. Two long texts differ only in the last character."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["hot"] * 700,
        *(f"text {rng.randrange(900)}" for _ in range(1400)),
    ]
    texts += ["x" * 10**6 + suffix for suffix in "aab"]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**6), 10**6), len(texts) - 2)]
    records = list(zip(ids, texts))
    return rng.sample(records, len(records)) + records[:40]


@pytest.mark.parametrize(
    ("keep", "choose", "parts"), [("smallest", min, 70), ("largest", max, 5)]
)
def test_merges_runs_for_any_partition_count(
    spark, as_if_large, rows, keep, choose, parts
):
    input_df = with_conflicting_columns(
        literal_table(spark, rows, "doc_id long, text string")
    )
    result_df = exact_duplicates(input_df.repartition(parts), keep, run_length=100)
    assert_same_rows(result_df.drop("digest"), expected_dedup_rows(rows, choose))


def test_distinguishes_texts_with_colliding_signatures(spark, rows):
    input_df = literal_table(spark, rows, "doc_id long, text string")
    result_df = exact_duplicates(
        input_df, sign=lambda text: F.unhex(F.hex(F.length(text)))
    )
    assert_same_rows(result_df.drop("digest"), expected_dedup_rows(rows, min))


def test_handles_normalised_text_and_null_ids_without_python_udfs(spark, capsys):
    input_rows = [(None, "a"), (4, "A"), (6, "a"), (None, "b"), (None, "B")]
    input_df = literal_table(spark, input_rows, "doc_id long, text string")
    result_df = exact_duplicates(input_df, text=F.lower("text"))
    expected = [(None, 4, 3, False), (4, 4, 3, True), (6, 4, 3, False)]
    expected += [(None, None, 2, True)] * 2
    assert_same_rows(result_df.drop("digest"), expected)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)

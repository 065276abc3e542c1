"""Test that sequence packing places each token exactly once, limits padding and balances costs."""

import os
import random
import zlib
from collections import Counter, defaultdict
from statistics import pstdev

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymart.llm import packing, queries
from tallymart.llm.corpus import PACKING_TOKENIZER, read_corpus_table, read_tokenizer
from tallymart.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import documents, generate_text, with_conflicting_columns


@pytest.fixture(scope="module")
def vocabulary():
    return read_tokenizer(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_contiguous_span_totals(spans) -> dict:
    """Sum the (key, start, length) spans per key, asserting that they are contiguous from 0."""
    totals = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == totals[key] and length > 0
        totals[key] += length
    return totals


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 32))
def test_balance_uses_minimum_number_of_sequences(lengths, capacity):
    pieces = list(packing.balance(lengths, capacity))
    doc_lengths = get_contiguous_span_totals(
        (p.document, p.start, p.length) for p in pieces
    )
    assert doc_lengths == dict(enumerate(lengths))
    sequence_lengths = get_contiguous_span_totals(
        (p.sequence, p.offset, p.length) for p in pieces
    )
    assert len(sequence_lengths) == -(-sum(lengths) // capacity)
    assert all(length <= capacity for length in sequence_lengths.values())


def test_balance_assigns_piece_by_lowest_cost_not_fewest_tokens():
    # After placing [6] and [4, 3], the second sequence has more tokens but costs less (32 vs 42).
    pieces = packing.balance([2, 3, 4, 6], capacity=10, attention_weight=1)
    assert [(p.length, p.sequence, p.offset) for p in pieces] == [
        (6, 0, 0),
        (4, 1, 0),
        (3, 1, 4),
        (2, 1, 7),
    ]


def test_balance_has_lower_cost_variance_than_concatenation():
    rng = random.Random(1)
    lengths = [min(1500, int(rng.lognormvariate(5, 1)) + 1) for _ in range(4000)]
    balanced_costs = Counter()
    concat_costs = Counter()
    position = 0
    for piece in packing.balance(lengths, 2048):
        balanced_costs[piece.sequence] += packing.piece_cost(piece.length)
    for length in lengths:
        while length:
            piece_length = min(length, 2048 - position % 2048)
            concat_costs[position // 2048] += packing.piece_cost(piece_length)
            position = position + piece_length
            length = length - piece_length
    assert pstdev(balanced_costs.values()) < 0.9 * pstdev(concat_costs.values())


@pytest.mark.parametrize("tables", ["small_tables", "awkward_corpus"])
def test_query_packs_each_reference_token_exactly_once(spark, request, ids_of, tables):
    data_dir = request.getfixturevalue(tables)
    docs_df = read_corpus_table(spark, data_dir, "documents")["doc_id", "text"]
    token_ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in collect_rows(docs_df)
    }
    pieces = queries.sequence_packing(spark, data_dir).collect()
    for piece in pieces:
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(token_ids)
    doc_lengths = get_contiguous_span_totals(
        (p.doc_id, p.start, p.length) for p in pieces
    )
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    sequence_lengths = get_contiguous_span_totals(
        (p.sequence_id, p.offset, p.length) for p in pieces
    )
    assert max(sequence_lengths.values()) <= 2048 and len(sequence_lengths) == -(
        -sum(doc_lengths.values()) // 2048
    )


def test_pools_are_independent_of_input_partitioning(spark, as_if_large, vocabulary):
    rng = random.Random(2)
    input_df = documents(
        spark, [generate_text(rng, rng.randrange(90)) for _ in range(300)]
    )
    options = {"end_id": 1, "capacity": 64, "pool_bytes": 5000}
    pieces_df = packing.pack(input_df, vocabulary, **options)
    assert (
        max(
            get_contiguous_span_totals(
                collect_rows(pieces_df["sequence_id", "offset", "length"])
            ).values()
        )
        == 64
    )
    repartitioned_df = with_conflicting_columns(input_df).repartition(7)
    assert_same_rows(
        packing.pack(repartitioned_df, vocabulary, **options), collect_rows(pieces_df)
    )


@pytest.mark.parametrize(
    ("partitions", "repeats", "shuffled"),
    [(8, "1", False), (1, "1", True), (24, "1", True), (8, "if(id < 100, 9, 1)", True)],
    ids=["even", "single", "tiny", "uneven"],
)
def test_skips_shuffle_only_for_large_balanced_partitions(
    spark, vocabulary, ids_of, capsys, partitions, repeats, shuffled
):
    text_expr = f"repeat(concat('text ', id, ' '), {repeats}) AS text"
    docs_df = spark.range(800, numPartitions=partitions).selectExpr(
        "id AS doc_id", text_expr
    )
    pieces_df = packing.pack(
        docs_df, vocabulary, end_id=1, capacity=16, pool_bytes=1000, in_place=True
    )
    pieces_df.explain()
    assert ("Exchange" in capsys.readouterr().out) == shuffled

    pieces = pieces_df.collect()
    token_ids_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        token_ids_by_doc[piece.doc_id] += np.frombuffer(
            piece.token_bytes, "<u4"
        ).tolist()
    assert token_ids_by_doc == {
        doc_id: ids_of(text) for doc_id, text in collect_rows(docs_df)
    }
    sequence_lengths = get_contiguous_span_totals(
        (p.sequence_id, p.offset, p.length) for p in pieces
    )
    assert max(sequence_lengths.values()) <= 16 and sum(
        sequence_lengths.values()
    ) > 0.93 * 16 * len(sequence_lengths)


def test_null_doc_ids_do_not_cause_partition_skew(spark, as_if_large, vocabulary):
    null_id_df = spark.range(800).selectExpr(
        "bigint(null) AS doc_id", "concat('text ', id) AS text"
    )
    pieces_df = packing.pack(
        null_id_df, vocabulary, end_id=1, capacity=64, pool_bytes=500
    )
    partition_counts = Counter(
        collect_rows(pieces_df.selectExpr("spark_partition_id()"))
    )
    assert max(partition_counts.values()) < partition_counts.total() / 4


def test_packs_oversized_pool_of_duplicate_rows_in_batches(spark, vocabulary, ids_of):
    duplicates_df = literal_table(
        spark, [(None, "one two three")] * 500, "doc_id long, text string"
    )
    pieces_df = packing.pack(
        duplicates_df, vocabulary, end_id=1, capacity=64, pool_bytes=500
    )
    sequence_lengths = get_contiguous_span_totals(
        collect_rows(pieces_df["sequence_id", "offset", "length"])
    )
    assert sum(sequence_lengths.values()) == 500 * len(ids_of("one two three"))


@pytest.mark.parametrize(
    ("texts", "padding"), [(["a b", "c d e"], 9), (["a b", "c d e f"], 0)]
)
def test_pads_sequences_unless_length_is_power_of_two(
    spark, vocabulary, ids_of, texts, padding
):
    pieces_df = packing.pack(documents(spark, texts), vocabulary, end_id=1, capacity=16)
    (sequence,) = packing.assemble_sequences(pieces_df, pad_id=7, capacity=16).collect()
    expected = ids_of(texts[1]) + ids_of(texts[0]) + [7] * padding
    assert np.frombuffer(sequence.token_bytes, "<u4").tolist() == expected
    assert sequence.piece_lengths == [len(ids_of(texts[1])), 3]

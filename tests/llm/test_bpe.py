"""Tests for BPE parity with the `tokenizers` library and for encode/decode round trips."""

import json
import os
import random
import string
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymart.llm import bpe
from tallymart.llm.corpus import read_tokenizer
from tallymart.llm.vocabulary import Vocabulary, parse_vocabulary
from tallymart.sources.tables import literal_table
from tests.comparing import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

VERBATIM = "byte_bpe_50k.json"
FOLDED = "word_bpe_49k.json"
FRAGMENTS = "' s t re ll 'S a aa = 1 23 ! .. <| <|endoftext|> </w>".split()
FRAGMENT_STRATEGY = st.sampled_from(
    [*FRAGMENTS, "  ", *" \n\t\xa0\u2000\x85\xc9\xbd\u0301\u0338\u1100\u1161"]
)
ALPHABETS = ["ab", "etaoinshr", "=-.*", "01", "\xc3\xc2", "\u4e00\u306e\u4eba"]

cached_tokenizer = cache(read_tokenizer)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def expected_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    return [
        library(name).encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [VERBATIM, FOLDED])
@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.one_of(st.text(), st.lists(FRAGMENT_STRATEGY).map("".join)), max_size=6
    )
)
def test_encode_matches_reference_for_arbitrary_texts(name, texts):
    encoded = bpe.encode_texts(pa.array(texts, pa.string()), cached_tokenizer(name))
    assert encoded.to_pylist() == expected_ids(name, texts)


@pytest.mark.parametrize("name", [VERBATIM, FOLDED])
def test_encodes_edge_case_duplicate_and_long_texts_without_truncation(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 450_000),
        *EDGE_CASE_TEXTS,
    ]
    encoded = bpe.encode(documents(spark, texts).coalesce(1), cached_tokenizer(name))
    assert [ids for (ids,) in collect_rows(encoded.select("ids"))] == expected_ids(
        name, texts
    )


@pytest.mark.parametrize("name", [VERBATIM, FOLDED])
@pytest.mark.parametrize("letters", ALPHABETS)
def test_encode_matches_reference_for_long_words_with_repeated_characters(
    name, letters
):
    rng = random.Random(letters)
    texts = [
        "".join(rng.choice(letters) * rng.choice(run_lengths) for _ in range(900))
        for run_lengths in ([1], [1, 2, 3], [1, 1, 2, 5, 33, 401])
        for _ in range(3)
    ]
    assert bpe.encode_texts(
        pa.array(texts), cached_tokenizer(name)
    ).to_pylist() == expected_ids(name, texts)


def test_long_word_needs_far_fewer_merge_passes_than_distinct_tokens(monkeypatch):
    word = "".join(random.Random(3).choices(string.ascii_letters, k=100_000))
    original_ranks, passes = Vocabulary.ranks, []
    monkeypatch.setattr(
        Vocabulary, "ranks", lambda *args: passes.append(1) or original_ranks(*args)
    )
    (ids,) = bpe.encode_texts(pa.array([word]), cached_tokenizer(VERBATIM)).to_pylist()
    assert [ids] == expected_ids(VERBATIM, [word])
    assert len(passes) < len(set(ids)) / 5


def test_decode_restores_text_and_preserves_other_columns(spark):
    input_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)).withColumn(
        "ids", F.lit(0)
    )
    decoded = bpe.decode(
        bpe.encode(input_df, cached_tokenizer(VERBATIM)), cached_tokenizer(VERBATIM)
    )
    assert collect_rows(decoded["decoded", "words"]) == [
        (text or "", "mine") for text in EDGE_CASE_TEXTS
    ]


def test_round_trip_returns_packed_ids_and_text(spark):
    result = bpe.round_trip(
        documents(spark, EDGE_CASE_TEXTS), cached_tokenizer(VERBATIM)
    )
    packed_ids = [
        np.array(ids, "<u4").tobytes()
        for ids in expected_ids(VERBATIM, EDGE_CASE_TEXTS)
    ]
    assert collect_rows(result["token_bytes", "decoded"]) == [
        (ids, text or "") for ids, text in zip(packed_ids, EDGE_CASE_TEXTS)
    ]


def test_decode_matches_reference_for_random_and_invalid_ids(spark):
    rng = random.Random(2)
    id_lists = [
        [rng.randrange(limit) for _ in range(9)]
        for limit in (256, 60_000)
        for _ in range(99)
    ]
    input_df = literal_table(
        spark, zip([*id_lists, None, [None, -1, 64]]), "ids array<int>"
    )
    decoded = [
        text
        for _, text in collect_rows(bpe.decode(input_df, cached_tokenizer(VERBATIM)))
    ]
    assert decoded == [
        *library(VERBATIM).decode_batch(id_lists, skip_special_tokens=False),
        "",
        "a",
    ]


def test_end_of_word_markers_decode_as_spaces(spark):
    result = bpe.round_trip(
        documents(spark, ["Hello,\nWorld"]), cached_tokenizer(FOLDED)
    )
    assert result.first()["decoded"] == "hello , world "


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], VERBATIM).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="supported kinds"):
        parse_vocabulary(json.dumps(config | {"normalizer": {"type": "NFKC"}}))
    config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="makes its parts"):
        parse_vocabulary(json.dumps(config))

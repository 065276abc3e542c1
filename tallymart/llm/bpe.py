"""Byte-level BPE encoding and decoding, using batched merges in NumPy.

A task splits a few megabytes of text into words and concatenates the symbols of the distinct words
into one array. Each pass looks up the ranks of adjacent pairs by binary search over the sorted pair
keys, and merges the lowest-ranked pair of every word at once. Very long words get multiple merges
per pass, wherever the pairs are too far apart to affect each other. No shuffle is needed.

All three operators preserve every row, including duplicates, and every column; an output column
replaces one of the same name. Nulls are treated as empty, texts are never truncated, and empty
input produces empty output.
"""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_by_weight,
)
from tallymart.llm.vocabulary import NO_MERGE, Vocabulary, normalise_utf8, word_offsets

_BYTES_PER_BATCH = 2 << 20

# The concatenated values of multiple texts, and their boundary offsets.
RaggedArray = tuple[np.ndarray, np.ndarray]


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, special_tokens)))
    text_bounds = zip(offsets[:-1], offsets[1:]) if special_tokens else ()
    spans = [
        match.span()
        for start, end in text_bounds
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def _min_rank_in_window(
    ranks: np.ndarray, word_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Return each pair's minimum rank over at least `radius` pairs on either side, within its word.

    No token is longer than `radius`, so any token competing for one of a pair's symbols must first
    be built by a merge in that window. A pair with the minimum rank is thus guaranteed to merge.
    """
    block_starts = run_starts(word_ids, np.arange(len(word_ids)) // radius)
    block_min = np.minimum.reduceat(ranks, block_starts)
    same_word = word_ids[block_starts[1:]] == word_ids[block_starts[:-1]]
    window_min = block_min.copy()
    np.minimum(window_min[1:], block_min[:-1], out=window_min[1:], where=same_word)
    np.minimum(window_min[:-1], block_min[1:], out=window_min[:-1], where=same_word)
    return np.repeat(window_min, np.diff(block_starts, append=len(word_ids)))


def _apply_merges(
    symbols: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges to concatenated words. Return the token ids and token count per word."""
    word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    # ranks[i] is the merge rank of symbols i and i + 1, so a word's last symbol has none.
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    ranks[np.cumsum(lengths) - 1] = NO_MERGE
    output_symbols, output_word_ids = [], []
    max_token_length = int(np.diff(vocabulary.token_offsets).max())
    while len(symbols):
        starts = run_starts(word_ids)
        sizes = np.diff(starts, append=len(word_ids))
        min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
        is_active = min_ranks != NO_MERGE
        output_symbols.append(symbols[~is_active])
        output_word_ids.append(word_ids[~is_active])

        if sizes.max() > 2 * max_token_length:
            min_ranks = _min_rank_in_window(ranks, word_ids, max_token_length)
        pair_idx = np.flatnonzero((ranks == min_ranks) & (min_ranks != NO_MERGE))
        # Overlapping pairs, as in "aaaa", merge left to right, taking every other pair in a chain.
        # If the start of a chain is deferred, the rest must be deferred too.
        chain_starts = run_starts(pair_idx - np.arange(len(pair_idx)))
        head_idx = np.repeat(
            pair_idx[chain_starts], np.diff(chain_starts, append=len(pair_idx))
        )
        pair_idx = pair_idx[
            ((pair_idx - head_idx) % 2 == 0) & (ranks[head_idx - 1] != ranks[head_idx])
        ]
        symbols[pair_idx] = vocabulary.merged_ids[ranks[pair_idx]]
        is_active[pair_idx + 1] = False
        ranks[pair_idx] = -1
        active_idx = np.flatnonzero(is_active)
        symbols = symbols[active_idx]
        word_ids = word_ids[active_idx]
        ranks = ranks[active_idx]

        merged_idx = np.flatnonzero(ranks < 0)
        ranks[merged_idx] = NO_MERGE
        stale_idx = np.concatenate(
            [merged_idx[merged_idx > 0] - 1, merged_idx[merged_idx < len(word_ids) - 1]]
        )
        stale_idx = stale_idx[word_ids[stale_idx] == word_ids[stale_idx + 1]]
        ranks[stale_idx] = vocabulary.ranks(symbols[stale_idx], symbols[stale_idx + 1])
    word_ids = np.concatenate(output_word_ids)
    return np.concatenate(output_symbols)[
        np.argsort(word_ids, kind="stable")
    ], np.bincount(word_ids)


def _encode_words(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> RaggedArray:
    symbols = vocabulary.byte_ids[data]
    if vocabulary.marks_word_ends:
        symbols[offsets[1:] - 1] = vocabulary.last_byte_ids[data[offsets[1:] - 1]]
    ids, counts = _apply_merges(symbols, np.diff(offsets), vocabulary)
    if vocabulary.marks_word_ends:
        is_word = data[offsets[:-1]] != ord(" ")
        ids = ids[np.repeat(is_word, counts)]
        counts = counts * is_word
    return ids, lengths_to_offsets(counts)


def _encode_in_parts(
    texts: RaggedArray,
    boundaries: np.ndarray,
    encode_parts: Callable[..., RaggedArray],
    vocabulary: Vocabulary,
) -> RaggedArray:
    """Split texts at `boundaries` and encode each distinct part only once."""
    data, offsets = texts
    parts = binary_array(data, boundaries).dictionary_encode()
    ids, id_offsets = encode_parts(*flatten_bytes(parts.dictionary), vocabulary)
    part_idx = parts.indices.to_numpy()
    lengths = np.diff(id_offsets)[part_idx]
    return (
        ids[concat_ranges(id_offsets[part_idx], lengths)],
        lengths_to_offsets(lengths)[boundaries.searchsorted(offsets)],
    )


def _encode_plain(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> RaggedArray:
    if vocabulary.marks_word_ends:
        data, offsets = normalise_utf8(data, offsets)
    boundaries = word_offsets(data, offsets, vocabulary)
    return _encode_in_parts((data, offsets), boundaries, _encode_words, vocabulary)


def _encode(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> RaggedArray:
    if not len(data):
        return np.zeros(0, np.int32), offsets
    special_spans = _find_special_token_spans(data, offsets, vocabulary)
    segment_offsets = np.union1d(offsets, special_spans)
    if vocabulary.marks_word_ends:
        # Normalisation is slow and never crosses a space, so apply it only to the distinct parts.
        is_boundary = np.append(data == ord(" "), True)
        is_boundary[segment_offsets] = True
        encoded = _encode_in_parts(
            (data, segment_offsets), is_boundary.nonzero()[0], _encode_plain, vocabulary
        )
    else:
        encoded = _encode_plain(data, segment_offsets, vocabulary)

    ids = encoded[0]
    starts = encoded[1][:-1].copy()
    lengths = np.diff(encoded[1])
    special_ids = [
        vocabulary.special_ids[data[start:end].tobytes()]
        for start, end in special_spans
    ]
    if special_ids:
        special_segments = segment_offsets.searchsorted(special_spans[:, 0])
        starts[special_segments], lengths[special_segments] = (
            len(ids) + np.arange(len(special_segments)),
            1,
        )
        ids = np.append(ids, np.array(special_ids, np.int32))[
            concat_ranges(starts, lengths)
        ]
    return ids, lengths_to_offsets(lengths)[segment_offsets.searchsorted(offsets)]


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode texts as lists of token ids. Intended for batches of a few megabytes inside a task."""
    ids, offsets = _encode(*flatten_bytes(texts), vocabulary)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def serialize_ids(id_lists: pa.ListArray) -> pa.Array:
    """Serialise each list from `encode_texts` as little-endian unsigned 32-bit integers."""
    ids = id_lists.values.to_numpy().astype("<u4")
    return binary_array(ids, id_lists.offsets.to_numpy()).cast(pa.binary())


def _encode_batches(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[pa.ListArray]:
    for batch in split_by_weight(np.diff(flatten_bytes(texts)[1]), _BYTES_PER_BATCH):
        yield encode_texts(texts[batch], vocabulary)


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    tokens = binary_array(vocabulary.token_data, vocabulary.token_offsets)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    data, offsets = flatten_bytes(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    texts = binary_array(
        data, offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0))]
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add an `ids` column. Special tokens in the text map to their ids; none are inserted."""

    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(_encode_batches(texts, vocabulary)))

    return documents.withColumn("ids", bpe_encode(F.make_valid_utf8(text_col)))


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Add a `decoded` column. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""

    @F.arrow_udf("string")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        batches = split_by_weight(
            id_lists.value_lengths().fill_null(0).to_numpy(), _BYTES_PER_BATCH
        )
        return pa.concat_arrays(
            [_decode(id_lists[batch], vocabulary) for batch in batches]
        )

    return encoded.withColumn("decoded", bpe_decode(ids_col))


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in the same task, to audit a corpus as it is tokenised.

    Adds `token_bytes` (the ids as little-endian unsigned 32-bit integers) and `decoded`.
    """

    @F.arrow_udf("struct<token_bytes: binary, decoded: string>")
    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        batches = []
        for id_lists in _encode_batches(texts, vocabulary):
            fields = [serialize_ids(id_lists), _decode(id_lists, vocabulary)]
            batches.append(
                pa.StructArray.from_arrays(fields, ["token_bytes", "decoded"])
            )
        return pa.concat_arrays(batches)

    with_struct = documents.withColumn(
        "decoded", bpe_round_trip(F.make_valid_utf8(text_col))
    )
    return with_struct.withColumns(
        {name: F.col("decoded")[name] for name in ("token_bytes", "decoded")}
    )

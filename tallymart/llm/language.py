"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent 1- to 3-grams of lower-cased words, each padded with a space on
both sides. A text is assigned the language whose profile has the smallest out-of-place distance.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_by_weight,
)
from tallymart.operators.ranking import top_k

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 2000
DOCUMENT_PROFILE_SIZE = 300
MIN_SCORE = 0.4
# Exceeds the number of written languages. Bounds the size of the profiles sent to every task.
MAX_LANGUAGES = 5000

_BYTES_PER_BATCH = 1 << 20
_MAX_BUFFERED_COUNTS = 1 << 20
# An n-gram's key is its bit-packed code points, so keys never collide.
_CODE_BITS = 21
_WORD_SEPARATOR = ord(" ")


@dataclass(frozen=True)
class Profiles:
    """The entries of all language profiles, sorted by n-gram key. `languages` is sorted too."""

    size: int
    languages: list[str]
    keys: np.ndarray
    language_of: np.ndarray
    ranks: np.ndarray


def _normalise_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate texts as lower-case code points, replacing non-word characters with spaces.

    Also return each text's offset and whether it contains a letter.
    """
    padded = "".join(f" {text} " for text in texts)
    codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    unique_codes = np.flatnonzero(np.bincount(codes))
    code_map = np.full(unique_codes[-1] + 1, _WORD_SEPARATOR, np.int32)
    is_letter = np.zeros(unique_codes[-1] + 1, bool)
    for code in unique_codes:
        category = unicodedata.category(chr(code))[0]
        if category in "LM":
            code_map[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"
    offsets = lengths_to_offsets([len(text) + 2 for text in texts])
    return (
        code_map[codes],
        offsets,
        np.logical_or.reduceat(is_letter[codes], offsets[:-1]),
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    if len(partial_counts) == 1:
        return partial_counts[0]
    keys, counts = map(np.concatenate, zip(*partial_counts))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts, len(keys)).astype(np.int64)


def _count_ngrams(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-gram keys of normalised text and their counts."""
    partial_counts = []
    for start in range(0, len(codes), _BYTES_PER_BATCH):
        unigrams = codes[start : start + _BYTES_PER_BATCH + 2].astype(np.int64)
        in_word = unigrams != _WORD_SEPARATOR
        bigrams = unigrams[:-1] << _CODE_BITS | unigrams[1:]
        trigrams = bigrams[:-1] << _CODE_BITS | unigrams[2:]
        candidates = (
            (unigrams, in_word),
            (bigrams, in_word[:-1] | in_word[1:]),
            (trigrams, in_word[1:-1]),
        )
        keys = [
            ngrams[:_BYTES_PER_BATCH][mask[:_BYTES_PER_BATCH]]
            for ngrams, mask in candidates
        ]
        partial_counts.append(np.unique(np.concatenate(keys), return_counts=True))
    return _merge_counts(partial_counts)


def _batch_slices(texts: pa.Array) -> Iterator[slice]:
    return split_by_weight(np.diff(flatten_bytes(texts)[1]), _BYTES_PER_BATCH)


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language, flushing partial counts when the buffer is full."""
    partial_counts = defaultdict(list)
    num_buffered = 0

    def flush() -> Iterator[pa.RecordBatch]:
        while partial_counts:
            language, parts = partial_counts.popitem()
            keys, counts = _merge_counts(parts)
            labels = pa.repeat(language, len(keys))
            yield pa.record_batch({"language": labels, "key": keys, "count": counts})

    for batch in batches:
        for batch_slice in _batch_slices(batch["text"]):
            texts = defaultdict(list)
            for language, text in zip(*batch[batch_slice].to_pydict().values()):
                texts[language].append(text)
            for language in texts:
                partial_counts[language].append(
                    _count_ngrams(_normalise_texts(texts[language])[0])
                )
                num_buffered += len(partial_counts[language][-1][0])
            if num_buffered > _MAX_BUFFERED_COUNTS:
                yield from flush()
                num_buffered = 0
    yield from flush()


def learn_profiles(
    labelled_df: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    size: int = LANGUAGE_PROFILE_SIZE,
) -> Profiles:
    """Rank each language's n-grams by frequency across all of its texts, without truncation.

    Rows with a null text or label are ignored, and duplicate rows are each counted. Frequency ties
    are broken by n-gram length, then by code point. Empty input produces no profiles.
    """
    counts_df = (
        labelled_df.select(F.col(label_col).cast("string"), F.make_valid_utf8(text_col))
        .toDF("language", "text")
        .dropna()
        .mapInArrow(_count_ngrams_by_language, "language string, key long, count long")
        .groupBy("language", "key")
        .agg(F.sum("count").alias("count"))
    )
    ranked_df = top_k(counts_df, ["language"], [F.desc("count"), "key"], size).drop(
        "count"
    )
    entries = ranked_df.limit(MAX_LANGUAGES * size + 1).toArrow().sort_by("key")
    languages = sorted(entries["language"].unique().to_pylist())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_col} has over {MAX_LANGUAGES} values, so it can't hold languages"
        )
    index = {language: i for i, language in enumerate(languages)}
    return Profiles(
        size=size,
        languages=languages,
        keys=entries["key"].to_numpy(),
        language_of=np.array(
            [index[name] for name in entries["language"].to_pylist()], np.int16
        ),
        ranks=entries["sort_order"].to_numpy() - 1,
    )


def _nearest_language(
    codes: np.ndarray, profiles: Profiles, size: int
) -> tuple[str, float]:
    keys, counts = _count_ngrams(codes)
    top_keys = keys[np.argsort(-counts, kind="stable")[: min(size, profiles.size)]]
    starts = np.searchsorted(profiles.keys, top_keys)
    match_counts = np.searchsorted(profiles.keys, top_keys, "right") - starts
    entries = concat_ranges(starts, match_counts)
    rank_distances = np.abs(
        profiles.ranks[entries] - np.repeat(np.arange(len(top_keys)), match_counts)
    )
    # An n-gram missing from a profile gets the maximum distance, which is the profile size.
    similarities = np.bincount(
        profiles.language_of[entries],
        profiles.size - rank_distances,
        len(profiles.languages),
    )
    return profiles.languages[similarities.argmax()], similarities.max() / (
        len(top_keys) * profiles.size
    )


def predict_language(
    text_col: Column | str, profiles: Profiles, size: int = DOCUMENT_PROFILE_SIZE
) -> Column:
    """Return a struct of `lang_pred` and `score`, based on the full text's top `size` n-grams.

    The score is 1 minus the out-of-place distance as a fraction of the maximum possible distance.
    Ties resolve to the first language by name. Returns `und` and 0 if the text is null or has no
    letters, or if there are no profiles.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def nearest_language(texts: pa.Array) -> pa.Array:
        predictions = []
        for batch_slice in _batch_slices(texts):
            codes, offsets, letter_flags = _normalise_texts(
                texts[batch_slice].fill_null("").to_pylist()
            )
            for start, end, has_letter in zip(offsets, offsets[1:], letter_flags):
                if has_letter and profiles.languages:
                    predictions.append(
                        _nearest_language(codes[start:end], profiles, size)
                    )
                else:
                    predictions.append((UNDETERMINED, 0.0))
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return nearest_language(F.make_valid_utf8(text_col))


def identify(
    documents_df: DataFrame, profiles: Profiles, text_col: str = "text"
) -> DataFrame:
    """Add or replace the `lang_pred` and `score` columns using `predict_language`."""
    predicted_df = documents_df.withColumn(
        "lang_pred", predict_language(text_col, profiles)
    )
    return predicted_df.withColumns(
        {name: F.col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def filter_identified(
    documents_df: DataFrame,
    profiles: Profiles,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows, unchanged, whose text scores above `min_score` for any learned language.

    If there are no profiles to score against, only texts without any letters are dropped.
    """
    if not profiles.languages:
        return documents_df.filter(F.col(text_col).rlike(r"\p{L}"))
    return documents_df.filter(
        predict_language(text_col, profiles)["score"] > min_score
    )

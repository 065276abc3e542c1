"""Bitmap-encoded sets of order ids or feed sequence numbers.

Both are issued sequentially, so a set compresses up to 64-fold as a bitmap and usually falls within
a few ranges.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.joins import skew_safe_join, with_size_stats
from tallymart.sources.scratch import stage

WORD = "_word"

_MAX_SPANS = 4096
# A predicate with many more ranges is too large for the JVM to compile, and runs ten times slower.
_MAX_PUSHDOWN_RANGES = 12
# Each range adds per-row cost, so only skip gaps that span several pages and a large share of ids.
_MIN_SKIP_GAP = 1024
_MIN_SKIP_FRACTION = 0.1


def word_index(key: str) -> Column:
    """Return the index of the 64-bit bitmap word that contains the id."""
    return F.shiftright(key, 6).alias(WORD)


def bitmask_agg(key: str) -> Column:
    """Aggregate the ids in one word into a bitmask, with one bit set per id."""
    return F.expr(f"bit_or(shiftleft(1L, int({key} & 63)))")


def build_bitmap(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Build a bitmap with one row per word and a bit set in `_bits` for each id."""
    return (
        df.groupBy(word_index(key))
        .agg(bitmask_agg(key).alias("_bits"))
        .dropna(subset=WORD)
    )


def merge_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Merge the rows of several bitmaps with a bitwise OR per word."""
    return bitmaps.groupBy(WORD).agg(F.bit_or("_bits").alias("_bits"))


def _word_ranges(bitmap: DataFrame) -> list[tuple[int, int]]:
    """Return a few inclusive ranges covering the bitmap's words, excluding the widest gaps."""
    for shift in range(10, 64, 8):
        spans_df = bitmap.groupBy(F.shiftright(WORD, shift)).agg(
            F.min(WORD), F.max(WORD)
        )
        spans = sorted(span[1:] for span in spans_df.take(_MAX_SPANS + 1))
        if len(spans) <= _MAX_SPANS:
            break
    if not spans:
        return []
    bounds = [spans[0][0], spans[-1][1]]
    covered_width = bounds[1] - bounds[0]
    gaps = [
        (start - prev_end, prev_end, start)
        for (_, prev_end), (start, _) in pairwise(spans)
    ]
    for width, *gap in sorted(gaps, reverse=True)[: _MAX_PUSHDOWN_RANGES - 1]:
        if width > max(_MIN_SKIP_GAP, covered_width * _MIN_SKIP_FRACTION):
            bounds = sorted(bounds + gap)
            covered_width = covered_width - width
    return list(zip(bounds[::2], bounds[1::2]))


def prune_by_id_ranges(df: DataFrame, bitmap: DataFrame, key: str) -> DataFrame:
    """Filter to a few ranges covering the bitmap's ids, or its word indexes if `key` is `WORD`.

    The bounds are literals, so predicate pushdown can skip the pages in between in sorted files.
    """
    keys_per_word = 1 if key == WORD else 64
    predicates = (
        f"{key} >= {first * keys_per_word}L AND {key} <= {(last + 1) * keys_per_word - 1}L"
        for first, last in _word_ranges(bitmap)
    )
    return df.filter(" OR ".join(predicates) or "false")


def _flag_bitmap_matches(
    df: DataFrame, bitmap: DataFrame, key: str, how: str
) -> DataFrame:
    joined = skew_safe_join(df.withColumn(WORD, word_index(key)), bitmap, [WORD], how)
    return joined.withColumn("_listed", F.expr(f"getbit(_bits, int({key} & 63)) <=> 1"))


def semi_join_bitmap(df: DataFrame, bitmap: DataFrame, key: str) -> DataFrame:
    """Return the rows whose id is in a staged bitmap.

    `prune_by_id_ranges` limits the scan to ranges covering those ids. A bitmap of even many
    millions of ids is small enough to broadcast, which avoids shuffling `df`.
    """
    flagged = _flag_bitmap_matches(
        prune_by_id_ranges(df, bitmap, key), bitmap, key, "inner"
    )
    return flagged.filter("_listed").select(*df.columns)


def semi_join_batch(
    df: DataFrame, batch: DataFrame, key: str = "order_id"
) -> DataFrame:
    """Return the rows whose id occurs in the batch."""
    return semi_join_bitmap(df, stage(build_bitmap(batch, key)), key)


def anti_join_bitmap(df: DataFrame, bitmap: DataFrame, key: str) -> DataFrame:
    """Return the rows whose id is not in the bitmap."""
    return (
        _flag_bitmap_matches(df, with_size_stats(bitmap), key, "left")
        .filter("NOT _listed")
        .select(*df.columns)
    )


def find_id_runs(orders: DataFrame) -> DataFrame:
    """Find runs of consecutive order ids, `first` to `last`, split at 64-id word boundaries."""

    def decode_ids(mask: str) -> Column:
        bit_positions = f"filter(sequence(0, 63), place -> getbit({mask}, place) = 1)"
        return F.expr(f"transform({bit_positions}, place -> _word * 64 + place)")

    run_starts = decode_ids("_bits & ~shiftleft(_bits, 1)").alias("first")
    run_ends = decode_ids("_bits & ~shiftrightunsigned(_bits, 1)").alias("last")
    return build_bitmap(orders).select(F.inline(F.arrays_zip(run_starts, run_ends)))

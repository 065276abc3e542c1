"""Near-duplicate detection with SimHash (Charikar, 2002), using bit-sliced comparison.

Fingerprints within Hamming distance r match exactly on at least one of any r + 1 disjoint bands, so
only those that share a band are compared. Oversized buckets are split recursively in the same way,
using the bits not yet in their mask. No edge is missed, and no task holds more than `bucket_size`
fingerprints from one bucket, regardless of the size of the corpus or of a near-duplicate cluster.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.functions.constants import constant
from tallymart.llm.arrays import run_starts
from tallymart.llm.bit_slices import cluster, unpack_bits
from tallymart.llm.components import component_roots
from tallymart.operators.joins import skew_safe_join
from tallymart.sources.scratch import discard, stage, stage_with_cleanup

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
BUCKET_SIZE = 4096

_BITS = 64
_SHINGLES_PER_BATCH = 1 << 15


def _to_signed(bits: int) -> int:
    return bits - (bits >> (_BITS - 1) << _BITS)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_hashes = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += unpack_bits(batch).sum(axis=0, dtype=np.uint16)
        num_hashes += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_hashes, bitorder="little"),
        "little",
        signed=True,
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a long: the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count each
    time. A text with fewer than `shingle_words` words is one shingle, and a null or blank text
    returns zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprint(t.as_py() or b"", shingle_words) for t in texts), pa.int64()
        )

    return simhash(F.coalesce(text, F.lit("")).cast("binary"))


def _refine_mask(mask: int, num_bands: int) -> list[int]:
    """Split the unset bits of `mask` into bands, and return `mask` combined with each band."""
    unset_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
    return [
        mask | _to_signed(sum(unset_bits[band::num_bands])) for band in range(num_bands)
    ]


def assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Assign distinct fingerprints to bounded (`mask`, `bits`) buckets. Near duplicates share one."""
    completed, pending, masks = (
        [],
        fingerprints.withColumn("mask", F.lit(0).cast("long")),
        {0},
    )
    while True:
        refinements = {mask: _refine_mask(mask, max_distance + 1) for mask in masks}
        child_masks = constant(refinements, "map<string, array<long>>")[
            F.col("mask").cast("string")
        ]
        bucketed = pending.select(
            "fingerprint", F.explode_outer(child_masks).alias("mask")
        )
        bucketed = bucketed.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_counts = bucketed.groupBy("mask", "bits").count()
        oversized = stage(bucket_counts.filter(F.col("count") > bucket_size))
        masks = {mask for (mask,) in oversized.select("mask").distinct().collect()}
        if not masks:
            return reduce(DataFrame.unionByName, completed, bucketed)
        flagged = stage(skew_safe_join(bucketed, oversized, ["mask", "bits"], "left"))
        completed.append(flagged.filter(F.col("count").isNull()).drop("count"))
        pending = (
            flagged.filter(F.col("count").isNotNull())
            .select("fingerprint", "mask")
            .distinct()
        )


def _rebatch_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Align sorted batches to bucket boundaries, yielding fingerprints and bucket start offsets."""
    buffer = np.zeros((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        starts = run_starts(buffer[0], buffer[1])
        if len(starts) > 1:
            yield buffer[2, : starts[-1]], starts[:-1]
            buffer = buffer[:, starts[-1] :]
    if buffer.size:
        yield buffer[2], np.zeros(1, np.int64)


def spanning_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges between `fingerprint` values that span each near-duplicate component.

    Each bucket emits at most one edge per member instead of all matching pairs.
    """
    if bucket_size < 2 ** (max_distance + 1):
        raise ValueError("bucket_size must be at least 2 ** (max_distance + 1)")

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, starts in _rebatch_by_bucket(batches):
            roots = members[cluster(members.astype(np.uint64), starts, max_distance)]
            is_non_root = roots != members
            yield pa.record_batch(
                {"member": members[is_non_root], "root": roots[is_non_root]}
            )

    distinct_fingerprints = stage(fingerprints.select("fingerprint").distinct())
    sort_cols = ["mask", "bits", "fingerprint"]
    return (
        assign_buckets(distinct_fingerprints, max_distance, bucket_size)
        .select(sort_cols)
        .repartition("mask", "bits")
        .sortWithinPartitions(sort_cols)
        .mapInArrow(build_edges, "member long, root long")
    )


def assign_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the connected component's smallest id."""

    def with_roots() -> DataFrame:
        roots = component_roots(spanning_links(fingerprints, max_distance, bucket_size))
        joined = skew_safe_join(
            fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
        )
        return joined.withColumn("root", F.coalesce("root", "fingerprint"))

    members = stage_with_cleanup(fingerprints.sparkSession, with_roots)
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    min_ids = stage(groups.filter(F.col("size") > 1).drop("size"))
    return skew_safe_join(members, min_ids, ["root"], "left").select(
        "doc_id", "fingerprint", F.coalesce("first", "doc_id").alias("component_id")
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, the `fingerprint` of its full text, and its `component_id`.

    `component_id` is the smallest id reachable through fingerprints at most `max_distance` bits
    apart. Null and empty texts have fingerprint zero and are matched as usual. Duplicate rows are
    preserved. `component_id` is null only if every id in the component is null. Other columns are
    ignored, and empty input returns no rows.
    """
    columns = F.col(doc_id).alias("doc_id"), fingerprint(text, shingle_words).alias(
        "fingerprint"
    )
    fingerprints = stage(documents.select(*columns))
    components = assign_components(fingerprints, max_distance)
    discard(fingerprints)
    return components


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each `near_duplicates` component, unchanged.

    Null ids sort last. Rows with the same id are distinguished by a hash of their text, and exact
    duplicates are reduced to one row.
    """
    key_cols = {
        "no_id": F.isnull(doc_id),
        "id": F.nvl(doc_id, F.lit(0)),
        "hash": F.xxhash64(text),
    }
    # Wrap the input columns in a struct to avoid name collisions with internal columns.
    wrapped = documents.select(*key_cols.values(), F.struct("*")).toDF(*key_cols, "row")
    texts = wrapped.select(F.struct(*key_cols), F.col("row")[text]).toDF(
        "doc_id", "text"
    )
    components = near_duplicates(texts, shingle_words, max_distance)
    retained_keys = stage(components.filter("doc_id = component_id").select("doc_id.*"))
    row_num = F.row_number().over(Window.partitionBy(*key_cols).orderBy("id"))
    deduplicated = wrapped.withColumn("place", row_num).filter(F.col("place") == 1)
    return deduplicated.join(retained_keys, list(key_cols), "left_semi").select("row.*")

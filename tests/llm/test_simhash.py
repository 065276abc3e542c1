"""Test SimHash, bit-sliced Hamming distances and connected components against brute force."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallymart.llm import bit_slices, queries, simhash
from tallymart.llm.components import component_roots
from tallymart.llm.corpus import read_corpus_table
from tallymart.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import generate_text, with_conflicting_columns


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def label_connected_components(fingerprints: list[int], radius: int) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    labels = np.arange(len(fingerprints))
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    while (
        (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    return labels.tolist()


def generate_near_duplicate_fingerprints(
    rng: random.Random, count: int, num_seeds: int, bits: int = 64
) -> list[int]:
    """Extend random seed fingerprints by flipping up to five of an earlier one's lowest `bits`."""
    values = [rng.getrandbits(64) for _ in range(num_seeds)]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(bits), rng.randint(0, 5)))
        values.append(rng.choice(values) ^ flip_mask)
    return rng.sample(values, count)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_corpus"])
def test_query_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    docs_df = read_corpus_table(spark, data_dir, "documents")
    ids, texts = zip(*sorted(collect_rows(docs_df["doc_id", "text"])))
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = [
        ids[root_index] for root_index in label_connected_components(fingerprints, 3)
    ]
    expected = zip(ids, (f"{value:016x}" for value in fingerprints), component_ids)
    assert_same_rows(queries.simhash_near_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_slices_cluster_only_within_buckets(radius):
    rng = random.Random(radius)
    values = generate_near_duplicate_fingerprints(rng, 2400, 5)
    bucket_starts = [0, 1, 2, 63, 64, 128, 129, 400]
    expected = [
        start + root_index
        for start, end in zip(bucket_starts, [*bucket_starts[1:], len(values)])
        for root_index in label_connected_components(values[start:end], radius)
    ]
    roots = bit_slices.cluster(
        np.array(values, np.uint64), np.array(bucket_starts), radius
    )
    assert roots.tolist() == expected


def test_splits_oversized_buckets_without_losing_edges(spark, as_if_large, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(1)
    values = (
        generate_near_duplicate_fingerprints(rng, 500, 2, bits=30)
        + generate_near_duplicate_fingerprints(rng, 300, 30)
        + [0, 2**64 - 1] * 200
    )
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = literal_table(
        spark, enumerate(signed_values), "doc_id long, fingerprint long"
    )
    components_df = simhash.assign_components(fingerprints_df, 3, bucket_size=16)
    assert_same_rows(
        components_df["doc_id", "component_id"],
        enumerate(label_connected_components(values, 3)),
    )

    buckets_df = simhash.assign_buckets(
        fingerprints_df.select("fingerprint").distinct(), 3, 16
    )
    assert (
        buckets_df.groupBy("mask", "bits").count().agg(F.max("count")).first()[0] <= 16
    )
    assert buckets_df.select("mask").distinct().count() > 4


def test_finds_connected_components_of_chains_stars_and_cycles(spark):
    cycle_nodes = random.Random(2).sample(range(1000, 1100), 100)
    edges = [
        *zip(range(100), range(1, 101)),
        *zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]),
    ]
    edges += [(-1, leaf) for leaf in range(-300, 0)] * 2
    expected = [(node, 0) for node in range(1, 101)] + [
        (n, 1000) for n in range(1001, 1100)
    ]
    expected += [(node, -300) for node in range(-299, 0)]
    assert_same_rows(
        component_roots(literal_table(spark, edges, "a long, b long")), expected
    )


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 5000)
    short_text = generate_text(rng, 50)
    unique_text = generate_text(rng, 50)
    rows = [
        (5, long_text),
        (3, long_text.upper() + " fin"),
        (9, long_text),
        (7, short_text),
        (7, short_text),
    ]
    rows += [(None, short_text), (None, unique_text), (2, None), (4, " ")]
    input_df = with_conflicting_columns(
        literal_table(spark, rows, "doc_id long, text string")
    )
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df["doc_id", "text"],
        [rows[1], rows[3], (None, unique_text), (2, None)],
    )

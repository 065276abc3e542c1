"""Exact deduplication by a tree merge of sorted digest runs, using only Spark SQL functions.

The input partitions are the leaves of a binomial tree. Each sorts its digests into runs, one per
slice of the digest space. At every level a node merges its own run with those of its children and
keeps one entry per text: the smallest id and the number of copies. There are enough slices to keep
runs short even at the root, and a text takes one entry regardless of its number of duplicates.

Entries merge only if digest, length and a second hash all match. Finally, the texts in each group
are compared byte for byte, so texts without duplicates are rarely shuffled.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymart.operators.id_sets import WORD, build_bitmap, word_index
from tallymart.operators.joins import skew_safe_join
from tallymart.quality.constraints import repeated_keys
from tallymart.sources.scratch import stage

RUN_LENGTH = 2048

# Additional partitions share leaves, which bounds the tree depth regardless of corpus size.
_LEAVES = 64
# Each shuffle combines two binomial exchanges into a four-way merge.
_EXCHANGES_PER_LEVEL = 2
_SHA256_BYTES = 32
# Maximum rows (two longs each) in the broadcast bitmap that prefilters duplicate candidates.
_BITMAP_WORDS = 1 << 21


def signature(text: Column) -> Column:
    """Return a text's SHA-256 digest, followed by its length and XXH64 hash to verify matches."""
    checks = (
        F.lpad(F.hex(check), 16, "0")
        for check in (F.octet_length(text), F.xxhash64(text))
    )
    return F.unhex(F.concat(F.sha2(text, 256), *checks))


def _leaf_runs(entries: DataFrame, slices: int) -> DataFrame:
    return (
        entries.groupBy("node", "signature")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"))
        .groupBy(F.pmod(F.xxhash64("signature"), F.lit(slices)).alias("slice"), "node")
        .agg(
            F.sort_array(F.collect_list(F.struct("signature", "key", "copies"))).alias(
                "run"
            )
        )
    )


def _merge_level(runs: DataFrame, num_exchanges: int) -> DataFrame:
    """Merge runs at the parent node, found by clearing a node id's lowest `num_exchanges` bits."""
    parent_node = F.shiftleft(F.shiftright("node", num_exchanges), num_exchanges)
    merged_runs = runs.groupBy("slice", parent_node.alias("node")).agg(
        F.sort_array(F.flatten(F.collect_list("run"))).alias("run")
    )
    run, starts = F.col("run"), F.col("starts")

    def is_group_start(i: Column) -> Column:
        return ~run[i]["signature"].eqNullSafe(F.get(run, i - 1)["signature"])

    def merge_group(start: Column, i: Column) -> Column:
        group = F.slice(
            run, start + 1, F.coalesce(F.get(starts, i + 1), F.size(run)) - start
        )
        return F.struct(
            run[start]["signature"].alias("signature"),
            F.array_min(group["key"]).alias("key"),
            F.aggregate(
                group["copies"], F.lit(0).cast("long"), lambda acc, x: acc + x
            ).alias("copies"),
        )

    positions = F.sequence(F.lit(0), F.size(run) - 1)
    return merged_runs.withColumn("starts", F.filter(positions, is_group_start)).select(
        "slice", "node", F.transform(starts, merge_group).alias("run")
    )


def _find_duplicate_groups(entries: DataFrame, run_length: int) -> DataFrame:
    """Return each duplicated `signature` with its smallest key (`keep`) and count (`copies`)."""
    row_count, max_leaf = entries.agg(F.count("*"), F.max("node")).first()
    runs = _leaf_runs(entries, slices=max(1, math.ceil(row_count / run_length)))
    depth = (max_leaf or 1).bit_length()
    for completed_exchanges in range(0, depth, _EXCHANGES_PER_LEVEL):
        runs = _merge_level(runs, completed_exchanges + _EXCHANGES_PER_LEVEL)
    groups = runs.select(F.inline_outer("run")).filter(F.col("copies") > 1)
    return groups.withColumnRenamed("key", "keep")


def _find_collisions(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the signatures shared by more than one distinct text.

    Texts are prefiltered with a bitmap of hashed signatures. It has no false negatives. False
    positives increase as it fills up, which costs time but does not affect the result.
    """
    slot = F.pmod(F.xxhash64("signature"), F.lit(64 * _BITMAP_WORDS)).alias("slot")
    bitmap = F.broadcast(build_bitmap(groups.select(slot), "slot"))
    joined = texts.select("*", slot).select("*", word_index("slot")).join(bitmap, WORD)
    candidates = joined.filter("getbit(_bits, int(slot & 63)) = 1").select(
        "signature", "text"
    )
    return repeated_keys(candidates.distinct(), ["signature"]).select("signature")


def _assign_groups(df: DataFrame, groups: DataFrame, join_key: str) -> DataFrame:
    return skew_safe_join(df, groups, [join_key], "left").select(
        "signature",
        "key",
        F.coalesce("keep", "key").alias("keep"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def _resolve_collisions(
    members: DataFrame, texts: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Regroup rows with colliding signatures by their full text."""
    colliding = stage(skew_safe_join(texts, collisions, ["signature"]))
    text_groups = colliding.groupBy("text").agg(
        F.min("key").alias("keep"), F.count("*").alias("copies")
    )
    flagged = skew_safe_join(
        members, collisions.withColumn("collides", F.lit(True)), ["signature"], "left"
    )
    non_colliding = flagged.filter(F.isnull("collides")).drop("collides")
    return non_colliding.unionByName(
        _assign_groups(colliding, stage(text_groups), "text")
    )


def exact_duplicates(
    documents: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text: Column | str = "text",
    run_length: int = RUN_LENGTH,
    sign: Callable[[Column], Column] = signature,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the text's binary `digest` for each row.

    Among duplicates, the row with the "smallest" or "largest" integer id is kept. Pass an
    expression as `text` to normalise first. Full texts are compared, with nulls treated as empty.
    Repeated rows are each returned and counted, with the same result. A null id is kept only if
    its group has no non-null id. Other columns are ignored, and empty input produces no rows.
    """
    # Bitwise NOT reverses integer order without overflow and is its own inverse.
    to_sort_key = {"smallest": lambda value: value, "largest": F.bitwise_not}.get(keep)
    if to_sort_key is None:
        raise ValueError(f'keep must be "smallest" or "largest", not {keep!r}')
    texts = documents.select(
        to_sort_key(F.col(id_col)).alias("key"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).withColumn("signature", sign(F.col("text")))

    entries = stage(
        texts.drop("text").withColumn("node", F.spark_partition_id() % _LEAVES)
    )
    groups = stage(_find_duplicate_groups(entries, run_length))
    members = _assign_groups(entries, groups, "signature")
    collisions = stage(_find_collisions(texts, groups))
    if not collisions.isEmpty():
        members = _resolve_collisions(members, texts, collisions)
    return members.select(
        to_sort_key(F.col("key")).alias("doc_id"),
        to_sort_key(F.col("keep")).alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("key").eqNullSafe(F.col("keep")).alias("kept"),
        F.substring("signature", 1, _SHA256_BYTES).alias("digest"),
    )

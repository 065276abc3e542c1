"""Sequence packing: pack documents into full training sequences with balanced compute cost.

With attention restricted to each piece, a piece of n tokens costs n + w * n * n. Documents are
packed in pools of a few hundred sequences. Each pool allocates the minimum number of sequences for
its tokens and assigns pieces, longest first, to the lowest-cost sequence with enough free capacity.

Pools are assigned by hashing id and text, which takes one shuffle and makes the result independent
of the input partitioning. Alternatively, pools are built from input partitions without a shuffle.
"""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymart.llm.arrays import to_record_batches, rows
from tallymart.llm.bpe import encode_texts, serialize_ids
from tallymart.llm.vocabulary import Vocabulary

SEQUENCE_LENGTH = 2048
POOL_BYTES = 4 << 20
# A transformer of width d needs about 24 d^2 operations per token, and 4 d per pair of tokens.
ATTENTION_WEIGHT = 1 / (6 * 1024)

_ID_BYTES = 4
_POOLS_PER_TASK = 128
# Maximum partition size for a single task, in bytes and as a fraction of all text.
_LARGEST_PARTITION = 1 << 30
_LARGEST_SHARE = 1 / 6
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "cost": pa.float64(),
        "token_bytes": pa.binary(),
    }
)


class Placement(NamedTuple):
    """A span of `length` tokens from `start` in a document, placed at `offset` in a sequence."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def piece_cost(length: int, attention_weight: float = ATTENTION_WEIGHT) -> float:
    """Return a piece's training cost, in units of one token's cost without attention."""
    return length + attention_weight * length * length


def balance(
    lengths: Sequence[int], capacity: int, attention_weight: float = ATTENTION_WEIGHT
) -> Iterator[Placement]:
    """Pack one pool's documents into the minimum number of sequences, balancing their cost.

    A piece is split only if it fits in no sequence: it fills the one with the most free capacity,
    and the remainder is requeued. Ties are broken by lowest document and sequence index.
    """
    pending = [
        (-length, doc_idx, 0) for doc_idx, length in enumerate(lengths) if length
    ]
    heapq.heapify(pending)
    # Pieces are processed longest first, so a sequence that fits one also fits any later piece.
    candidates_by_cost = []
    by_free_space = [
        (-capacity, 0.0, seq_idx) for seq_idx in range(-(-sum(lengths) // capacity))
    ]
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        while by_free_space and by_free_space[0][0] <= neg_length:
            neg_free_space, cost, seq_idx = heapq.heappop(by_free_space)
            heapq.heappush(candidates_by_cost, (cost, seq_idx, neg_free_space))
        if candidates_by_cost:
            cost, seq_idx, neg_free_space = heapq.heappop(candidates_by_cost)
        else:
            neg_free_space, cost, seq_idx = heapq.heappop(by_free_space)
        length = -max(neg_length, neg_free_space)
        yield Placement(doc_idx, start, length, seq_idx, capacity + neg_free_space)
        if neg_length + length:
            heapq.heappush(pending, (neg_length + length, doc_idx, start + length))
        if neg_free_space + length:
            cost += piece_cost(length, attention_weight)
            heapq.heappush(by_free_space, (neg_free_space + length, cost, seq_idx))


def _split_into_batches(
    documents: Iterable[tuple], target_bytes: int
) -> Iterator[list[tuple]]:
    """Split a partition or oversized pool into batches to limit a task's memory use."""
    batch, batch_bytes = [], 0
    for document in documents:
        batch.append(document)
        batch_bytes += len(document[-1]) + _ID_BYTES
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _assign_pools(
    texts: DataFrame, pool_bytes: int, in_place: bool
) -> tuple[DataFrame, int, int]:
    """Return texts with `pool` prepended, an exclusive bound on pool ids, and bytes per batch."""
    partition_id = F.spark_partition_id().alias("pool")
    row_bytes = F.length("text") + _ID_BYTES
    unshuffled = texts.select(partition_id, "*")
    sizes = unshuffled.groupBy("pool").agg(F.sum(row_bytes).alias("size"))
    num_partitions, total_bytes, max_bytes = sizes.agg(
        F.count("*"), F.sum("size"), F.max("size")
    ).first()
    if in_place and num_partitions:
        is_large_enough = total_bytes / num_partitions >= pool_bytes / 2
        if is_large_enough and max_bytes <= min(
            _LARGEST_PARTITION, _LARGEST_SHARE * total_bytes
        ):
            return unshuffled, 1 << 31, pool_bytes

    num_pools = math.ceil((total_bytes or 1) / pool_bytes)
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = max(
        min(shuffle_partitions, num_pools), math.ceil(num_pools / _POOLS_PER_TASK)
    )
    pooled = texts.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_pools)).alias("pool"), "*"
    )
    return (
        pooled.repartitionById(num_tasks, (F.col("pool") % num_tasks).cast("int")),
        num_pools,
        2 * pool_bytes,
    )


def pack(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    attention_weight: float = ATTENTION_WEIGHT,
    pool_bytes: int = POOL_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
    in_place: bool = False,
) -> DataFrame:
    """Tokenize each text in full, append `end_id`, and return one row per packed piece.

    Each row has the piece's `doc_id`, its `start` and `length` within the document's `doc_tokens`
    tokens, its `sequence_id` and `offset` in that sequence, its `cost`, and its token ids in
    `token_bytes` as little-endian unsigned 32-bit integers. Sequence ids are unique but may have
    gaps. Unused capacity is less than one sequence per `pool_bytes` of text.

    With `in_place`, texts are packed within their existing partitions, which may waste up to one
    more sequence per partition. They are still shuffled if the partitions are small enough for this
    to matter, or skewed enough to cause a straggler task.

    A null or empty text is encoded as just `end_id`. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        F.make_valid_utf8(F.coalesce(text, F.lit(""))).cast("binary").alias("text"),
    )
    pooled, pool_id_bound, batch_bytes = _assign_pools(texts, pool_bytes, in_place)
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def pack_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_rows in groupby(rows(batches), itemgetter(0)):
            num_sequences = 0
            for doc_batch in _split_into_batches(pool_rows, batch_bytes):
                _, doc_ids, contents = zip(*doc_batch)
                encoded = encode_texts(
                    pa.array(contents, pa.large_binary()), vocabulary
                )
                tokens = [ids + end_bytes for ids in serialize_ids(encoded).to_pylist()]
                lengths = [len(ids) // _ID_BYTES for ids in tokens]
                placements = balance(lengths, capacity, attention_weight)
                pieces = []
                for doc_idx, start, length, seq_idx, offset in placements:
                    source = doc_ids[doc_idx], start, length, lengths[doc_idx]
                    target = (num_sequences + seq_idx) * pool_id_bound + pool_id, offset
                    payload = tokens[doc_idx][
                        start * _ID_BYTES : (start + length) * _ID_BYTES
                    ]
                    pieces.append(
                        (
                            *source,
                            *target,
                            piece_cost(length, attention_weight),
                            payload,
                        )
                    )
                num_sequences += -(-sum(lengths) // capacity)
                yield from to_record_batches(pieces, _PIECE_SCHEMA)

    # Sort deterministically so that a retried task produces the same sequences.
    sorted_texts = pooled.sortWithinPartitions("pool", "doc_id", "text")
    return sorted_texts.mapInArrow(pack_pools, from_arrow_schema(_PIECE_SCHEMA))


def padded_length(num_tokens: Column, capacity: int = SEQUENCE_LENGTH) -> Column:
    """Return the length after padding: `num_tokens` if it is a power of two, else `capacity`."""
    return F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(capacity)


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate the pieces from `pack` into one row per training sequence.

    The columns are `sequence_id`, `tokens`, `cost`, `piece_lengths` (which define the attention
    boundaries) and the padded `token_bytes`.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_bytes"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sum("cost").alias("cost"),
        sorted_pieces.alias("pieces"),
    )
    pad_count = padded_length(F.col("tokens"), capacity) - F.col("tokens")
    pad_hex = F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex())
    content = F.aggregate(
        "pieces.token_bytes", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        "cost",
        F.col("pieces.length").alias("piece_lengths"),
        F.concat(content, F.unhex(F.repeat(pad_hex, pad_count.cast("int")))).alias(
            "token_bytes"
        ),
    )

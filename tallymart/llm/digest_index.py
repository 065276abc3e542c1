"""A memory-mapped string lookup table, sorted by the 64-bit XXH64 digests of its keys.

Spark hashes and sorts the entries into an Arrow file, which each executor fetches once. Its tasks
share that copy through the page cache, so millions of entries need no heap space or load step.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.llm.arrays import concat_ranges
from tallymart.sources import files
from tallymart.sources.scratch import create_app_scoped_folder

# The seed of Spark's `xxhash64`.
_SEED = 42
_ENTRIES = pa.schema({"digest": pa.int64(), "key": pa.binary(), "value": pa.binary()})
_ENTRY_OVERHEAD = 16
_BYTES_PER_RUN = 32 << 20


@dataclass(frozen=True)
class DigestIndex:
    """An index handle: its SparkFiles name and the number of high bits stored per digest."""

    name: str
    digest_bits: int

    def probe(self, keys: Sequence[bytes]) -> dict[bytes, bytes]:
        """Return the value of each key found. Keys are compared to rule out digest collisions."""
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, keys, repeat(_SEED)), np.uint64
        )
        digests = hashes.view(np.int64) >> 64 - self.digest_bits
        lookup_keys = pa.array(keys, pa.binary())
        values_by_key = {}
        with pa.memory_map(SparkFiles.get(self.name)) as index_file:
            for run in pa.ipc.open_stream(index_file):
                run_digests = run["digest"].to_numpy()
                candidates = np.flatnonzero(
                    (run_digests[0] <= digests) & (digests <= run_digests[-1])
                )
                match_starts = np.searchsorted(run_digests, digests[candidates])
                match_counts = (
                    np.searchsorted(run_digests, digests[candidates], "right")
                    - match_starts
                )
                entries = run.take(concat_ranges(match_starts, match_counts))
                is_match = pc.equal(
                    entries["key"],
                    lookup_keys.take(np.repeat(candidates, match_counts)),
                )
                entries = entries.filter(is_match)
                values_by_key.update(
                    zip(entries["key"].to_pylist(), entries["value"].to_pylist())
                )
        return values_by_key


def estimate_index_bytes(entries: DataFrame) -> int:
    """Estimate the size in bytes of an index built from `entries`."""
    entry_bytes = F.octet_length("key") + F.octet_length("value") + _ENTRY_OVERHEAD
    return entries.agg(F.sum(entry_bytes)).first()[0] or 0


def _serialise_run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches((batch.cast(_ENTRIES) for batch in batches), _ENTRIES)
    for run in table.combine_chunks().to_batches():
        yield pa.record_batch({"message": [run.serialize().to_pybytes()]})


def build_index(
    entries: DataFrame, size_bytes: int, digest_bits: int = 64
) -> DigestIndex:
    """Index the string columns `key` and `value`, and distribute the index to the executors.

    `size_bytes` comes from `estimate_index_bytes`. Keys must be distinct. Fewer `digest_bits`
    cause collisions, which slow lookups but do not affect correctness.
    """
    spark = entries.sparkSession
    digest = F.shiftright(F.xxhash64("key"), 64 - digest_bits)
    runs = (
        entries.select(digest.alias("digest"), "key", "value")
        .repartitionByRange(size_bytes // _BYTES_PER_RUN + 1, "digest")
        .sortWithinPartitions("digest")
        .mapInArrow(_serialise_run, "message binary")
    )
    name = f"digests-{uuid.uuid4().hex}.arrows"
    # Executors added later still need to fetch the file, so it must outlive any single job.
    path = f"{create_app_scoped_folder(spark, 'index')}/{name}"
    messages = (bytes(row["message"]) for row in runs.toLocalIterator())
    files.create(spark, path, chain([_ENTRIES.serialize().to_pybytes()], messages))
    spark.sparkContext.addFile(files.qualify_path(spark, path))
    return DigestIndex(name, digest_bits)

"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Candidates and queries are hash-partitioned into blocks, and Spark processes one tile per pair of
blocks. A tile sorts its candidates into one list per dimension and scans the lists sequentially:
descending for a query's positive weights, ascending for its negative ones. The scanned entries give
a lower and an upper bound on every candidate's score. A query terminates early once no candidate
outside its top k has an upper bound that reaches the k-th lower bound, and exact scores are then
computed for the top k only. The per-tile results are merged per query.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymart.operators.ranking import top_k
from tallymart.sources.scratch import stage

BLOCK_SIZE = 8192

# Fractions of the list length at which the early termination condition is checked.
_SCAN_DEPTHS = (0.03, 0.25, 0.5, 0.75, 0.9, 0.97, 0.995, 1.0)
_QUERIES_PER_BATCH = 32
_COMPONENTS_PER_BLOCK = 1 << 20
_EXACT_DOUBLE_LIMIT = 2.0**52
_LARGE_MAGNITUDE_THRESHOLD = math.sqrt(_EXACT_DOUBLE_LIMIT / _COMPONENTS_PER_BLOCK) / 2
_LONG = np.iinfo(np.int64)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


class SortedLists:
    """Sorted lists of a block's candidate values, with bounds that tighten as they are scanned.

    Each dimension has two descending lists, one of its values and one of their negations, so that
    all weights can be non-negative. An unread value is bounded by its list's next and last entries.
    """

    def __init__(self, vectors: np.ndarray):
        signed = np.concatenate([vectors.T, -vectors.T])
        self._owners = np.argsort(-signed, axis=1, kind="stable")
        self._values = np.take_along_axis(signed, self._owners, axis=1)
        self._unread = np.ones(signed.shape, bool)
        self.depth, self.length = 0, len(vectors)
        self.lowest = np.repeat(self._values[:, -1:], self.length, axis=1)

    def read_to(self, depth: int) -> None:
        """Advance the scan of every list to `depth`."""
        candidate_indices = self._owners[:, self.depth : depth]
        np.put_along_axis(
            self.lowest, candidate_indices, self._values[:, self.depth : depth], axis=1
        )
        np.put_along_axis(self._unread, candidate_indices, False, axis=1)
        self.depth = depth

    def highest(self) -> np.ndarray:
        """Return each candidate's upper bound in each list; `lowest` holds the lower bounds."""
        next_values = self._values[:, [min(self.depth, self.length - 1)]]
        return np.where(self._unread, next_values, self.lowest)

    def complete(self, candidates: np.ndarray) -> None:
        """Scan the rest of the lists, recording exact values for the given candidates only."""
        list_indices, positions = np.nonzero(
            np.isin(self._owners[:, self.depth :], candidates)
        )
        positions += self.depth
        self.lowest[list_indices, self._owners[list_indices, positions]] = self._values[
            list_indices, positions
        ]


def _as_long(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, _LONG.min, _LONG.max) if scores.dtype == object else scores


def _score_bounds(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute score bounds, encoded so that ties are broken by the lower candidate index."""
    num_candidates = values.shape[1]
    bounds = _as_long(weights @ values)
    bounds *= num_candidates
    bounds -= np.arange(num_candidates).astype(values.dtype)
    return bounds


def _to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Keep doubles if they represent every sum exactly; otherwise convert to Python integers."""
    max_product = math.prod(float(np.abs(matrix).max()) + 1 for matrix in matrices)
    if max_product * matrices[0].size < _EXACT_DOUBLE_LIMIT:
        return list(matrices)
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


def top_k_in_block(
    candidates: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top `k` row indices in `candidates`, their scores and the scan depth."""
    candidates, queries = _to_exact_dtype(candidates, queries)
    lists = SortedLists(candidates)
    k = min(k, len(candidates))
    weights = np.maximum(np.hstack([queries, -queries]), 0)
    top_indices = np.zeros((len(queries), k), np.int64)
    depths = np.zeros(len(queries), np.int64)
    for fraction in _SCAN_DEPTHS:
        pending = np.flatnonzero(depths == 0)
        if not len(pending):
            break
        lists.read_to(math.ceil(fraction * lists.length))
        max_values = lists.highest()
        for batch in np.array_split(
            pending, math.ceil(len(pending) / _QUERIES_PER_BATCH)
        ):
            lower = _score_bounds(weights[batch], lists.lowest)
            upper = _score_bounds(weights[batch], max_values)
            batch_top = np.argpartition(lower, -k, axis=1)[:, -k:]
            threshold = np.take_along_axis(lower, batch_top, axis=1).min(
                axis=1, keepdims=True
            )
            is_done = np.count_nonzero(upper >= threshold, axis=1) == k
            top_indices[batch[is_done]], depths[batch[is_done]] = (
                batch_top[is_done],
                lists.depth,
            )
    lists.complete(top_indices)
    scores = [
        (weights * lists.lowest[:, column].T).sum(axis=1) for column in top_indices.T
    ]
    return top_indices, _as_long(np.stack(scores, axis=1)).astype(np.int64), depths


def _split_by_magnitude(
    block: pa.Table, dimensions: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return sorted ids and their vectors, separating large ones that need slow integer sums."""
    block = block.sort_by("id")
    vectors = block["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    is_present = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[is_present] = vectors.flatten().to_numpy()
    ids = block["id"].to_numpy()
    is_large = np.abs(matrix).max(axis=1) >= _LARGE_MAGNITUDE_THRESHOLD
    return [(ids[mask], matrix[mask]) for mask in (~is_large, is_large) if mask.any()]


def quantise(vector: Column | str, scale: int) -> Column:
    """Return `floor(scale * x)` for each component, as a double to avoid integer overflow."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < _EXACT_DOUBLE_LIMIT, F.floor(scaled)).otherwise(
            scaled
        )

    return F.transform(vector, quantise_component)


def _clean_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed = df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    valid = typed.where(F.col("id").isNotNull() & is_finite)
    quantised = valid.withColumn("vector", quantise("vector", 1))
    return stage(quantised.groupBy("id").agg(F.max("vector").alias("vector")))


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, `rank`, `vec_id` and `score`.

    Components are floored to integers, so apply `quantise` first. Scores are exact, but are clamped
    to the range of a long. Ties are broken by the smaller id. Shorter vectors, including empty
    ones, are zero-padded. A row is dropped if its id or vector is null, or if any component is null
    or not finite. Rows are deduplicated by id, keeping the greatest vector. Other columns are
    ignored, and an empty input produces no rows.
    """
    sides = [_clean_vectors(df, id_col, vector_col) for df in (queries, candidates)]
    shapes = [side.agg(F.count("*"), F.max(F.size("vector"))).first() for side in sides]
    dimensions = max(1, *(width or 0 for _, width in shapes))
    block_size = max(1, min(block_size, _COMPONENTS_PER_BLOCK // dimensions))
    num_blocks = [max(1, math.ceil(count / block_size)) for count, _ in shapes]

    def group_by_tile(side: int) -> GroupedData:
        block_id = F.pmod(F.xxhash64("id"), F.lit(num_blocks[side])).cast("int")
        other_block_id = F.explode(
            F.sequence(F.lit(0), F.lit(num_blocks[1 - side] - 1))
        )
        replicated = (
            sides[side]
            .withColumn(f"block_{side}", block_id)
            .withColumn(f"block_{1 - side}", other_block_id)
        )
        return replicated.groupBy("block_0", "block_1")

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        hits = [_HIT_SCHEMA.empty_table()]
        pairs = product(
            _split_by_magnitude(query_block, dimensions),
            _split_by_magnitude(candidate_block, dimensions),
        )
        for (query_ids, weights), (candidate_ids, values) in pairs:
            top_indices, scores, _ = top_k_in_block(values, weights, k + skip_own_id)
            columns = [
                query_ids.repeat(top_indices.shape[1]),
                candidate_ids[top_indices.ravel()],
                scores.ravel(),
            ]
            hits.append(pa.table(columns, schema=_HIT_SCHEMA))
        return pa.concat_tables(hits)

    hits = (
        group_by_tile(0)
        .cogroup(group_by_tile(1))
        .applyInArrow(search_tile, from_arrow_schema(_HIT_SCHEMA))
    )
    if skip_own_id:
        hits = hits.where(F.col("query_id") != F.col("vec_id"))
    top_hits = top_k(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select(
        "query_id", F.col("sort_order").alias("rank"), "vec_id", "score"
    )

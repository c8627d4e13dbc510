"""Exact top-k inner-product search using branch and bound over a dimension-major layout.

Vectors are stored in dimension-major blocks, and scores are accumulated a few dimensions at a time.
The contribution of the remaining dimensions is bounded by the product of the two remaining norms,
so a candidate is pruned as soon as its upper bound falls below the query's current k-th score
(based on de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN search on vertically decomposed
data", 2002).

Each candidate is shuffled once, to a hash partition of bounded size (a "lane"), regardless of the
number of queries. Each task holds its partition's candidates in memory, streams the query blocks
against them and emits only the local top k per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.errors import PlanError
from tablegraph.llm.arrays import run_ids, concat_ranges
from tablegraph.llm.columns import ColumnOrName, column
from tablegraph.llm.workers import Chunk, Columns, map_chunks
from tablegraph.scratch import materialize, save

_BLOCK_SCHEMA = "ids binary, dimensions binary, cell string"
_DIMENSIONS_PER_STEP = 8
_LANE_BYTES = 128 << 20

# Switch from a dense matrix to a sparse pair list once at most this fraction of pairs remains.
_SPARSE_SHARE = 0.03

# Accumulator dtypes and the magnitude up to which each is exact.
_EXACT_DTYPE_LIMITS = ((np.float32, 2**23), (np.float64, 2**52), (np.int64, 2**62))

_NO_SCORE = np.iinfo(np.int64).min

# Scores that overflow 64 bits are clamped to +/- this value and only fail if they reach the top k.
_OVERFLOW = np.iinfo(np.int64).max


def quantize(vector: ColumnOrName, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, infinite or NaN."""
    values = column(vector).cast("array<double>")
    all_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_k_search(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    vector_id: ColumnOrName = "vec_id",
    vector: ColumnOrName = "embedding",
    exclude_own: bool = True,
    block_rows: int = 2048,
    query_rows: int = 512,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Vectors are integer arrays, as produced by :func:`quantize`, and scores are exact. Ties are
    broken by the smaller id. ``exclude_own`` excludes candidates with the same id as the query.

    Rows with a null id, vector or component are ignored. Vectors of any length are scored, and the
    job fails only if a score in the result overflows 64 bits. Shorter vectors are zero-padded.
    Duplicate candidates are ranked separately. Queries are deduplicated by id, keeping the smallest
    vector. A query with fewer than ``k`` candidates returns all of them, and empty input returns an
    empty result.
    """
    if min(k, block_rows, query_rows) < 1:
        raise PlanError("k, block_rows and query_rows must be positive")
    select_valid = partial(_select_valid_vectors, vector_id=vector_id, vector=vector)
    packed_df = map_chunks(
        select_valid(candidates), partial(_pack_blocks, block_rows), _BLOCK_SCHEMA
    )
    candidate_blocks = save(
        packed_df, n_bytes=F.sum(F.length("ids") + F.length("dimensions"))
    )
    unique_queries = (
        select_valid(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    )
    query_blocks = map_chunks(
        unique_queries, partial(_pack_blocks, query_rows), _BLOCK_SCHEMA
    )
    # Queries are replicated to every partition, so limit the partitions added to use idle cores.
    n_cores = candidates.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil((candidate_blocks.figures["n_bytes"] or 0) / _LANE_BYTES)
    n_partitions = max(
        min_partitions, min(n_cores, math.isqrt(4 * candidate_blocks.count)), 1
    )

    partition_id = F.pmod(F.hash("ids", "dimensions"), F.lit(n_partitions))
    all_partition_ids = F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
    partitioned_df = (
        candidate_blocks.rows.select(
            "*", F.lit(False).alias("is_query"), partition_id.alias("lane")
        )
        .union(materialize(query_blocks).select("*", F.lit(True), all_partition_ids))
        .repartitionById(n_partitions, "lane")
        .sortWithinPartitions("is_query")
        .drop("lane")
    )
    schema = "query_id bigint, vec_id bigint, score bigint"
    local_top_k = map_chunks(
        partitioned_df, partial(_search_lane, k, exclude_own), schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = local_top_k.withColumn("rank", rank).filter(F.col("rank") <= k)
    overflow_message = F.format_string(
        "the score of %d and %d does not fit 64 bits", "query_id", "vec_id"
    )
    score = F.when(F.abs("score") < _OVERFLOW, F.col("score")).otherwise(
        F.raise_error(overflow_message)
    )
    return ranked_df.select("query_id", "rank", "vec_id", score.alias("score"))


def _select_valid_vectors(
    rows: DataFrame, vector_id: ColumnOrName, vector: ColumnOrName
) -> DataFrame:
    vectors_df = rows.select(column(vector_id).cast("long"), column(vector)).toDF(
        "id", "vector"
    )
    if "int" not in vectors_df.dtypes[1][1]:
        raise PlanError("vectors must be arrays of integers; see quantize")
    vectors_df = vectors_df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return vectors_df.withColumn("vector", F.col("vector").cast("array<bigint>"))


def _to_dimension_major(vectors: pa.Array) -> np.ndarray:
    """Return a zero-padded matrix with one row per dimension and one column per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((max(lengths.max(), 1), len(vectors)), np.int64)
    matrix[concat_ranges(np.zeros_like(lengths), lengths), run_ids(lengths)] = (
        vectors.flatten()
    )
    return matrix


def _pack_blocks(block_rows: int, chunks: Iterator[Chunk]) -> Iterator[Columns]:
    for ids, vectors in chunks:
        for start in range(0, len(ids), block_rows):
            matrix = _to_dimension_major(vectors.slice(start, block_rows))
            dtype = np.min_scalar_type(
                min(matrix.min(), ~matrix.max(), -1)
            ).newbyteorder("<")
            yield {
                "ids": [
                    ids.slice(start, block_rows).to_numpy().astype("<i8").tobytes()
                ],
                "dimensions": [matrix.astype(dtype).tobytes()],
                "cell": [dtype.str],
            }


def _search_lane(
    k: int, exclude_own: bool, chunks: Iterator[Chunk]
) -> Iterator[Columns]:
    """Yield each query's top k within a partition. Candidate blocks must precede query blocks."""
    candidate_blocks = []
    for row in (row for chunk in chunks for row in zip(*chunk)):
        packed_ids, dimensions, dtype, is_query = (value.as_py() for value in row)
        ids = np.frombuffer(packed_ids, "<i8")
        block = np.frombuffer(dimensions, dtype).reshape(-1, len(ids))
        if not is_query:
            candidate_blocks.append((ids, block))
            continue
        search = _TopKSearch(ids, block, k, exclude_own)
        for candidate_block in candidate_blocks:
            search.visit(*candidate_block)
        query_idx, match_ids, scores = search.best
        yield {"query_id": ids[query_idx], "vec_id": match_ids, "score": scores}


class _TopKSearch:
    """The running top k for a block of queries, as sorted (query index, id, score) triples."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, exclude_own: bool
    ):
        self.query_ids = query_ids
        self._queries = queries
        self._k = k
        self._exclude = exclude_own
        self.best = (np.empty(0, np.int64),) * 3
        self._floor = np.full(len(query_ids), _NO_SCORE)
        self._floor_id = np.zeros(len(query_ids), np.int64)

    def visit(self, ids: np.ndarray, block: np.ndarray) -> None:
        # Fully score a few candidates first to establish a pruning threshold.
        n_warmup = 8 * self._k if (self._floor == _NO_SCORE).any() else 0
        for batch in (slice(0, n_warmup), slice(n_warmup, None)):
            if len(ids[batch]):
                query_idx, candidate_idx, scores = self._survivors(block[:, batch])
                self._merge(query_idx, ids[batch][candidate_idx], scores)

    def _survivors(
        self, block: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, candidate index and exact score of each unpruned pair."""
        n_dimensions = min(len(block), len(self._queries))
        queries, block = self._queries[:n_dimensions], block[:n_dimensions]
        # Process the highest-energy dimensions first so that the upper bound tightens fastest.
        energies = (
            np.square(m, dtype=np.float64).sum(axis=1) for m in (queries, block)
        )
        order = np.argsort(-math.prod(energies))
        queries, block = queries[order], block[order]
        query_norms = _remaining_norms(queries)
        block_norms = _remaining_norms(block)
        # Accumulate in the narrowest dtype that represents every possible score exactly.
        max_score = query_norms[0].max() * block_norms[0].max()
        sum_dtype = next(
            (dtype for dtype, limit in _EXACT_DTYPE_LIMITS if max_score < limit), object
        )
        bound_dtype = np.float32 if sum_dtype is np.float32 else np.float64
        queries, block = queries.astype(sum_dtype), block.astype(sum_dtype)
        query_norms = query_norms.astype(bound_dtype)
        block_norms = block_norms.astype(bound_dtype)
        threshold = (
            self._floor - 8 * float(np.finfo(bound_dtype).eps) * max_score
        ).astype(bound_dtype)
        threshold[self._floor == _NO_SCORE] = -np.inf

        candidate_idx = np.arange(block.shape[1])
        sums = np.zeros((queries.shape[1], len(candidate_idx)), sum_dtype)
        query_idx = None
        for start in range(0, n_dimensions, _DIMENSIONS_PER_STEP):
            end = min(start + _DIMENSIONS_PER_STEP, n_dimensions)
            if query_idx is None:
                sums += queries[start:end].T @ block[start:end, candidate_idx]
                upper_bound = np.outer(
                    query_norms[end], block_norms[end, candidate_idx]
                )
                upper_bound += sums.astype(bound_dtype, copy=False)
                pair_mask = upper_bound >= threshold[:, None]
                if (
                    end == n_dimensions
                    or np.count_nonzero(pair_mask) <= _SPARSE_SHARE * pair_mask.size
                ):
                    query_idx, column_idx = np.nonzero(pair_mask)
                    candidate_idx = candidate_idx[column_idx]
                    sums = sums[query_idx, column_idx]
                elif not (candidate_mask := pair_mask.any(axis=0)).all():
                    candidate_idx = candidate_idx[candidate_mask]
                    sums = sums[:, candidate_mask]
            else:
                sums += (
                    queries[start:end, query_idx] * block[start:end, candidate_idx]
                ).sum(axis=0)
                pair_mask = (
                    sums + query_norms[end, query_idx] * block_norms[end, candidate_idx]
                    >= threshold[query_idx]
                )
                query_idx = query_idx[pair_mask]
                candidate_idx = candidate_idx[pair_mask]
                sums = sums[pair_mask]
        if sum_dtype is object:
            sums = sums.clip(-_OVERFLOW, _OVERFLOW)
        return query_idx, candidate_idx, sums.astype(np.int64)

    def _merge(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        threshold = self._floor[query_idx]
        is_better = (scores > threshold) | (scores == threshold) & (
            ids < self._floor_id[query_idx]
        )
        if self._exclude:
            is_better &= ids != self.query_ids[query_idx]
        new_matches = (query_idx[is_better], ids[is_better], scores[is_better])
        query_idx, ids, scores = map(np.concatenate, zip(self.best, new_matches))
        order = np.lexsort((ids, -scores, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k_idx = order[ranks < self._k]
        kth_idx = order[ranks == self._k - 1]
        self.best = (query_idx[top_k_idx], ids[top_k_idx], scores[top_k_idx])
        self._floor[query_idx[kth_idx]], self._floor_id[query_idx[kth_idx]] = (
            scores[kth_idx],
            ids[kth_idx],
        )


def _remaining_norms(matrix: np.ndarray) -> np.ndarray:
    """Return each vector's suffix norms. Row ``d`` covers dimensions ``d:``; the last row is 0."""
    squares = np.vstack(
        [np.square(matrix, dtype=np.float64), np.zeros(matrix.shape[1])]
    )
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])

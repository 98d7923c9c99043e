"""Exact top-k inner-product search using branch and bound over vertically partitioned vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termcast.functions.values import is_finite
from termcast.llm.arrays import segment_ids, concat_ranges

DIMENSIONS_PER_STEP = 8
QUERY_BATCH_SIZE = 64
CANDIDATE_BATCH_SIZE = 2048
# Switch from dense to per-pair scoring once the fraction of unpruned pairs in a batch drops below this.
SPARSE_DENSITY_THRESHOLD = 1 / 16

_NO_SCORE = np.iinfo(np.int64).min // 2


def quantize(vector: str, scale: int = 256) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    all_finite = F.forall(vector, is_finite)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "vector",
    exclude_self: bool = True,
    query_block: int = 8192,
    candidate_block: int = 16384,
) -> DataFrame:
    """Return each query's top `k` candidates by exact integer inner product as (query_id, rank, vec_id, score).

    Both inputs need an integer `key` column and an integer array `vector` column. They are hash-partitioned into
    blocks by key, so duplicate vectors cause no skew. Each task searches one candidate block for one query block and
    emits up to `k` rows per query. Ranks start at 1 and ties go to the smaller id. With `exclude_self`, a query never
    matches its own id.

    Rows with a null key, vector or component are dropped. Shorter vectors are zero-padded. Duplicate ids keep the
    lexicographically smallest vector. If there are fewer than `k` candidates, all are returned. Other columns are
    ignored. If vector norms are large enough for a score to reach 2**61, the job fails instead of overflowing.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    queries, candidates = (
        _filter_valid_vectors(df, key, vector) for df in (queries, candidates)
    )
    n_query_blocks = max(math.ceil(queries.count() / query_block), 1)
    n_candidate_blocks = max(math.ceil(candidates.count() / candidate_block), 1)

    def group_by_tile(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ):
        df = df.withColumn(
            block_col, F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
        )
        df = df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return df.groupBy("query_block", "block")

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table, k, exclude_self)

    tiles = group_by_tile(
        queries, "query_block", n_query_blocks, "block", n_candidate_blocks
    ).cogroup(
        group_by_tile(
            candidates, "block", n_candidate_blocks, "query_block", n_query_blocks
        )
    )
    matches_df = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class BlockedVectors:
    """Vectors split into blocks of dimensions, with the L2 norm of the dimensions remaining after each block."""

    def __init__(self, matrix: np.ndarray, dtype: type):
        stacked = matrix.reshape(len(matrix), -1, DIMENSIONS_PER_STEP).transpose(
            1, 0, 2
        )
        self.blocks = np.ascontiguousarray(stacked, dtype)
        squared_norms = np.square(self.blocks, dtype=np.float64).sum(axis=2)
        suffix_sums = np.vstack(
            [np.cumsum(squared_norms[:0:-1], axis=0)[::-1], np.zeros(len(matrix))]
        )
        # Round up so that floating-point error cannot make an upper bound too low.
        self.remaining = np.sqrt(suffix_sums) * (1 + 1e-9)


def scores_above(
    queries: BlockedVectors,
    query_slice: slice,
    candidates: BlockedVectors,
    candidate_slice: slice,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query indices, candidate indices, scores) for the pairs in a batch that exceed the query's threshold.

    By Cauchy-Schwarz, the remaining dimensions contribute at most the product of their norms. After each block,
    pairs whose upper bound does not exceed the threshold are pruned. Whole candidates are pruned while the batch is
    dense enough for matrix multiplication to be efficient, and individual pairs after that.
    """
    blocks = queries.blocks[:, query_slice]
    remaining_norms = queries.remaining[:, query_slice]
    thresholds = thresholds.astype(blocks.dtype)
    active_idx = np.arange(candidates.blocks.shape[1])[candidate_slice]
    partial_scores = np.zeros((len(thresholds), len(active_idx)), blocks.dtype)
    for step in range(len(blocks)):
        partial_scores += blocks[step] @ candidates.blocks[step, active_idx].T
        viable = (
            np.outer(remaining_norms[step], candidates.remaining[step, active_idx])
            > thresholds[:, None] - partial_scores
        )
        if np.count_nonzero(viable) < SPARSE_DENSITY_THRESHOLD * viable.size:
            break
        if not (keep_mask := viable.any(axis=0)).all():
            active_idx = active_idx[keep_mask]
            partial_scores = partial_scores[:, keep_mask]
            viable = viable[:, keep_mask]

    query_idx, column_idx = np.nonzero(viable)
    candidate_idx = active_idx[column_idx]
    scores = partial_scores[query_idx, column_idx]
    for step in range(step + 1, len(blocks)):
        scores += np.einsum(
            "ij,ij->i", blocks[step, query_idx], candidates.blocks[step, candidate_idx]
        )
        viable = (
            remaining_norms[step, query_idx] * candidates.remaining[step, candidate_idx]
            > thresholds[query_idx] - scores
        )
        query_idx = query_idx[viable]
        candidate_idx = candidate_idx[viable]
        scores = scores[viable]
    return query_idx, candidate_idx, scores.astype(np.int64)


def _search_tile(
    query_table: pa.Table, candidate_table: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not len(query_table) or not len(candidate_table):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
        )
    (query_ids, queries), (candidate_ids, candidates) = _build_blocked_vectors(
        query_table, candidate_table
    )
    best_scores = np.full((len(query_ids), k), _NO_SCORE)
    best_ids = np.zeros_like(best_scores)
    for query_start in range(0, len(query_ids), QUERY_BATCH_SIZE):
        batch = slice(query_start, query_start + QUERY_BATCH_SIZE)
        start = 0
        # Candidates are sorted by id, so later ones must beat the k-th score. Small initial batches set that threshold early.
        while start < len(candidate_ids):
            end = start + min(max(start, 16 * k), CANDIDATE_BATCH_SIZE)
            query_idx, candidate_idx, scores = scores_above(
                queries, batch, candidates, slice(start, end), best_scores[batch, -1]
            )
            mask = (
                candidate_ids[candidate_idx] != query_ids[batch][query_idx]
                if exclude_self
                else slice(None)
            )
            _update_top_k(
                best_scores[batch],
                best_ids[batch],
                query_idx[mask],
                candidate_ids[candidate_idx[mask]],
                scores[mask],
            )
            start = end
    found = best_scores > _NO_SCORE
    return pa.table(
        {
            "query_id": query_ids[found.nonzero()[0]],
            "vec_id": best_ids[found],
            "score": best_scores[found],
        }
    )


def _update_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
):
    n_queries, k = best_scores.shape
    query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), query_idx])
    ids = np.concatenate([best_ids.ravel(), ids])
    scores = np.concatenate([best_scores.ravel(), scores])
    order = np.lexsort((ids, -scores, query_idx))
    top_k_idx = order[
        np.searchsorted(query_idx[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    best_scores[:], best_ids[:] = scores[top_k_idx], ids[top_k_idx]


def _build_blocked_vectors(
    *tables: pa.Table,
) -> list[tuple[np.ndarray, BlockedVectors]]:
    """Return each table's sorted unique ids and vectors, with the dimensions that contribute most to scores first."""
    vector_arrays = [table["vector"].combine_chunks() for table in tables]
    vector_lengths = [vectors.value_lengths().to_numpy() for vectors in vector_arrays]
    n_dims = DIMENSIONS_PER_STEP * max(
        math.ceil(max(map(np.max, vector_lengths)) / DIMENSIONS_PER_STEP), 1
    )
    deduplicated, energy, score_bound = [], 1.0, 1.0
    for table, vectors, lengths in zip(tables, vector_arrays, vector_lengths):
        ids, matrix = table["id"].to_numpy(), np.zeros((len(table), n_dims), np.int64)
        matrix[segment_ids(lengths), concat_ranges(0, lengths)] = (
            vectors.flatten().to_numpy()
        )
        if len(np.unique(ids)) < len(ids):
            vector_order = np.lexsort(matrix.T[::-1])
            ids, matrix = ids[vector_order], matrix[vector_order]
        ids, first_idx = np.unique(ids, return_index=True)
        squares = np.square(matrix[first_idx], dtype=np.float64)
        energy, score_bound = energy * squares.mean(axis=0), score_bound * math.sqrt(
            squares.sum(axis=1).max()
        )
        deduplicated.append((ids, matrix[first_idx]))
    if score_bound >= 2**61:
        raise OverflowError(
            "Inner products of these vectors may not fit 64 bits; quantize them more coarsely"
        )
    # float64 represents integers below 2**53 exactly and multiplies much faster than int64.
    dtype = np.float64 if score_bound < 2**51 else np.int64
    return [
        (ids, BlockedVectors(matrix[:, np.argsort(-energy)], dtype))
        for ids, matrix in deduplicated
    ]


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    df = df.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    return df.filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )

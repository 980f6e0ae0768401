"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2003).

Candidates are hash-partitioned into shards, each with one sorted list per dimension. Query weights
can be positive or negative, so the lists are scanned from both ends inwards, once per batch of
queries. Unread values lie between the two cursors, which gives every score a lower and an upper
bound. The scan stops when no other candidate can enter the top k; only then are the top-k vectors
looked up to compute their exact scores.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from morrowatt.llm.joins import group_for_cogroup
from morrowatt.llm.vectors import (
    top_k_per_query,
    filter_finite_vectors,
    to_padded_matrix,
    dedup_by_vec_id,
    positions_within_groups,
)
from morrowatt.sources.scratch import materialize_with_metrics

ROWS_PER_SHARD = 8192
_QUERY_BATCH_SIZE = 128
_INT64_INFO = np.iinfo(np.int64)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    scale: int = 256,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Find each query's top `k` candidates by inner product, quantized as `floor(scale * x)`.

    Both inputs have vec_id and embedding; a query never matches its own vec_id. Returns query_id,
    a 1-based `rank`, vec_id and the integer `score`, with ties broken by smaller vec_id. Rows with
    a null id or vector, or a null or non-finite component, are dropped, and rows are deduplicated
    by vec_id. Short vectors are zero-padded. Scores are clamped to the int64 range. The result is
    empty if either input is empty.
    """
    max_dims_expr = "coalesce(max(size(embedding)), 0)"
    queries, query_stats = materialize_with_metrics(
        filter_finite_vectors(queries), width=max_dims_expr
    )
    candidates = filter_finite_vectors(candidates)
    candidate_stats = candidates.selectExpr(
        "count(*) AS size", f"{max_dims_expr} AS width"
    ).first()
    num_dims = max(query_stats["width"], candidate_stats["width"], 1)
    num_blocks, num_shards = (
        max(1, ceil(stats["size"] / rows_per_shard))
        for stats in (query_stats, candidate_stats)
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        block, shard = dedup_by_vec_id(block), dedup_by_vec_id(shard)
        query_ids = block["vec_id"].to_numpy()
        candidate_ids = shard["vec_id"].to_numpy()
        weights, vectors = _cast_to_exact_dtype(
            *(
                np.floor(scale * to_padded_matrix(table["embedding"], num_dims))
                for table in (block, shard)
            )
        )
        index = SortedListIndex(vectors)
        results = [np.empty((3, 0), np.int64)]
        for start in range(
            0, len(query_ids) if len(candidate_ids) else 0, _QUERY_BATCH_SIZE
        ):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_idx, candidate_idx = index.leaders(
                weights[batch], query_ids[batch, None] != candidate_ids, k
            )
            exact_scores = (weights[start + query_idx] * vectors[candidate_idx]).sum(
                axis=1
            )
            scores = [
                min(max(int(score), _INT64_INFO.min), _INT64_INFO.max)
                for score in exact_scores
            ]
            results.append(
                np.array(
                    [
                        query_ids[start + query_idx],
                        candidate_ids[candidate_idx],
                        scores,
                    ],
                    np.int64,
                )
            )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        partitioned = df.withColumn(
            partition_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int"),
        )
        replicated = partitioned.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return group_for_cogroup(replicated, "block", "shard")

    cogrouped = partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).cogroup(
        partition_and_replicate(candidates, "shard", num_shards, "block", num_blocks)
    )
    return top_k_per_query(
        cogrouped.applyInArrow(search_shard, "query_id long, vec_id long, score long"),
        k,
    )


class SortedListIndex:
    """A shard's row indices and values, sorted by ascending value in each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.rows = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.rows, axis=0)
        self.entries_read = 0

    def leaders(
        self, weights: np.ndarray, eligible: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, row) indices of each query's top `k` eligible rows by sorted access only."""
        candidate_mask = eligible.copy()
        for known_values, unread_mask, low, high in self._read_inwards():
            active_queries = np.flatnonzero(candidate_mask.sum(axis=1) > k)
            active_rows = np.flatnonzero(candidate_mask[active_queries].any(axis=0))
            if len(active_queries):
                active_idx = np.ix_(active_queries, active_rows)
                active_weights = weights[active_queries]
                partial_scores = active_weights @ known_values[active_rows].T
                lower = (
                    partial_scores
                    + np.minimum(active_weights * low, active_weights * high)
                    @ unread_mask[active_rows].T
                )
                upper = (
                    partial_scores
                    + np.maximum(active_weights * low, active_weights * high)
                    @ unread_mask[active_rows].T
                )
                candidate_mask[active_idx] = _top_k_candidate_mask(
                    lower, upper, candidate_mask[active_idx], k
                )
            if candidate_mask.sum(axis=1).max() <= k:
                break
        return np.nonzero(candidate_mask)

    def _read_inwards(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Scan the lists from both ends, reading half of the remaining entries at each step.

        Yields the values read so far, a 0/1 mask of unread entries, and the values at both cursors.
        """
        num_rows, num_dims = self.values.shape
        known_values = np.zeros_like(self.values)
        unread_mask = np.ones_like(self.values)
        front, back = 0, num_rows
        while front < back:
            step = ceil((back - front) / 4)
            for entries in (slice(front, front + step), slice(back - step, back)):
                known_values[self.rows[entries], np.arange(num_dims)] = self.values[
                    entries
                ]
                unread_mask[self.rows[entries], np.arange(num_dims)] = 0
            self.entries_read += min(2 * step, back - front) * num_dims
            front, back = front + step, back - step
            yield known_values, unread_mask, self.values[front - 1], self.values[back]


def _top_k_candidate_mask(
    lower: np.ndarray, upper: np.ndarray, candidate_mask: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the rows that can still be in each query's top `k`, breaking ties by index."""
    lower = np.where(candidate_mask, lower, -np.inf)
    threshold = np.partition(lower, -k, axis=1)[:, [-k]]
    query_idx, row_idx = np.nonzero(lower == threshold)
    remaining_slots = k - (lower > threshold).sum(axis=1)
    kth_row_idx = row_idx[
        positions_within_groups(query_idx) + 1 == remaining_slots[query_idx]
    ]
    wins_tie = np.arange(lower.shape[1]) <= kth_row_idx[:, None]
    return candidate_mask & ((upper > threshold) | ((upper == threshold) & wins_tie))


def _cast_to_exact_dtype(
    weights: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both integer-valued matrices to the fastest dtype that keeps every partial sum exact."""
    max_abs_sum = np.abs(weights).sum(axis=1).max(initial=1) * np.abs(vectors).max(
        initial=1
    )
    for dtype, limit in ((np.float32, 2**24), (np.float64, 2**53)):
        if max_abs_sum < limit:
            return weights.astype(dtype), vectors.astype(dtype)
    to_python_ints = np.frompyfunc(int, 1, 1)
    return to_python_ints(weights), to_python_ints(vectors)

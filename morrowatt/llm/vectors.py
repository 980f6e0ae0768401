"""Shared vector search helpers for row filtering, matrix conversion and top-k merging."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from morrowatt.llm.batches import flatten_list_array


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select vec_id and embedding where both are non-null and no component is null or non-finite."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_df = df.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padded to `width`."""
    values, offsets = flatten_list_array(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def dedup_by_vec_id(table: pa.Table) -> pa.Table:
    """Deduplicate and sort rows by vec_id."""
    return table.take(np.unique(table["vec_id"].to_numpy(), return_index=True)[1])


def positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each key within its group of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Merge partial results into the top `k` per query, breaking ties by the smaller vec_id.

    Spark also applies the limit before the shuffle. Duplicate pairs share a rank and appear once.
    """
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = candidates.select(
        "query_id", F.dense_rank().over(window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k).distinct()

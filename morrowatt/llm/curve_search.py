"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Spark sorts all rows along each curve by range partitioning. A query is compared with a window of
rows on both sides of its key on every curve, and the top results of all windows are merged. The
required window size depends on the data, so it is calibrated: a full scan finds the true neighbours
of a bounded sample of queries, and the window is sized to reach the target recall on that sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from morrowatt.llm.batches import slice_batches
from morrowatt.llm.hilbert import Curves
from morrowatt.llm.joins import group_for_cogroup, salt_skewed_keys
from morrowatt.llm.ordering import with_exclusive_prefix_sum
from morrowatt.llm.vectors import (
    top_k_per_query,
    filter_finite_vectors,
    to_padded_matrix,
    positions_within_groups,
)
from morrowatt.sources.scratch import materialize, materialize_with_metrics

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_MAX_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class CurveSettings:
    """Search settings. `fit_rows` and `probes` cap the curve-fitting and calibration samples."""

    curves: int = 16
    target_recall: float = 0.97
    fit_rows: int = 1024
    probes: int = 200
    page_rows: int = 1024
    seed: int = 0


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    settings: CurveSettings = CurveSettings(),
) -> DataFrame:
    """Find each query's approximate `k` nearest candidates by double-precision cosine similarity.

    Both inputs have vec_id and embedding; a query never matches its own vec_id. Returns query_id,
    a 1-based `rank`, vec_id and the exact cosine as `score`, with ties broken by smaller vec_id.
    Rows with a null id or vector, a zero vector, or a null or non-finite component are dropped,
    and rows are deduplicated by vec_id. Short vectors are zero-padded. The result is empty if
    either input is empty.
    """
    queries, query_stats = materialize_with_metrics(
        _prepare_vectors(queries), width="max(size(embedding))"
    )
    corpus, corpus_stats = materialize_with_metrics(
        _prepare_vectors(candidates), width="max(size(embedding))"
    )
    if not query_stats["size"] or not corpus_stats["size"]:
        return top_k_per_query(
            corpus.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA), k
        )
    num_dims = max(query_stats["width"], corpus_stats["width"])
    sample = to_padded_matrix(
        _collect_sample(corpus, corpus_stats["size"], settings.fit_rows)["embedding"],
        num_dims,
    )
    curves = Curves.fit(_l2_normalize(sample), settings.curves, settings.seed)
    positions = compute_curve_positions(queries, corpus, curves)
    sample_queries = _collect_sample(queries, query_stats["size"], settings.probes)
    ground_truth = brute_force_neighbours(sample_queries, corpus, k, num_dims)
    window = max(
        k + 1, calibrate_window(positions, ground_truth, settings.target_recall)
    )

    def build_page_expr(position_expr: str) -> str:
        clamped = f"least(greatest({position_expr}, 0), {corpus_stats['size'] - 1})"
        return f"({clamped} div {settings.page_rows}) * {settings.curves} + curve"

    first_page = build_page_expr(f"place - {window}")
    last_page = build_page_expr(f"place + {window}")
    query_pages = positions.filter("NOT indexed").selectExpr(
        "vec_id",
        f"explode(sequence({first_page}, {last_page}, {settings.curves})) AS page",
    )
    corpus_pages = positions.filter("indexed").selectExpr(
        "vec_id", f"{build_page_expr('place')} AS page"
    )
    # Prune pages with no queries, and salt hot pages to split their queries across replicas.
    queries_per_page = materialize(
        query_pages.groupBy("page").agg(F.count("*").alias("members"))
    )
    query_pages, page_salts = salt_skewed_keys(
        query_pages, queries_per_page, "page", "vec_id", settings.page_rows
    )

    def group_by_page(assignments: DataFrame, vectors: DataFrame) -> GroupedData:
        return group_for_cogroup(assignments.join(vectors, "vec_id"), "page", "salt")

    def rerank(page_queries: pa.Table, page_candidates: pa.Table) -> pa.Table:
        return _find_nearest_neighbours(page_queries, page_candidates, k, num_dims)

    cogrouped = group_by_page(query_pages, queries).cogroup(
        group_by_page(corpus_pages.join(page_salts, "page"), corpus)
    )
    return top_k_per_query(cogrouped.applyInArrow(rerank, _NEIGHBOUR_SCHEMA), k)


def compute_curve_positions(
    queries: DataFrame, corpus: DataFrame, curves: Curves
) -> DataFrame:
    """Compute `place`, the number of preceding `indexed` rows, for each curve and vec_id.

    Only keys and ids are sorted. A query sorts before indexed rows with the same key, so when a
    vector has many duplicates, the query's window covers those with the smallest ids.
    """
    num_curves, num_dims, _ = curves.projections.shape

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "embedding"):
            unit_vectors = _l2_normalize(to_padded_matrix(batch["embedding"], num_dims))
            for curve in range(num_curves):
                columns = [np.full(len(batch), curve), curves.keys(unit_vectors, curve)]
                yield pa.record_batch(
                    [*columns, batch["indexed"], batch["vec_id"]], sort_columns
                )

    sort_columns = ["curve", "key", "indexed", "vec_id"]
    all_vectors = corpus.withColumn("indexed", F.lit(True)).unionByName(
        queries.withColumn("indexed", F.lit(False))
    )
    keys = materialize(
        all_vectors.mapInArrow(
            compute_keys, "curve long, key long, indexed boolean, vec_id long"
        )
    )
    return with_exclusive_prefix_sum(keys, sort_columns, "indexed").selectExpr(
        "curve", "indexed", "vec_id", f"before - curve * {corpus.count()} AS place"
    )


def brute_force_neighbours(
    sample_queries: pa.Table, corpus: DataFrame, k: int, num_dims: int
) -> DataFrame:
    """Find the exact neighbours of a small set of queries in one full scan of the corpus."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "embedding"):
            yield from _find_nearest_neighbours(
                sample_queries, pa.table(batch), k, num_dims
            ).to_batches()

    return top_k_per_query(corpus.mapInArrow(scan, _NEIGHBOUR_SCHEMA), k)


def calibrate_window(
    positions: DataFrame, ground_truth: DataFrame, recall: float
) -> int:
    """Return the smallest window radius that reaches `recall` on a small ground truth set.

    A pair is recalled if it falls within the window on at least one curve.
    """
    neighbours = positions.filter("indexed").join(F.broadcast(ground_truth), "vec_id")
    query_positions = positions.filter("NOT indexed").selectExpr(
        "curve", "vec_id query_id", "place origin"
    )
    pairs = query_positions.join(F.broadcast(neighbours), ["curve", "query_id"])
    min_distances = pairs.groupBy("query_id", "vec_id").agg(
        F.expr("min(abs(place - origin)) AS apart")
    )
    distances = [pair["apart"] for pair in min_distances.collect()]
    return int(np.quantile(distances or [0], recall, method="higher"))


def _prepare_vectors(df: DataFrame) -> DataFrame:
    valid_df = filter_finite_vectors(df).filter(F.exists("embedding", lambda x: x != 0))
    return valid_df.dropDuplicates(["vec_id"])


def _collect_sample(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    uniform_hash = F.xxhash64("vec_id") / 2.0**64 + 0.5
    # Oversample so that an empty result is extremely unlikely, even for a sample size of one.
    return (
        df.filter(uniform_hash * row_count <= 2 * sample_size + 40)
        .orderBy(uniform_hash)
        .limit(sample_size)
        .toArrow()
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two so squares don't overflow or underflow. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, k: int, num_dims: int
) -> pa.Table:
    """Find each query's `k` nearest neighbours among `candidates`.

    A matrix product selects a shortlist. Its rounding error depends on a row's position in the
    matrix, so the shortlist is rescored with a fixed summation order: identical vectors must get
    identical scores on every page.
    """
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_vectors, candidate_vectors = (
        _rescale_vectors(to_padded_matrix(table["embedding"], num_dims))
        for table in (queries, candidates)
    )
    query_norms, candidate_norms = (
        np.sqrt((matrix * matrix).sum(axis=1))
        for matrix in (query_vectors, candidate_vectors)
    )
    unit_vectors = candidate_vectors / candidate_norms[:, None]
    results = [
        pa.table(
            {
                "query_id": candidate_ids[:0],
                "vec_id": candidate_ids[:0],
                "score": candidate_norms[:0],
            }
        )
    ]
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(1, len(candidate_ids)))
    for start in range(0, len(query_ids) if len(candidate_ids) else 0, batch_size):
        batch = slice(start, start + batch_size)
        eligible = query_ids[batch, None] != candidate_ids
        approx_scores = np.where(
            eligible, query_vectors[batch] @ unit_vectors.T, -np.inf
        )
        kth = -min(k, len(candidate_ids))
        query_idx, candidate_idx = np.nonzero(
            eligible
            & (approx_scores >= np.partition(approx_scores, kth)[:, [kth]] - 1e-9)
        )
        query_idx += start
        dot_products = sum(
            query_vectors[query_idx, dim] * candidate_vectors[candidate_idx, dim]
            for dim in range(num_dims)
        )
        scores = dot_products / (
            query_norms[query_idx] * candidate_norms[candidate_idx]
        )
        top_k = np.lexsort((candidate_ids[candidate_idx], -scores, query_idx))[
            positions_within_groups(query_idx) < k
        ]
        columns = [
            query_ids[query_idx[top_k]],
            candidate_ids[candidate_idx[top_k]],
            scores[top_k],
        ]
        results.append(pa.table(columns, results[0].column_names))
    return pa.concat_tables(results)

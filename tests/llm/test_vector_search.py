import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from morrowatt.llm.curve_search import (
    CurveSettings,
    compute_curve_positions,
    nearest_neighbours,
)
from morrowatt.llm.exact_search import SortedListIndex, top_inner_products
from morrowatt.llm.hilbert import Curves, hilbert_keys
from morrowatt.llm.queries import cosine_neighbours, highest_inner_products, read_table
from morrowatt.llm.queries_sql import HIGHEST_INNER_PRODUCTS
from tests.llm.support import (
    assert_matches_sql,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import make_df, session_settings

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf]),
    (None, [1.0]),
]
TIED_VECTORS = [
    (0, [1.0, 0.5]),
    (7, [1.0, 0.5]),
    (3, [1.0, 0.5]),
    (4, [-2.0]),
    (5, [0.1, -0.3, 2.0]),
]


def make_vectors(spark, rows):
    records = (
        (vec_id, None if vector is None else list(vector)) for vec_id, vector in rows
    )
    return make_df(spark, "vec_id long, embedding array<double>", records)


def brute_force_top_k(vectors, query_ids, score_fn, k=5):
    vectors, results = dict(vectors), []
    for query_id in sorted(query_ids):
        scored = sorted(
            (-score_fn(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        ]
    return results


def inner_product(a, b):
    return sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))


def cosine(a, b):
    return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)


def assert_recall(actual, vectors, query_ids):
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(vectors, query_ids, cosine)
    }
    assert [row[:2] for row in actual] == list(
        itertools.product(sorted(query_ids), range(1, 6))
    )
    assert sum((row[0], row[2]) in ground_truth for row in actual) >= 0.9 * len(
        ground_truth
    )
    vectors = dict(vectors)
    exact_scores = [
        cosine(vectors[query_id], vectors[vec_id]) for query_id, _, vec_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, abs=1e-14)


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 40), st.integers(1, 5), st.integers(1, 6), st.integers(0, 10**6))
def test_sorted_list_index_finds_top_k_with_many_ties(num_vectors, num_dims, k, seed):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-2, 3, (n, num_dims)).astype(float) for n in (num_vectors, 4)
    )
    eligible = rng.random((4, num_vectors)) < 0.9
    query_indices, row_indices = SortedListIndex(vectors).leaders(queries, eligible, k)
    for query_index, scores in enumerate(queries @ vectors.T):
        order = [
            i for i in np.argsort(-scores, kind="stable") if eligible[query_index, i]
        ]
        assert list(row_indices[query_indices == query_index]) == sorted(order[:k])


def test_index_scan_terminates_early_once_top_k_is_final():
    vectors = np.random.default_rng(0).integers(-5, 6, (1000, 8)).astype(float)
    vectors[:3] += 100
    index = SortedListIndex(vectors)
    assert list(index.leaders(np.ones((1, 8)), np.ones((1, 1000), bool), 3)[1]) == [
        0,
        1,
        2,
    ]
    assert index.entries_read <= vectors.size / 2


def test_sample_inner_products_match_reference_sql(spark, sample_dir):
    result_df = highest_inner_products(spark, sample_dir)
    assert_matches_sql(result_df, HIGHEST_INNER_PRODUCTS, sample_dir)


def test_exact_search_handles_edge_case_rows_across_shards(spark):
    valid_vectors = [
        *TIED_VECTORS,
        (8, [0.0, 0.0]),
        (9, []),
        (10, [4e6 + 0.01, 1.0]),
        (11, [4e6 + 0.01, 2.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors(spark, valid_vectors + valid_vectors[:2] + INVALID_VECTORS),
        "shard",
        "block",
        "score",
    )
    result_df = top_inner_products(vectors_df, vectors_df, k=3, rows_per_shard=5)
    assert collect_sorted_tuples(result_df) == brute_force_top_k(
        valid_vectors, dict(valid_vectors), inner_product, k=3
    )
    assert (
        len(
            top_inner_products(
                vectors_df.filter("vec_id = 0"), vectors_df, k=20
            ).collect()
        )
        == 8
    )


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_empty_input_or_single_vector_returns_no_matches(spark, search):
    single_df = make_vectors(spark, TIED_VECTORS[:1])
    empty_df = make_vectors(spark, [])
    assert all(
        search(*inputs).isEmpty()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)), np.uint8)
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(keys)].astype(int), axis=0)).sum(axis=1) == 1
    ).all()


def test_curve_positions_are_contiguous_across_range_partitions(spark):
    points = np.random.default_rng(1).normal(size=(300, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = make_vectors(spark, enumerate(points))
    curves = Curves.fit(points, 3, seed=0)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        positions_df = compute_curve_positions(
            vectors_df.filter("vec_id < 40"), vectors_df, curves
        ).filter("indexed")
    orders = [
        np.argsort(curves.keys(points, curve), kind="stable") for curve in range(3)
    ]
    expected = [
        (c, position, i)
        for c, order in enumerate(orders)
        for position, i in enumerate(order)
    ]
    assert collect_sorted_tuples(positions_df, "curve", "place", "vec_id") == expected


def test_sample_neighbours_meet_recall_target(spark, sample_dir):
    vectors = collect_sorted_tuples(
        read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    query_ids = [vec_id for vec_id, _ in vectors if vec_id % 50 == 0]
    assert_recall(
        collect_sorted_tuples(cosine_neighbours(spark, sample_dir)), vectors, query_ids
    )


def test_narrow_search_windows_meet_recall_target_with_many_duplicates(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(40, 16))[np.arange(3000) % 40] + rng.normal(
        0, 0.4, (3000, 16)
    )
    points[::3] = points[0]
    vectors_df = make_vectors(spark, enumerate(points))
    low_probe_settings = CurveSettings(page_rows=32, probes=60)
    actual = collect_sorted_tuples(
        nearest_neighbours(
            vectors_df.filter("vec_id % 20 = 0"),
            vectors_df,
            settings=low_probe_settings,
        )
    )
    assert_recall(actual, list(enumerate(points.tolist())), range(0, 3000, 20))
    assert [vec_id for query_id, _, vec_id, _ in actual if query_id == 2940] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_nearest_neighbours_match_brute_force_on_small_edge_case_input(spark):
    vectors_df = make_vectors(
        spark,
        [*TIED_VECTORS, *TIED_VECTORS[:2], *INVALID_VECTORS, (8, [0.0, 0.0]), (9, [])],
    )
    actual = collect_sorted_tuples(
        nearest_neighbours(
            *[with_conflicting_columns(vectors_df, "curve", "page", "indexed")] * 2
        )
    )
    expected = brute_force_top_k(TIED_VECTORS, dict(TIED_VECTORS), cosine)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])

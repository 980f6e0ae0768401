import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from morrowatt.llm.components import connected_components
from morrowatt.llm.near_duplicates import NearDuplicateSettings, cluster_near_duplicates
from morrowatt.llm.queries import word_pair_duplicates
from morrowatt.llm.queries_sql import WORD_PAIR_DUPLICATES
from morrowatt.llm.set_sketch import (
    BASE,
    estimate_similarity,
    merge_sketches,
    compute_shingle_sets,
    sketch_sets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents,
    make_prose,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import make_df

ELEMENT_HASHES = np.random.default_rng(0).integers(0, 2**64, 3000, np.uint64)


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_clusters(texts, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    component_ids = list(range(len(shingle_sets)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= 80 * (len(a) + len(b) - overlap):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(shingle_sets))
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé \t\n\x0b\x1c\xa0"), min_size=2, max_size=2),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, size):
    hashed = compute_shingle_sets(pa.array(texts), size)
    unhashed = [shingles(text, size) for text in texts]
    assert list(map(len, hashed)) == list(map(len, unhashed))
    assert len(np.intersect1d(*hashed)) == len(unhashed[0] & unhashed[1])


@pytest.mark.parametrize("cut", [0, 1, 7, 1500])
def test_merged_sketches_equal_sketch_of_union(cut):
    left, right, union = sketch_sets(
        [ELEMENT_HASHES[:cut], ELEMENT_HASHES[cut // 2 :], ELEMENT_HASHES], 64
    )
    assert (merge_sketches(left, right) == union).all()
    assert (sketch_sets([ELEMENT_HASHES[:cut]], 64) == left).all()


@pytest.mark.parametrize(
    ("size", "start", "end"), [(9, 1, 10), (900, 100, 1000), (2000, 1500, 2300)]
)
def test_similarity_estimate_maximizes_likelihood(size, start, end):
    left, right = sketch_sets([ELEMENT_HASHES[:size], ELEMENT_HASHES[start:end]], 4096)
    (estimate,) = estimate_similarity(left, size, right[None], np.array([end - start]))
    assert estimate == pytest.approx((size - start) / end, abs=0.025)
    assert (left == right).mean() == pytest.approx((size - start) / end, abs=0.025)

    u = size / (size + end - start)
    v = 1 - u
    grid = np.linspace(0, min(u / v, v / u), 5000)[1:-1]
    p_greater, p_less = (
        -np.log1p(-x * (1 - 1 / BASE)) / np.log(BASE)
        for x in (u - v * grid, v - u * grid)
    )
    counts = [(left > right).sum(), (left < right).sum(), (left == right).sum()]
    log_likelihoods = counts @ np.log([p_greater, p_less, 1 - p_greater - p_less])
    assert estimate == pytest.approx(grid[log_likelihoods.argmax()], abs=2e-3)


def test_connected_components_of_chain_and_star_graphs_across_tasks(spark):
    chain = random.Random(0).sample(range(100, 124), 24)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(200, 500)),
        (7, 7),
    ]
    components_df = connected_components(
        make_df(spark, "node long, parent long", edges), links_per_task=120
    )
    expected = {node: 100 for node in range(101, 124)} | {
        n: 200 for n in [*range(201, 500), 999]
    }
    assert collect_sorted_tuples(components_df) == sorted(expected.items())


@pytest.mark.usefixtures("large_tables")
def test_splitting_skewed_buckets_into_blocks_preserves_clusters(spark):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(400)]

    def replace_random_words(words, num_edits):
        positions = rng.sample(range(len(words)), num_edits)
        return " ".join(
            f"x{rng.random()}" if i in positions else w for i, w in enumerate(words)
        )

    passage = make_prose(70, 1)
    texts = [
        replace_random_words(vocabulary[:100], rng.randint(0, 9)) for _ in range(150)
    ]
    texts += [" ".join(vocabulary[start : start + 91]) for start in range(150, 300, 10)]
    texts += [f"{passage} {make_prose(14, n // 2 + 10)} end{n}" for n in range(80)]
    rng.shuffle(texts)
    small_block_settings = NearDuplicateSettings(shingle_words=2, block_documents=7)
    actual = collect_sorted_tuples(
        cluster_near_duplicates(make_documents(spark, texts), small_block_settings)
    )
    assert actual == brute_force_clusters(texts, 2)
    assert 40 < sum(is_kept for *_, is_kept in actual) < 120


def test_clusters_edge_case_and_duplicate_rows(spark):
    long_text = make_prose(350_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "THE  same\ntext",
        "A",
        long_text,
        f"{long_text} and a little more",
    ]
    rows = [*enumerate(texts), (10, texts[10]), (None, "a")]
    documents_df = make_df(spark, "doc_id long, text string", rows)
    actual = collect_sorted_tuples(
        cluster_near_duplicates(
            with_conflicting_columns(documents_df, "block", "registers", "kept")
        )
    )
    expected = brute_force_clusters(texts, 5)
    assert actual == [*sorted([*expected, expected[10]]), (None, 1, None, True)]


def test_similarity_threshold_is_exact(spark):
    texts = ["a b c d", "a b c d e", "f g h", "f g h i"]
    unigram_settings = NearDuplicateSettings(shingle_words=1)
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), unigram_settings
    )
    assert collect_sorted_tuples(clusters_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()


def test_sample_clusters_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        word_pair_duplicates(spark, sample_dir), WORD_PAIR_DUPLICATES, sample_dir
    )

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from morrowatt.models.binning import Scale, value_counts
from morrowatt.models.trees import LEAF, ForestSettings, TreeBuilder, Trees

FIRST_CATEGORICAL_INDEX = 2


def make_rows(seed, count):
    """Generate labeled rows with two exactly binnable numeric features and one categorical feature."""
    rng = np.random.default_rng(seed)
    features = rng.integers([20, 30, 5], size=(count, 3)).astype(float)
    return features, features[:, 0] + 8 * (features[:, 2] == 3) + rng.normal(size=count)


def make_grower(features, labels, forest_settings=ForestSettings()):
    column_counts = [value_counts(column) for column in (*features.T, labels)]
    scale = Scale.fit(
        column_counts, labels.min(), labels.max(), 1, forest_settings.max_bins
    )
    return TreeBuilder(
        scale.bin(features, labels, np.arange(len(labels))), forest_settings
    )


def squared_error(labels, weights):
    return weights @ (labels - np.average(labels, weights=weights)) ** 2


def left_split_mask(features, index, value):
    return (
        features[:, index] == value
        if index >= FIRST_CATEGORICAL_INDEX
        else features[:, index] <= value
    )


def brute_force_best_gain(features, labels, weights, min_leaf_rows):
    """Return the maximum gain over all valid splits of every feature."""
    gains = [0.0]
    for index in range(features.shape[1]):
        for value in np.unique(features[:, index]):
            child_weights = weights * left_split_mask(
                features, index, value
            ), weights * ~left_split_mask(features, index, value)
            if min(map(np.count_nonzero, child_weights)) >= min_leaf_rows:
                split_error = sum(squared_error(labels, w) for w in child_weights)
                gains.append(squared_error(labels, weights) - split_error)
    return max(gains)


@settings(max_examples=25, deadline=None, database=None)
@given(
    seed=st.integers(0, 1000),
    count=st.integers(1, 400),
    least=st.integers(2, 30),
    depth=st.integers(0, 6),
    tree=st.integers(0, 3),
)
def test_every_node_matches_exhaustive_search(seed, count, least, depth, tree):
    features, labels = make_rows(seed, count)
    builder = make_grower(features, labels, ForestSettings(min_leaf_rows=least))
    ((_, trees),) = builder.grow(range(tree, tree + 1), depth)
    predictions = trees.votes(features, FIRST_CATEGORICAL_INDEX)[0]
    nodes = [(0, 0, np.ones(count, bool))]
    for node, level, node_mask in nodes:
        weights = builder.rows.draws([tree], seed=0)[0] * node_mask
        assume(weights.any())
        expected_gain = (
            brute_force_best_gain(features, labels, weights, least)
            if level < depth
            else 0
        )
        assert trees.gain[node] == pytest.approx(expected_gain, rel=1e-3, abs=1e-6)
        if trees.input[node] == LEAF:
            assert predictions[node_mask] == pytest.approx(
                np.average(labels, weights=weights), abs=1e-6
            )
        else:
            left_mask = left_split_mask(features, trees.input[node], trees.value[node])
            assert (
                min(
                    np.count_nonzero(weights * left_mask),
                    np.count_nonzero(weights * ~left_mask),
                )
                >= least
            )
            child = trees.child[node]
            nodes += [
                (child, level + 1, node_mask & left_mask),
                (child + 1, level + 1, node_mask & ~left_mask),
            ]


def test_tree_is_identical_when_trained_alone_or_in_batch():
    builder = make_grower(*make_rows(0, 500))
    ((_, batch),) = builder.grow(range(10), 18)
    ((_, single_tree),) = builder.grow(range(7, 8), 18)
    assert np.array_equal(
        batch.value[batch.starts[7] : batch.starts[8]], single_tree.value
    )


def test_constant_label_produces_only_leaves_with_exact_predictions():
    features, _ = make_rows(0, 500)
    builder = make_grower(features, np.full(500, 0.1))
    ((_, trees),) = builder.grow(range(30), 18)
    assert set(trees.input) == {LEAF}
    assert set(trees.votes(features, FIRST_CATEGORICAL_INDEX)[1:].ravel()) == {0.1}


@pytest.mark.parametrize("count", [2**17 - 1, 2**19])
def test_sums_do_not_overflow_in_a_large_task(count):
    features, labels = make_rows(0, count)
    labels_with_outlier = np.where(np.arange(len(labels)) == 0, 1e5, labels)
    ((_, trees),) = make_grower(features, labels_with_outlier).grow(range(1), 18)
    assert (
        np.median(np.abs(trees.votes(features, FIRST_CATEGORICAL_INDEX)[0] - labels))
        < 1
    )


@pytest.mark.parametrize("count", [300, 30_000])
def test_configured_bin_count_is_used_regardless_of_row_count(count):
    features = np.random.default_rng(0).uniform(size=(count, 3)) * [1, 1, 0]
    assert list(map(len, make_grower(features, features[:, 0]).scale.cuts)) == [
        128,
        128,
        1,
    ]


def test_trees_draw_independent_bootstrap_samples():
    weights = make_grower(*make_rows(0, 50_000)).rows.draws(range(4), seed=0)
    assert weights.mean() == pytest.approx(1, abs=0.01)
    assert (weights == 0).mean() == pytest.approx(1 / np.e, abs=0.01)
    np.testing.assert_allclose(np.cov(weights), np.eye(4), atol=0.03)


@pytest.mark.parametrize(("least", "depth"), [(30, 18), (3, 18), (30, 0)])
def test_large_batch_gets_same_predictions_without_per_row_traversal(
    monkeypatch, least, depth
):
    builder = make_grower(*make_rows(0, 500), ForestSettings(min_leaf_rows=least))
    ((_, trees),) = builder.grow(range(40), depth)
    features, _ = make_rows(1, 1_100)
    features[:3] = [[np.nan, 1, 2], [1, np.inf, 9], [1, 1, np.nan]]
    expected = np.hstack(
        [
            trees.votes(batch, FIRST_CATEGORICAL_INDEX)
            for batch in np.split(features, 11)
        ]
    )
    monkeypatch.delattr(Trees, "_walk")
    assert np.array_equal(trees.votes(features, FIRST_CATEGORICAL_INDEX), expected)

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor

from morrowatt.models import cells, forest, growth
from morrowatt.models.forest import fit_forests
from morrowatt.models.trees import ForestSettings
from morrowatt.operators import skew
from tests.support import (
    HOUR,
    assert_same_rows,
    collect_column,
    make_df,
    to_pandas,
    utc,
)

SETTINGS = ForestSettings(trees=20)
SMALL_TASK_SETTINGS = replace(SETTINGS, rows_per_task=1_500)


def make_rows(spark, seed, **rows_per_area):
    """Generate rows whose label depends on the first feature and category 2 of the last; the second is noise."""
    rng, rows = np.random.default_rng(seed), []
    for area, count in rows_per_area.items():
        for hour_offset in range(count):
            features = [rng.uniform(0, 10), rng.uniform(0, 10), float(rng.integers(4))]
            label = 3 * features[0] + 10 * (features[2] == 2) + rng.normal()
            rows.append(
                (area, utc("2024-01-01 00:00") + hour_offset * HOUR, label, features)
            )
    return make_df(
        spark,
        "load_area string, ts timestamp, label double, inputs array<double>",
        rows,
    )


def fit(df, settings=SETTINGS):
    return fit_forests(df, ["load_area"], 1, settings)


def rmse(predictions_df):
    return predictions_df.selectExpr("sqrt(avg(pow(prediction - label, 2)))").first()[0]


@pytest.fixture(scope="module")
def train(spark):
    return make_rows(spark, 0, BIG=4_000, SMALL=500)


@pytest.fixture(scope="module")
def held_out(spark):
    return make_rows(spark, 1, BIG=1_500)


@pytest.fixture(scope="module")
def forests(train):
    return fit(train)


def test_accuracy_is_comparable_to_mllib_random_forest(train, held_out, forests):
    def one_hot_encode(df):
        indicators = "transform(sequence(0, 3), level -> double(inputs[2] = level))"
        encoded_df = df.selectExpr(
            "label", f"slice(inputs, 1, 2) || {indicators} AS features"
        )
        return encoded_df.withColumn("features", array_to_vector("features"))

    mllib_model = RandomForestRegressor(
        numTrees=20,
        maxDepth=18,
        minInstancesPerNode=30,
        featureSubsetStrategy="all",
        seed=0,
    ).fit(one_hot_encode(train.where("load_area = 'BIG'")))
    assert rmse(forests.predict(held_out)) < 1.05 * rmse(
        mllib_model.transform(one_hot_encode(held_out))
    )


def test_forest_is_independent_of_partitioning_and_other_keys(train, held_out, forests):
    single_area_model = fit(train.where("load_area = 'BIG'").repartition(5))
    predictions_df = single_area_model.predict(
        held_out.repartition(3), rows_per_task=200
    )
    assert collect_column(predictions_df, "prediction") == collect_column(
        forests.predict(held_out), "prediction"
    )


def test_predict_drops_rows_without_fitted_forest(spark, forests):
    df = make_rows(spark, 2, SMALL=3, UNKNOWN=3)
    assert collect_column(forests.predict(df), "load_area") == ["SMALL"] * 3


@pytest.mark.parametrize(("rows_per_task", "levels"), [(1_500, 4), (700, 1)])
def test_rows_per_task_affects_only_work_distribution(
    train, held_out, forests, monkeypatch, rows_per_task, levels
):
    expected = collect_column(forests.predict(held_out), "prediction")
    monkeypatch.setattr(cells, "LEVELS_PER_SHUFFLE", levels)
    monkeypatch.setattr(forest, "TREE_ROWS_PER_TASK", 60)
    partitioned_model = fit(train, replace(SETTINGS, rows_per_task=rows_per_task))
    min_cell_by_area = dict(
        partitioned_model.trees.groupBy("load_area").min("cell").collect()
    )
    assert min_cell_by_area["BIG"] > 1 and min_cell_by_area["SMALL"] == 1
    np.testing.assert_allclose(
        collect_column(partitioned_model.predict(held_out), "prediction"),
        expected,
        rtol=1e-13,
    )

    def collect_nodes(model):
        nodes_expr = "inline(path || arrays_zip(input, value, gain))"
        nodes_df = model.trees.selectExpr("load_area", "tree", nodes_expr)
        return sorted(nodes_df.where("gain > 0 OR input < 0").collect())

    assert collect_nodes(partitioned_model) == collect_nodes(forests)
    assert_same_rows(
        partitioned_model.importances().toArrow(), forests.importances().toArrow()
    )
    roots_df = partitioned_model.trees.where("load_area = 'BIG'").selectExpr(
        "path[0].input", "path[0].value"
    )
    assert roots_df.distinct().count() > 3


def test_importances_identify_informative_features(forests):
    top_features = to_pandas(
        forests.importances().where("importance > 0.01"), "load_area", "input"
    )
    assert top_features["input"].tolist() == [0, 2, 0, 2]
    assert top_features["level"].dropna().tolist() == [2, 2]


def test_salted_and_broadcast_joins_give_same_predictions(train, held_out, monkeypatch):
    broadcast_predictions = collect_column(
        fit(train, SMALL_TASK_SETTINGS).predict(held_out), "prediction"
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert (
        collect_column(fit(train, SMALL_TASK_SETTINGS).predict(held_out), "prediction")
        == broadcast_predictions
    )


@pytest.mark.parametrize(
    ("inputs", "depth"), [("inputs", 1), ("array(1D, 1D, 1D)", 18)]
)
def test_oversized_unsplittable_node_matches_single_task_leaf(train, inputs, depth):
    big_area_df = train.where("load_area = 'BIG'").selectExpr(
        "* EXCEPT (inputs)", f"{inputs} AS inputs"
    )
    configs = (
        replace(SETTINGS, max_depth=depth, rows_per_task=limit)
        for limit in (4_000, 1_000)
    )
    single_task, partitioned = (
        to_pandas(fit(big_area_df, config).predict(big_area_df), "ts")
        for config in configs
    )
    assert len(partitioned) == 4_000
    np.testing.assert_allclose(
        partitioned["prediction"], single_task["prediction"], rtol=1e-13
    )
    assert partitioned["prediction"].mean() == pytest.approx(
        partitioned["label"].mean(), rel=0.01
    )


def test_rows_are_shuffled_once_per_bundle_not_per_tree(train, monkeypatch):
    captured_dfs, original_pieces = [], cells._pieces

    def spy_pieces(*args):
        captured_dfs.append(original_pieces(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(cells, "_pieces", spy_pieces)
    fit(train, replace(SMALL_TASK_SETTINGS, trees=100))
    replication_factor = (
        sum(df.groupBy().sum("row_count").first()[0] for df in captured_dfs) / 4_000
    )
    assert 1 <= replication_factor < 5


@pytest.mark.parametrize(
    "settings", [replace(SETTINGS, seed=7, min_leaf_rows=3), SMALL_TASK_SETTINGS]
)
def test_java_and_numpy_fit_identical_trees(spark, train, monkeypatch, settings):
    def fit_trees():
        return fit(train, settings).trees.orderBy("load_area", "tree", "cell").collect()

    assert growth.has_java_function(spark)
    java_trees = fit_trees()
    monkeypatch.setattr(growth, "has_java_function", lambda _: False)
    assert java_trees == fit_trees()


def test_java_and_numpy_match_when_outlier_exceeds_integer_range(spark, monkeypatch):
    row_count = 2**17 - 1
    df = spark.range(row_count).selectExpr(
        "'A' AS load_area",
        "timestamp_seconds(id * 3600) AS ts",
        "if(id = 0, 1e12, id % 20 + 8 * int(id % 7 = 3)) AS label",
        "array(double(id % 20), double(id % 7)) AS inputs",
    )
    settings = ForestSettings(trees=12, rows_per_task=row_count)
    assert growth.has_java_function(spark)
    java_trees = fit(df, settings).trees.orderBy("tree").collect()
    monkeypatch.setattr(growth, "has_java_function", lambda _: False)
    assert java_trees == fit(df, settings).trees.orderBy("tree").collect()


def test_importances_of_unpartitioned_trees_avoid_shuffle_by_tree(forests, capsys):
    importances_df = forests.importances()
    assert sum(row.importance for row in importances_df.collect()) == pytest.approx(2)
    importances_df.explain()
    assert "tree#" not in capsys.readouterr().out.partition("== Initial Plan ==")[0]

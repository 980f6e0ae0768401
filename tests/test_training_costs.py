"""Check that training materializes only reused intermediate results to scratch storage."""

import re
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from morrowatt.models.selection import select_lags
from morrowatt.plans import training
from morrowatt.plans.training import Training
from morrowatt.queries import models, selection
from morrowatt.sources.scratch import new_scratch_path, scratch_scope
from tests import grid
from tests.support import collect_column, make_df, session_settings


@pytest.fixture
def workspace(spark, tmp_path):
    return grid.make_workspace(spark, tmp_path, **grid.make_grid_tables())


@pytest.fixture
def scratch(spark):
    with scratch_scope(spark):
        yield Path(urlparse(new_scratch_path(spark)).path).parent


def read_scratch_column(scratch_dir: Path, column: str) -> list:
    """Return all values of a column from every scratch table that contains it."""
    tables = map(pq.read_table, scratch_dir.rglob("*.parquet"))
    return [
        v
        for table in tables
        if column in table.schema.names
        for v in table[column].to_pylist()
    ]


def test_resume_materializes_only_pending_areas_once(spark, workspace, scratch):
    pipeline = Training.from_history(workspace.inputs)
    report_df = training.resume(
        pipeline, workspace, make_df(spark, "load_area string", [("WEST",)])
    )
    assert collect_column(
        report_df.filter("status = 'trained'"), "load_area", "load_area"
    ) == ["EAST"]
    assert (
        len(read_scratch_column(scratch, "mw_lag_72"))
        == pipeline.features.filter("load_area != 'WEST'").count()
    )


def test_trees_are_written_directly_to_model_store(workspace, scratch):
    training.fit_and_save_history_models(workspace)
    assert workspace.models.load().forests.trees.count() == 2 * 300
    assert not read_scratch_column(scratch, "tree")


def test_feature_importances_are_aggregated_during_training(
    spark, workspace, scratch, capsys
):
    importances_df = models.top_importances(spark, workspace.inputs.folder)
    importances_df.explain()
    assert capsys.readouterr().out.count("FlatMapGroupsInArrow") == 1
    assert collect_column(importances_df, "place", "load_area", "place") == 2 * list(
        range(1, 21)
    )
    assert not read_scratch_column(scratch, "tree")


def test_validation_forests_are_trained_once_and_not_materialized(
    workspace, scratch, capsys
):
    pipeline = Training.from_history(workspace.inputs)
    predictions_df = pipeline.val_predictions()
    predictions_df.explain()
    assert capsys.readouterr().out.count("FlatMapGroupsInArrow") == 1
    assert predictions_df.dropna().count() == pipeline.rows("val").count() > 0
    assert not read_scratch_column(scratch, "tree")


def test_lag_selection_shuffles_only_aggregated_moments(workspace, capsys):
    select_lags(Training.from_history(workspace.inputs).rows("train")).explain()
    upstream_plan = capsys.readouterr().out.partition(" MapInArrow ")[2]
    assert "Scan" in upstream_plan and "hashpartitioning" not in upstream_plan


def test_training_codegen_stays_below_jit_method_size_limit(spark, workspace, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        fitted_models = Training.from_history(workspace.inputs).fit_final(
            single_use=True
        )
        fitted_models.forests.trees.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8_000


def test_standardization_materializes_only_lag_features(spark, workspace, scratch):
    selection.standardize_lags(spark, workspace.inputs.folder)
    assert read_scratch_column(scratch, "mw_lag_72") and not read_scratch_column(
        scratch, "temp_rolling_24"
    )


def test_rereading_training_rows_skips_timezone_conversion(workspace, capsys):
    Training.from_history(workspace.inputs).rows("train").select("split").explain()
    plan = capsys.readouterr().out
    assert "Scan" in plan and "from_utc_timestamp" not in plan

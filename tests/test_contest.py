"""Tests for model selection and feature drift between training and next-day scoring inputs."""

import re

import numpy as np
import pytest

from morrowatt.columns import CATEGORICAL_INPUTS
from morrowatt.queries import features_sql, models, selection_sql
from morrowatt.queries.selection import ridge_baseline
from tests import grid
from tests.support import connect_duckdb, session_settings, to_pandas


@pytest.fixture
def workspace(spark, tmp_path, monkeypatch):
    """Extend the grid with a FLAT area and two opposite step-function areas only trees can fit."""
    step_sizes = {"STEP_UP": 50, "STEP_DOWN": -50}
    monkeypatch.setattr(
        grid, "AREAS", grid.AREAS | dict.fromkeys(["FLAT", *step_sizes], (3, 0.0, 70))
    )
    tables = grid.make_grid_tables()
    # Round to whole degrees so the random forest's bin edges can align with the step thresholds.
    for row in tables["weather_hourly"]:
        row["temp"] = (
            round(row["temp"]) if row["load_area"] in step_sizes else row["temp"]
        )
    temps = {
        (row["load_area"], row["time"]): row["temp"] for row in tables["weather_hourly"]
    }
    for row in tables["metered_load"]:
        if (area := row["load_area"]) in step_sizes:
            row["mw"] = 100.0 + step_sizes[area] * (
                10 < temps[area, row["datetime_beginning_utc"]] < 14
            )
    return grid.make_workspace(spark, tmp_path, **tables)


def test_drift_matches_pandas_reference(spark, awkward_dir):
    examples_pdf, unimputed_pdf, scoring_pdf = (
        connect_duckdb(awkward_dir).sql(statement).df()
        for statement in (
            selection_sql.MODEL_INPUTS,
            features_sql.PREDICTION_FEATURES,
            features_sql.SCORING_INPUTS,
        )
    )
    drift_pdf = to_pandas(models.scoring_input_drift(spark, awkward_dir))
    expected_areas = set(
        examples_pdf["load_area"][examples_pdf["split"] == "val"]
    ) & set(scoring_pdf["load_area"])
    assert drift_pdf["load_area"].value_counts().to_dict() == dict.fromkeys(
        expected_areas, 24
    )
    assert drift_pdf["filled_hours"].any() and drift_pdf["outside_hours"].any()
    for area, feature, *actual in drift_pdf.itertuples(index=False):
        train_values = examples_pdf[feature][
            (examples_pdf["load_area"] == area) & (examples_pdf["split"] != "test")
        ]
        scoring_values = scoring_pdf[feature][scoring_pdf["load_area"] == area]
        if feature in CATEGORICAL_INPUTS:
            expected = [
                0,
                (~scoring_values.isin(train_values)).sum(),
                np.nan,
                np.nan,
                np.nan,
            ]
        else:
            low, high = train_values.min(), train_values.max()
            imputed_count = (
                unimputed_pdf[feature][unimputed_pdf["load_area"] == area].isna().sum()
            )
            mean_shift = (
                (scoring_values.mean() - train_values.mean()) / train_values.std(ddof=0)
                if high - low >= 1e-6
                else np.nan
            )
            expected = [
                imputed_count,
                (~scoring_values.between(low - 1e-9, high + 1e-9)).sum(),
                low,
                high,
                mean_shift,
            ]
        assert actual == pytest.approx(
            [len(scoring_values), *expected], abs=1e-6, nan_ok=True
        )


def test_drift_aggregates_training_rows_with_whole_stage_codegen(
    spark, workspace, capsys
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        models.scoring_input_drift(spark, workspace.inputs.folder).explain()
    plan_nodes = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "partial_stddev_pop" in line
    ]
    assert plan_nodes and all(
        re.search(r"\*\(\d+\) HashAggregate", node) for node in plan_nodes
    )

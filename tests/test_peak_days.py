from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from morrowatt.models.peak_days import build_daily_features, with_peak_probability
from morrowatt.plans.peak_outlook import build_peak_outlook
from morrowatt.sources.scratch import materialize
from tests.grid import AS_OF, make_grid_tables, make_workspace
from tests.support import collect_column, to_pandas


@pytest.fixture(scope="module")
def workspace(spark, tmp_path_factory):
    return make_workspace(spark, tmp_path_factory.mktemp("grid"), **make_grid_tables())


@pytest.fixture(scope="module")
def days(workspace):
    inputs = workspace.inputs
    return materialize(
        build_daily_features(inputs.load_history(), inputs.table("weather_hourly"))
    )


def first_changed_day(workspace, baseline_df, readings_df):
    rebuilt_df = build_daily_features(
        readings_df, workspace.inputs.table("weather_hourly")
    )
    before, after = (
        to_pandas(df.drop("is_peak_day"), "load_area", "local_date")
        for df in (baseline_df, rebuilt_df)
    )
    is_unchanged = np.isclose(
        before.iloc[:, 2:], after.iloc[:, 2:], rtol=0, atol=1e-9
    ).all(axis=1)
    return before["local_date"][~is_unchanged].min()


def test_daily_features_use_only_load_available_on_previous_day(workspace, days):
    # Double the load from November 1 local time onward, just before DST ends.
    doubled_df = workspace.inputs.load_history().selectExpr(
        "* EXCEPT (mw)", "if(ts >= '2025-11-01T04:00:00Z', 2, 1) * mw AS mw"
    )
    assert first_changed_day(workspace, days, doubled_df) == date(
        2025, 11, 1
    ) + timedelta(days=3)


def test_late_restatement_does_not_leak_into_earlier_features(workspace, days):
    readings_df = workspace.inputs.load_history()
    restated_df = readings_df.where("ts < '2025-11-05'").selectExpr(
        "* EXCEPT (reading_id, mw, received_at)",
        "reading_id + 1000000 AS reading_id",
        "2 * mw AS mw",
        "timestamp '2025-11-10 17:00:01Z' AS received_at",
    )
    assert first_changed_day(
        workspace, days, readings_df.unionByName(restated_df)
    ) == date(2025, 11, 12)


def test_future_days_have_latest_peak_and_reloaded_model_reproduces_scores(
    workspace, days
):
    future_df = days.where(days["local_date"] > AS_OF)
    assert future_df.count() and future_df.where("latest_peak = 0").isEmpty()
    outlook_df = build_peak_outlook(workspace, AS_OF).where("period = 'coming'")
    rescored_df = with_peak_probability(
        future_df, PipelineModel.load(workspace.peak_day_model)
    )
    expected, actual = (
        collect_column(df, "peak_probability", "load_area", "local_date")
        for df in (outlook_df, rescored_df)
    )
    assert actual == pytest.approx(expected)

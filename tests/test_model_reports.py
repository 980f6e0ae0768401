"""Test the invariants and holdout accuracy of reports built from fitted forests."""

import numpy as np
import pytest

from morrowatt.columns import CANDIDATE_LAGS, CATEGORICAL_INPUTS, WEATHER_INPUTS
from morrowatt.queries import (
    features_sql,
    models,
    patterns_sql,
    selection_sql,
)
from tests.support import connect_duckdb, to_pandas


@pytest.fixture(scope="module")
def examples(awkward_dir):
    return connect_duckdb(awkward_dir).sql(selection_sql.MODEL_INPUTS).df()


@pytest.fixture(scope="module")
def report(spark, awkward_dir):
    return to_pandas(models.train_all_areas(spark, awkward_dir), "load_area").set_index(
        "load_area"
    )


@pytest.fixture(scope="module")
def trained(report):
    return report[report["status"] == "trained"]


@pytest.fixture(scope="module")
def importances(spark, awkward_dir):
    return to_pandas(
        models.feature_importances(spark, awkward_dir), "load_area", "feature_no"
    )


@pytest.fixture(scope="module")
def hourly(spark, awkward_dir):
    return to_pandas(models.score_hourly(spark, awkward_dir), "load_area", "ts")


def test_reports_status_and_row_counts_for_every_registered_area(
    report, trained, examples
):
    assert set(trained.index) == {"NORTH", "OLD", "FLAT"}
    assert report["status"][
        ["HOLLOW", "SHORT", "LOCKED", "DRY", "SILENT"]
    ].tolist() == [
        "empty_split",
        "too_short",
        "too_short",
        "no_features",
        "no_features",
    ]
    row_counts = examples.value_counts(["load_area", "split"])
    for split in ("train", "val", "test"):
        assert report[f"rows_{split}"].tolist() == [
            row_counts.get((area, split), 0) for area in report.index
        ]
    assert report.drop(trained.index).iloc[:, 4:].isna().all(axis=None)
    assert trained.loc["FLAT", ["val_rmse", "test_rmse", "mean_rmse"]].tolist() == [
        0,
        0,
        0,
    ]


def test_holdout_predictions_reproduce_reported_rmse(
    spark, awkward_dir, trained, examples
):
    predictions = to_pandas(models.forest_holdout_predictions(spark, awkward_dir))
    assert len(predictions) == trained[["rows_val", "rows_test"]].to_numpy().sum()
    training_splits = {"val": ["train"], "test": ["train", "val"]}
    for (area, split), split_pdf in predictions.groupby(["load_area", "split"]):
        area_examples = examples[examples["load_area"] == area]
        train_labels = area_examples["mw"][
            area_examples["split"].isin(training_splits[split])
        ]
        assert (
            split_pdf["predicted_mw"]
            .between(train_labels.min(), train_labels.max())
            .all()
        )
        rmse = np.sqrt(np.mean((split_pdf["predicted_mw"] - split_pdf["mw"]) ** 2))
        assert trained.loc[area, f"{split}_rmse"] == pytest.approx(rmse)
        if split == "test":
            baseline_rmse = np.sqrt(
                np.mean((train_labels.mean() - split_pdf["mw"]) ** 2)
            )
            assert trained.loc[area, "mean_rmse"] == pytest.approx(baseline_rmse)


def test_resumed_training_skips_registered_models(spark, awkward_dir, report):
    resumed_report = to_pandas(models.resume_training(spark, awkward_dir)).set_index(
        "load_area"
    )
    assert resumed_report["status"].to_dict() == report["status"].to_dict() | {
        "OLD": "skipped"
    }
    assert resumed_report["test_rmse"]["NORTH"] == pytest.approx(
        report["test_rmse"]["NORTH"], rel=1e-12
    )


def test_importances_include_every_encoded_feature(importances, trained, examples):
    for area, area_pdf in importances.groupby("load_area"):
        train_examples = examples[
            (examples["load_area"] == area) & (examples["split"] != "test")
        ]
        indicators = [
            f"{c}={v}"
            for c in CATEGORICAL_INPUTS
            for v in sorted(train_examples[c].unique())
        ]
        lags = trained.loc[area, "selected_lags"].tolist()
        assert lags == [lag for lag in CANDIDATE_LAGS if lag in lags]
        assert area_pdf["feature"].tolist() == WEATHER_INPUTS + lags + indicators
        assert area_pdf["feature_no"].tolist() == list(range(len(area_pdf)))
    totals = importances.groupby("load_area")["importance"].sum().to_dict()
    assert totals == pytest.approx({"NORTH": 1, "OLD": 1, "FLAT": 0})
    assert importances["importance"].min() == 0


def test_top_importances(spark, awkward_dir, importances):
    top_features = to_pandas(
        models.top_importances(spark, awkward_dir), "load_area", "place"
    )
    sort_columns = ["load_area", "importance", "feature"]
    ranked = importances.sort_values(sort_columns, ascending=[True, False, True])
    assert (
        top_features["feature"].tolist()
        == ranked.groupby("load_area").head(20)["feature"].tolist()
    )
    assert top_features["place"].tolist() == list(range(1, 21)) * 3


def test_grouped_importances(spark, awkward_dir, importances):
    grouped = to_pandas(
        models.grouped_importances(spark, awkward_dir), "load_area", "column_name"
    )
    source_columns = importances["feature"].str.split("=").str[0]
    expected = importances.groupby(["load_area", source_columns])["importance"].agg(
        ["size", "sum"]
    )
    np.testing.assert_allclose(grouped[["features", "importance"]], expected)
    for _, area_pdf in grouped.groupby("load_area"):
        ranked = area_pdf.sort_values(
            ["importance", "column_name"], ascending=[False, True]
        )
        assert ranked["place"].tolist() == list(range(1, len(area_pdf) + 1))


def test_model_store_roundtrip_preserves_predictions(spark, awkward_dir, trained):
    checks = to_pandas(models.model_store_roundtrip(spark, awkward_dir)).set_index(
        "load_area"
    )
    assert set(checks.index[checks["status"] == "loaded"]) == set(trained.index)
    for area, check in checks.loc[trained.index].iterrows():
        assert (check["rows_checked"], check["rows_changed"]) == (
            trained["rows_test"][area],
            0,
        )
        assert list(check["numeric_inputs"]) == [
            *WEATHER_INPUTS,
            *trained["selected_lags"][area],
        ]
        assert list(check["categorical_inputs"]) == CATEGORICAL_INPUTS


def test_scores_every_input_row_for_trained_areas(awkward_dir, hourly, trained):
    scoring_pdf = (
        connect_duckdb(awkward_dir)
        .sql(features_sql.SCORING_INPUTS)
        .order("load_area, ts")
        .df()
    )
    assert (
        hourly["ts"].tolist()
        == scoring_pdf["ts"][scoring_pdf["load_area"].isin(trained.index)].tolist()
    )
    assert set(hourly["predicted_mw"][hourly["load_area"] == "FLAT"]) == {0.1}


def test_daily_forecasts_match_hourly_predictions(spark, awkward_dir, hourly, report):
    forecasts_by_area = {
        row.load_area: row
        for row in models.forecast_all_areas(spark, awkward_dir).collect()
    }
    assert set(forecasts_by_area) == set(report.index)
    for area, area_pdf in hourly.groupby("load_area"):
        mw_by_hour = area_pdf.set_index("hour")["predicted_mw"]
        loads = [
            round(mw_by_hour[hour]) if hour in mw_by_hour else None
            for hour in range(24)
        ]
        assert forecasts_by_area.pop(area)[2:] == (
            "ok",
            len(area_pdf),
            loads,
            mw_by_hour.idxmax(),
            1,
        )
    assert {(row.status, row.loads) for row in forecasts_by_area.values()} == {
        ("no_model", None)
    }


def test_full_run_outputs_line_with_expected_field_count_per_market(spark, awkward_dir):
    markets = to_pandas(models.run_all_tasks(spark, awkward_dir), "market_id")
    assert markets[["areas", "forecast_areas"]].to_numpy().tolist() == [
        [2, 2],
        [6, 1],
        [6, 0],
    ]
    assert (markets["line"].str.count(",") + 1).tolist() == markets[
        "field_count"
    ].tolist()
    assert markets["field_count"].tolist() == [53, 157, 157]


def test_pooled_forest_scales_per_area_and_supports_short_histories(
    spark, awkward_dir, examples
):
    pooled_report = to_pandas(models.pooled_forest(spark, awkward_dir)).set_index(
        "load_area"
    )
    assert set(pooled_report.index) == {"NORTH", "OLD", "FLAT", "HOLLOW"}
    assert pooled_report.notna().all(axis=None)
    for area, area_pdf in examples.groupby("load_area"):
        is_test = area_pdf["split"] == "test"
        test_labels = area_pdf["mw"][is_test]
        scale = area_pdf["mw"][~is_test].mean()
        expected = [
            len(test_labels),
            scale,
            np.sqrt(np.mean((test_labels - scale) ** 2)),
        ]
        metrics = pooled_report.loc[area, ["rows_test", "scale_mw", "mean_rmse"]]
        assert metrics.tolist() == pytest.approx(expected)
    assert (
        pooled_report.loc["NORTH", "test_rmse"]
        < 0.6 * pooled_report.loc["NORTH", "mean_rmse"]
    )


def test_backtest_covers_every_day_with_final_meter_readings(spark, awkward_dir):
    backtest = to_pandas(
        models.rolling_origin_backtest(spark, awkward_dir), "load_area", "target_date"
    )
    forecasts = backtest[backtest["status"] == "ok"]
    assert len(forecasts) > 10 and forecasts.drop(columns="naive_rmse").notna().all(
        axis=None
    )
    registered_peaks_sql = (
        f"FROM ({patterns_sql.DAILY_PEAKS}) SEMI JOIN load_areas USING (load_area)"
    )
    daily_peaks = (
        connect_duckdb(awkward_dir)
        .sql(registered_peaks_sql)
        .filter("year(local_date) >= 2018")
    )
    expected = daily_peaks.select("load_area, local_date, hours, peak_hour")
    actual = backtest[["load_area", "target_date", "metered_hours", "actual_peak_hour"]]
    assert list(actual.itertuples(index=False, name=None)) == sorted(
        expected.fetchall()
    )


def test_peak_day_labels_match_monthly_top_peak_days(spark, awkward_dir):
    holdout_days = (
        models.peak_day_model(spark, awkward_dir).where("period = 'holdout'").collect()
    )
    monthly_peaks = (
        connect_duckdb(awkward_dir)
        .sql(patterns_sql.TOP_PEAK_DAYS)
        .select("load_area, local_date")
    )
    peak_days = set(monthly_peaks.fetchall())
    assert {day.actual_peak_day for day in holdout_days} == {0, 1}
    assert all(
        day.actual_peak_day == (tuple(day[:2]) in peak_days) for day in holdout_days
    )


@pytest.mark.parametrize("query", [models.train_all_areas, models.pooled_forest])
def test_forests_outperform_mean_baseline_on_holdout(spark, sample_dir, query):
    errors = to_pandas(query(spark, sample_dir).where("mean_rmse > 0"))
    assert (errors["test_rmse"] / errors["mean_rmse"]).median() < 0.6


def test_peak_day_model_outperforms_random_baseline_on_holdout(spark, sample_dir):
    predictions = to_pandas(models.peak_day_model(spark, sample_dir))
    holdout_days = predictions[predictions["period"] == "holdout"]
    predicted_peaks = holdout_days[holdout_days["predicted_peak_day"] == 1]
    assert (
        predicted_peaks["actual_peak_day"].mean()
        > 2 * holdout_days["actual_peak_day"].mean()
    )
    assert (
        predicted_peaks["actual_peak_day"].sum()
        > 0.4 * holdout_days["actual_peak_day"].sum()
    )
    future_days = predictions[predictions["period"] == "coming"]
    assert len(future_days) and future_days["peak_probability"].between(0, 1).all()


@pytest.mark.parametrize(
    "query",
    [
        models.run_all_tasks,
        models.pooled_forest,
        models.best_model_per_area,
        models.scoring_input_drift,
        models.rolling_origin_backtest,
        models.peak_day_model,
    ],
)
def test_empty_tables_give_empty_reports(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()

"""Compare elastic net, ridge and temperature response fits with reference solutions on the full data."""

import numpy as np
import pytest

from morrowatt.columns import CANDIDATE_LAGS, CATEGORICAL_INPUTS, NUMERIC_INPUTS
from morrowatt.models import elastic_net
from morrowatt.models.moments import Moments
from morrowatt.models.selection import get_top_correlated_lags, select_lags
from morrowatt.queries import hourly_sql, patterns, selection, selection_sql
from tests.support import HOUR, connect_duckdb, make_df, to_pandas, utc


@pytest.fixture(scope="module", params=["tiny_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def examples(folder):
    return (
        connect_duckdb(folder)
        .sql(selection_sql.MODEL_INPUTS)
        .order("load_area, ts")
        .df()
    )


def standardize_lags(pdf):
    lags = pdf[CANDIDATE_LAGS].to_numpy()
    has_variance = np.ptp(lags, axis=0) > 0
    return (lags - lags.mean(axis=0)) / np.where(has_variance, lags.std(axis=0), np.inf)


def proximal_gradient_fit(x, y, alpha, l1_ratio):
    """Return elastic net weights and intercept by proximal gradient descent, independent of the library solver."""
    x_centered = x - x.mean(axis=0)
    weights = np.zeros(x.shape[1])
    gram = x_centered.T @ x_centered / len(y)
    xy_covariance = x_centered.T @ (y - y.mean()) / len(y)
    step_size = 1 / (np.linalg.norm(gram, 2) + alpha)
    for _ in range(20_000):
        updated_weights = weights - step_size * (
            gram @ weights - xy_covariance + alpha * (1 - l1_ratio) * weights
        )
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - step_size * alpha * l1_ratio, 0
        )
    return weights, y.mean() - x.mean(axis=0) @ weights


def test_pooled_moments_match_full_dataset_moments():
    values = np.random.default_rng(0).normal(1e6, 1, size=(100, 3))
    values[:, 2] = 0.1
    merged = Moments.pooled(map(Moments.of, np.split(values, [1, 40])))
    np.testing.assert_allclose(merged.covariance, np.cov(values.T, ddof=0), atol=1e-9)
    assert (merged.mean[2], merged.scatter[2, 2]) == (0.1, 0)


def test_single_feature_weight_matches_closed_form_solution():
    weights = elastic_net.solve_elastic_net(
        np.ones((1, 1)), np.array([10.0]), np.array([0.4]), np.array([0.6])
    )
    assert weights.item() == pytest.approx(6)


def test_cross_validation_errors(spark, folder, examples):
    errors = to_pandas(selection.elastic_net_cv_errors(spark, folder))
    train_by_area = examples[examples["split"] == "train"].groupby("load_area")
    fitted_areas = {
        area
        for area, area_pdf in train_by_area
        if len(area_pdf) >= 3 and area_pdf["mw"].nunique() > 1
    }
    assert errors.groupby("load_area").size().to_dict() == dict.fromkeys(
        fitted_areas, 300
    )
    for grid_point in errors[errors["step"].isin([0, 37, 99])].itertuples():
        area_pdf, l1_ratio = train_by_area.get_group(grid_point.load_area), float(
            grid_point.l1_ratio
        )
        x = standardize_lags(area_pdf)
        y = area_pdf["mw"].to_numpy()
        max_abs_covariance = np.abs(x.T @ (y - y.mean())).max() / len(y)
        assert grid_point.alpha == pytest.approx(
            max_abs_covariance / l1_ratio * 0.001 ** (grid_point.step / 99)
        )
        fold_errors = []
        for fold in np.array_split(np.arange(len(y)), 3):
            train_data = np.delete(x, fold, axis=0), np.delete(y, fold)
            weights, intercept = proximal_gradient_fit(
                *train_data, grid_point.alpha, l1_ratio
            )
            fold_errors.append(np.mean((x[fold] @ weights + intercept - y[fold]) ** 2))
        assert grid_point.cv_mse == pytest.approx(np.mean(fold_errors), rel=1e-8)


def test_selects_lags_with_nonzero_weights(spark, folder, examples):
    selection_by_area = to_pandas(selection.elastic_net_select(spark, folder)).groupby(
        "load_area"
    )
    for area, area_pdf in examples[examples["split"] == "train"].groupby("load_area"):
        lags = (
            selection_by_area.get_group(area).set_index("lag_name").loc[CANDIDATE_LAGS]
        )
        first_row = lags.iloc[0]
        assert first_row["train_rows"] == len(area_pdf)
        if first_row["l1_ratio"] is None:
            assert lags["fallback"].all() and lags["selected"].sum() == 2
            continue
        penalty = first_row["alpha"], float(first_row["l1_ratio"])
        weights, _ = proximal_gradient_fit(
            standardize_lags(area_pdf), area_pdf["mw"].to_numpy(), *penalty
        )
        np.testing.assert_allclose(lags["coefficient"], weights, atol=1e-6)
        assert lags["selected"].tolist() == (weights != 0).tolist()


def test_selection_falls_back_to_top_correlated_lags_when_folds_disagree(spark):
    # The relationship between lag and load is positive in fold 1, negative in fold 2 and weakly positive in fold 3.
    start = utc("2025-01-01 00:00")
    lag_values = [1, -1, -1, 1, 0.1, -0.1]
    df = make_df(
        spark,
        "load_area string, ts timestamp, mw double, mw_lag_72 double, mw_lag_96 double,"
        " temp_lag_24 double",
        [
            ("A", start + h * HOUR, (-1.0) ** h, 5.0, v, -v)
            for h, v in enumerate(lag_values)
        ],
    )
    lag_selection = to_pandas(select_lags(df), "lag_name")
    assert lag_selection["fallback"].all()
    assert lag_selection["lag_name"][lag_selection["selected"]].tolist() == [
        "mw_lag_96",
        "temp_lag_24",
    ]
    correlated_lags = to_pandas(get_top_correlated_lags(df), "place")
    assert correlated_lags["lag_name"].tolist() == ["mw_lag_96", "temp_lag_24"]


def test_ridge_errors(spark, folder, examples):
    errors = to_pandas(selection.ridge_baseline(spark, folder)).set_index(
        ["load_area", "split"]
    )
    expected = {}
    for area, area_pdf in examples.groupby("load_area"):
        is_train, y = (area_pdf["split"] == "train").to_numpy(), area_pdf[
            "mw"
        ].to_numpy()
        indicators = [
            area_pdf[c] == v
            for c in CATEGORICAL_INPUTS
            for v in area_pdf[c][is_train].unique()
        ]
        x = np.column_stack(
            [np.ones(len(area_pdf)), area_pdf[NUMERIC_INPUTS], *indicators]
        )
        penalty = np.eye(x.shape[1])[1:]
        weights = np.linalg.lstsq(
            np.r_[x[is_train], penalty], np.r_[y[is_train], 0 * penalty[:, 0]]
        )[0]
        squared_errors = area_pdf.assign(square=(x @ weights - y) ** 2)[
            ~is_train
        ].groupby("split")["square"]
        expected |= {
            (area, split): np.sqrt(mse) for split, mse in squared_errors.mean().items()
        }
    assert errors["rmse"].to_dict() == pytest.approx(expected, abs=1e-6)


def test_temperature_response(spark, folder):
    fits = to_pandas(patterns.temperature_response(spark, folder)).set_index(
        "load_area"
    )
    hourly_by_area = (
        connect_duckdb(folder)
        .sql(hourly_sql.LOAD_WITH_WEATHER)
        .df()
        .dropna()
        .groupby("load_area")
    )
    assert set(fits.index) == {
        area for area, area_pdf in hourly_by_area if area_pdf["temp"].nunique() >= 3
    }
    for area, fit in fits.iterrows():
        area_pdf = hourly_by_area.get_group(area)
        temp_delta = area_pdf["temp"] - 18
        x = np.column_stack(
            [
                np.ones(len(area_pdf)),
                (-temp_delta).clip(lower=0),
                temp_delta.clip(lower=0),
            ]
        )
        weights = np.linalg.lstsq(x, area_pdf["mw"])[0]
        rmse = np.sqrt(np.mean((x @ weights - area_pdf["mw"]) ** 2))
        assert fit.tolist() == pytest.approx(
            [len(area_pdf), *weights, rmse], rel=1e-7, abs=1e-6
        )


def test_solver_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(elastic_net, "_TOLERANCE", -1.0)
    with pytest.raises(ArithmeticError, match="did not converge"):
        elastic_net.solve_elastic_net(
            np.eye(2), np.ones(2), np.full(1, 0.1), np.full(1, 0.1)
        )

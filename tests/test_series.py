from datetime import UTC, datetime

import numpy as np
import pytest
from morrowatt.operators import features, peaks, series
from tests.support import HOUR, collect_column, make_df, to_pandas, utc

HOURLY_SCHEMA = "load_area string, ts timestamp, mw double, temp double"

# Start 50 hours before a time block ends so that every series below crosses a block boundary.
START = datetime.fromtimestamp((110 * series.BLOCK_HOURS - 50) * 3600, UTC)


def make_linear_series(spark, hour_offsets):
    return make_df(
        spark,
        HOURLY_SCHEMA,
        [("A", START + h * HOUR, float(h), float(h)) for h in hour_offsets],
    )


def test_missing_hour_does_not_shift_lags(spark):
    df = series.with_window_columns(
        make_linear_series(spark, set(range(101)) - {5}), series.lag_expressions()
    )
    assert collect_column(df.where("mw BETWEEN 76 AND 78"), "mw_lag_72") == [4, None, 6]


def test_rolling_mean_window_excludes_lower_bound(spark):
    df = series.with_window_columns(
        make_linear_series(spark, range(60)), series.rolling_mean_expressions()
    )
    assert collect_column(df.where("mw IN (0, 24, 59)"), "temp_rolling_24") == [
        0,
        12.5,
        47.5,
    ]


def test_300_consecutive_hours_give_60_complete_rows(spark):
    assert (
        features.build_complete_feature_rows(
            make_linear_series(spark, range(300))
        ).count()
        == 60
    )


def test_lags_and_rolling_means_match_pandas_on_long_series_with_gaps(spark):
    rng = np.random.default_rng(0)
    hour_offsets = np.flatnonzero(rng.random(3 * series.BLOCK_HOURS) < 0.7)
    actual = to_pandas(
        features.with_lags_and_rolling_means(
            make_linear_series(spark, hour_offsets.tolist())
        ),
        "ts",
    )
    temperatures = actual.set_index("ts")["temp"]
    expected_lag = temperatures.shift(freq="240h").reindex(temperatures.index)
    assert len(actual) == len(hour_offsets)
    np.testing.assert_allclose(actual["temp_lag_240"], expected_lag)
    np.testing.assert_allclose(
        actual["temp_rolling_72"], temperatures.rolling("72h").mean()
    )


def test_positions_and_gaps_are_computed_across_empty_blocks(spark):
    last_offset = 5 * series.BLOCK_HOURS
    df = make_linear_series(spark, [0, 1, 49, 50, 53, last_offset])
    assert collect_column(series.with_series_position(df), "position") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert collect_column(series.find_gaps(df), "missing_hours", "last_ts") == [
        47,
        2,
        last_offset - 54,
    ]


def test_peak_hour_is_selected_before_rounding(spark):
    hourly_loads = enumerate([43.6, 44.2, 44.2])
    rows = [("A", utc("2025-11-26 05:00") + h * HOUR, mw) for h, mw in hourly_loads]
    df = make_df(spark, "load_area string, ts timestamp, predicted_mw double", rows)
    forecast = peaks.day_forecasts(df).first()
    assert (forecast.peak_hour, forecast.peak_day, forecast.loads) == (
        1,
        1,
        [44] * 3 + [None] * 21,
    )

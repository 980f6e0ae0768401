from datetime import date, datetime

import pytest

from morrowatt.functions.clock import EASTERN, GridCalendar, peak_day_flag
from morrowatt.functions.holidays import us_holidays
from morrowatt.functions.numeric import whole_megawatts
from morrowatt.functions.parsing import parse_decimal, parse_instant
from morrowatt.operators.features import (
    with_calendar_features,
    with_degree_features,
    with_holiday_flags,
)
from tests.support import HOUR, collect_column, make_df, session_settings, utc


def evaluate(spark, data_type, values, column_fn):
    df = make_df(spark, f"at int, value {data_type}", enumerate(values))
    return collect_column(df.withColumn("result", column_fn("value")), "result", "at")


def test_holidays_include_observed_days_and_days_around_thanksgiving():
    holiday_names = us_holidays(2020, 2021)
    assert holiday_names[date(2021, 12, 31)] == "New Year's Day (observed)"
    assert holiday_names[date(2021, 7, 5)] == "Independence Day (observed)"
    assert [holiday_names[date(2020, 11, day)] for day in (25, 26, 27)] == [
        "Thanksgiving Eve",
        "Thanksgiving Day",
        "Black Friday",
    ]
    assert date(2020, 6, 19) not in holiday_names
    assert {day.year for day in holiday_names} == {2020, 2021}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_disambiguates_repeated_dst_hour_in_any_session_timezone(spark, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamps = [(utc("2025-11-02 05:00"),), (utc("2025-11-02 06:00"),)]
        df = with_calendar_features(make_df(spark, "ts timestamp", timestamps))
        assert collect_column(df, "ts_local") == [datetime(2025, 11, 2, 1)] * 2
        assert collect_column(df, "dayofweek") == [6, 6]
        assert collect_column(df, "is_daylight_savings") == [True, False]


def test_detects_dst_in_southern_hemisphere(spark):
    timestamps = [(utc("2025-01-15 00:00"),), (utc("2025-07-15 00:00"),)]
    df = with_calendar_features(
        make_df(spark, "ts timestamp", timestamps), GridCalendar("Australia/Sydney")
    )
    assert collect_column(df, "hour") == [11, 10]
    assert collect_column(df, "is_daylight_savings") == [True, False]


def test_holiday_flags_use_local_date(spark):
    timestamps = [(utc("2024-11-29 03:00"),), (utc("2024-11-29 05:00"),)]
    df = with_holiday_flags(
        with_calendar_features(make_df(spark, "ts timestamp", timestamps))
    )
    assert collect_column(df, "is_thanksgiving") == [True, False]
    assert collect_column(df, "is_black_friday") == [False, True]
    assert collect_column(df, "is_holiday") == [True, True]


@pytest.mark.parametrize(
    ("day", "hours"),
    [(date(2024, 3, 10), 23), (date(2024, 11, 3), 25), (date(2024, 11, 4), 24)],
)
def test_day_bounds_handle_dst_transitions(day, hours):
    first_hour, last_hour = EASTERN.day_bounds(day)
    assert last_hour - first_hour == (hours - 1) * HOUR


def test_peak_day_flag(spark):
    days = [date(2019, 11, day) for day in range(23, 28)] + [date(2019, 10, 25)]
    assert evaluate(spark, "date", days, peak_day_flag) == [0, 1, 1, 1, 0, 0]


def test_whole_megawatts_rounds_half_to_even(spark):
    values = [2.5, 3.5, -2.5, 0.49999999999999994, None, 2.0**63, -(2.0**63)]
    assert evaluate(spark, "double", values, whole_megawatts) == [
        2,
        4,
        -2,
        0,
        None,
        None,
        -(2**63),
    ]


def test_degree_features_are_null_for_null_temperature(spark):
    df = with_degree_features(
        make_df(spark, "at int, temp double", enumerate([10.0, 18.0, 25.0, None]))
    )
    assert collect_column(df, "hdd", "at") == [8, 0, 0, None]
    assert collect_column(df, "cdd", "at") == [0, 0, 7, None]


def test_timestamps_are_parsed_strictly(spark):
    # The malformed timestamps are synthetic test cases.
    expected = {
        "11/2/2025 12:05:00 AM": utc("2025-11-02 00:05"),
        "2025-11-02T01:00:00": utc("2025-11-02 01:00"),
        "2025-11-02 01:00:00-04:00": utc("2025-11-02 05:00"),
        "2025-02-29 01:00:00": None,
        "2025-11-02": None,
        "2025-11-02 01:00:00\n": None,
        None: None,
    }
    assert evaluate(spark, "string", expected, parse_instant) == list(expected.values())


def test_decimals_are_parsed_strictly(spark):
    expected = {
        "-1.50": -1.5,
        "007": 7,
        "1e3": None,
        " 1": None,
        "NaN": None,
        "9" * 400: None,
    }
    assert evaluate(spark, "string", expected, parse_decimal) == list(expected.values())

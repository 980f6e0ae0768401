"""Small test cases with expected results computed by hand, not by a reference implementation."""

from datetime import date

import pytest
from morrowatt.queries import accuracy, hourly, submissions
from tests.grid import make_grid_tables
from tests.support import HOUR, collect_column, utc, write_inputs

MIDNIGHT = utc("2025-01-10 05:00")


def make_reading(reading_id, ts, mw, received_at=MIDNIGHT):
    keys = {"reading_id": reading_id, "load_area": "A", "datetime_beginning_utc": ts}
    return keys | {"mw": mw, "file_year": 2025, "received_at": received_at}


def make_submission(submission_id, csv_line, market_id=1):
    return (submission_id, market_id, "team", MIDNIGHT, csv_line)


def line(load, day="2025-01-10", peak_hour=7):
    return ",".join(map(str, [day, *[load] * 24, peak_hour, 0]))


def test_validation_assigns_status_for_each_submission_error(spark, tmp_path):
    lines = [line(1), line(2), line(3, "2025-02-30"), line(4) + ",", line("nan"), None]
    submission_rows = [
        *(make_submission(i, text) for i, text in enumerate(lines)),
        make_submission(9, line(5), 2),
    ]
    folder = write_inputs(
        tmp_path, load_areas=[("A", 1, None)], peer_submissions=submission_rows
    )
    assert collect_column(
        submissions.validate_submissions(spark, folder), "status", "submission_id"
    ) == [
        "superseded",
        "current",
        "bad_date",
        "bad_width",
        "bad_value",
        "bad_date",
        "unknown_market",
    ]


def test_submission_is_scored_against_latest_readings(spark, tmp_path):
    readings = [make_reading(hour, MIDNIGHT + hour * HOUR, 100.0) for hour in range(24)]
    restated_mw = {9: 108.0, 10: 104.0, 11: 96.0}
    readings += [
        make_reading(30 + hour, MIDNIGHT + hour * HOUR, mw)
        for hour, mw in restated_mw.items()
    ]
    submission_rows = [make_submission(1, line(500)), make_submission(2, line(100))]
    folder = write_inputs(
        tmp_path,
        load_areas=[("A", 1, None)],
        metered_load=readings,
        peer_submissions=submission_rows,
    )
    (score,) = accuracy.score_submissions(spark, folder).collect()
    # The squared errors are 64, 16 and 16 over 24 hours.
    assert score[3:] == (24, pytest.approx(2), 1, 0)


def test_lags_use_readings_as_of_noon_on_previous_day(spark, tmp_path):
    noon_cutoff = utc("2025-01-09 17:00")
    one_second = HOUR / 3600
    readings = [
        make_reading(1, MIDNIGHT - 72 * HOUR, 1.0, noon_cutoff - HOUR),
        make_reading(2, MIDNIGHT - 72 * HOUR, 2.0, noon_cutoff),
        make_reading(3, MIDNIGHT - 72 * HOUR, 3.0, noon_cutoff + one_second),
        make_reading(4, MIDNIGHT - 96 * HOUR, 4.0, noon_cutoff + one_second),
        make_reading(5, MIDNIGHT - 120 * HOUR, 5.0, noon_cutoff),
        make_reading(6, MIDNIGHT, 6.0),
    ]
    lags_df = hourly.point_in_time_lags(
        spark, write_inputs(tmp_path, metered_load=readings)
    )
    assert [
        collect_column(lags_df, f"mw_lag_{hours}")[-1] for hours in (72, 96, 120, 144)
    ] == [2, 5, 5, None]

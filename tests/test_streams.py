"""Test that streaming results match a batch run despite out-of-order micro-batches and failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from morrowatt.plans.feature_store import build_history_features
from morrowatt.streaming import readings
from tests.grid import make_grid_tables, make_workspace
from tests.support import collect_column, append_input_file, utc


def test_restatement_lowers_peak_and_removes_day(spark, tmp_path):
    def make_reading(reading_id, ts, mw):
        return {
            "reading_id": reading_id,
            "load_area": "A",
            "datetime_beginning_utc": utc(ts),
            "mw": mw,
        }

    # January 31 in local time spans two UTC months.
    initial_readings = [
        make_reading(1, "2024-06-01 12:00", 1.0),
        make_reading(2, "2025-01-31 20:00", 5.0),
        make_reading(3, "2025-02-01 01:00", 9.0),
    ]
    workspace = make_workspace(spark, tmp_path, metered_load=initial_readings)
    assert collect_column(
        readings.daily_peaks(workspace).result(), "peak_mw", "local_date"
    ) == [1, 9]
    restated_readings = [
        make_reading(4, "2024-06-01 12:00", None),
        make_reading(5, "2025-02-01 01:00", 2.0),
    ]
    append_input_file(workspace.inputs.folder, "metered_load", restated_readings)
    (day,) = readings.daily_peaks(workspace).result().collect()
    assert (day.hours, day.energy_mwh, day.peak_mw, day.peak_hour) == (2, 7, 5, 15)

"""Synthetic grid data generated from a known load function, for model and job tests."""

from datetime import date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import numpy as np
from pyspark.sql import SparkSession

from morrowatt.models.elastic_net import PenaltyGrid
from morrowatt.models.trees import ForestSettings
from morrowatt.plans.training import TrainingSettings
from morrowatt.plans.workspace import Workspace
from morrowatt.sources.inputs import Inputs
from tests.support import HOUR, utc, write_inputs

AS_OF = date(2025, 11, 25)
LAST_METERED = utc("2025-11-23 04:00")
SMALL_MODELS = TrainingSettings(
    grid=PenaltyGrid(steps=10), forest=ForestSettings(trees=20)
)

# Area -> (market ID, size in MW, days of history). NEW has too little history to train on.
AREAS = {
    "EAST": (1, 1000.0, 70),
    "WEST": (1, 50.0, 70),
    "NEW": (2, 10.0, 12),
    "IDLE": (2, 0.0, 0),
}


def true_load(size: float, ts: datetime, temp: float) -> float:
    """Return the noise-free load: a daily cycle peaking at 18:00, a weekend dip and a heating term."""
    local_ts = ts.astimezone(ZoneInfo("America/New_York"))
    daily_cycle = 0.2 * np.cos((local_ts.hour - 18) / 24 * 2 * np.pi)
    return size * (
        1 + daily_cycle - 0.1 * (local_ts.weekday() >= 5) + 0.005 * max(18 - temp, 0)
    )


def make_grid_tables(last_metered: datetime = LAST_METERED) -> dict[str, list[dict]]:
    rng = np.random.default_rng(1)
    load, weather = [], []
    for area, (_, size, history_days) in AREAS.items():
        for step in range(1 - 24 * history_days, 5 * 24 if history_days else 0):
            ts = last_metered + step * HOUR
            temp = round(12 + 6 * np.sin(step / 50) + rng.normal(), 1)
            weather.append(
                {"obs_id": len(weather), "load_area": area, "time": ts, "temp": temp}
            )
            if step <= 0:
                load.append(
                    {
                        "reading_id": len(load),
                        "datetime_beginning_utc": ts,
                        "load_area": area,
                        "mw": round(
                            true_load(size, ts, temp) * rng.normal(1, 0.005), 3
                        ),
                        "file_year": 2025,
                        "received_at": ts + 30 * HOUR,
                    }
                )
    load_areas = [
        {"load_area": area, "market_id": config[0]} for area, config in AREAS.items()
    ]
    return {"metered_load": load, "weather_hourly": weather, "load_areas": load_areas}


def make_workspace(spark: SparkSession, folder: Path, **tables) -> Workspace:
    """Write the given input tables and return a workspace that reads them."""
    return Workspace(
        Inputs(spark, write_inputs(folder / "inputs", **tables)), str(folder / "work")
    )

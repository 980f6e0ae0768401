"""Small edge-case input tables. All data, including the corrupted text, is synthetic."""

import itertools
import math
import random
from datetime import datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

from tests.support import HOUR, utc, write_inputs

NAN, INF = float("nan"), float("inf")
EASTERN = ZoneInfo("America/New_York")
LAST_METERED = utc("2025-11-22 04:00")

# Area codes that are easily corrupted by path encoding, CSV parsing or type inference.
EMOJI_CODE = "\N{ELECTRIC PLUG}"
EDGE_CASE_AREA_CODES = [
    "",
    " ",
    "007",
    "7",
    "a/b=c%20",
    'q"uo,te',
    "Ünï",
    "NORTH ",
    "north",
    "_x",
    EMOJI_CODE,
]

RAW_TIMESTAMPS = [
    "11/20/2025 5:00:00 AM",
    "11/20/2025 12:00:00 AM",
    "11/20/2025 12:30:15 PM",
    "01/02/2025 03:04:05 PM",
    "3/9/2025 2:30:00 AM",
    "2025-03-30 01:30:00",
    "2025-11-20T06:00:00",
    "2025-11-20T07:00:00Z",
    "2025-11-20 03:00:00-05:00",
    "2025-11-20 14:30:00+05:30",
    "2024-02-29 00:00:00",
    "2025-02-29 00:00:00",
    "2025-11-20 24:00:00",
    "2025-11-20 05:00:60",
    "2025-11-20 05:00",
    "2025-11-20 05:00:00.5",
    "2025-11-20 05:00:00+0500",
    "2025-11-20t05:00:00",
    " 2025-11-20 05:00:00",
    "2025-11-20 05:00:00 ",
    "2025-1-2 05:00:00",
    "11/31/2025 5:00:00 AM",
    "13/1/2025 5:00:00 AM",
    "11/20/2025 0:00:00 AM",
    "11/20/2025 13:00:00 PM",
    "11/20/2025 5:00:00 am",
    "11/20/25 5:00:00 AM",
    "11/20/2025 5:00:00 AMZ",
    "２０２５-11-20 05:00:00",
    "45931.375",
    "",
]
RAW_NUMBERS = "1|-0.5|007.50||NaN|nan|1e3|+1|.5|5.| 5|1.2.3|٣".split("|")


def write_edge_case_inputs(folder: Path) -> str:
    rng = random.Random(7)
    load, weather = _make_load_and_weather(rng)
    return write_inputs(
        folder,
        metered_load=_shuffle_with_duplicates(load, rng),
        weather_hourly=_shuffle_with_duplicates(weather, rng),
        peer_forecasts=_shuffle_with_duplicates(_make_forecasts(rng), rng),
        fresh_load_files=_make_delivery_rows(_make_load_files()),
        weather_files=_make_delivery_rows(_make_weather_files()),
        peer_submissions=_make_submissions(),
        load_areas=[
            ("NORTH", 1, ["01001", "02002"]),
            ("OLD", 1, ["02002"]),
            ("FLAT", 2, [None, "01001"]),
            ("SHORT", 2, []),
            ("HOLLOW", 2, ["1001"]),
            ("DRY", 2, ["03003"]),
            ("LOCKED", 2, ["01001-77"]),
            ("SILENT", 2, None),
            *[
                (code, 3, ["01001"])
                for code in ("", "007", "7", "a/b=c%20", EMOJI_CODE, "Ａ")
            ],
        ],
        postal_codes=[
            ("01001", "Twice", 40.0, -75.0),
            ("01001", "Twice", 40.0, -75.0),
            ("01001", "Moved", 43.0, -72.0),
            ("01001", "Half", 10.0, None),
            ("02002", "Plain", 41.0, -74.0),
            ("03003", "Lost", NAN, INF),
        ],
        stored_files=[
            (path, size, LAST_METERED)
            for path, size in {
                "data/weather/OLD.csv": 9,
                "data/weather/NORTH.csv": 9,
                "data/weather/.csv": 9,
                "data/weather/a/b=c%20.csv": 9,
                "data/complete_dfs/OLD.csv": 9,
                "data/complete_dfs/NORTH.csv": 0,
                "data/complete_dfs/flat.csv": 9,
                "models/OLD_rf_model.pkl": 9,
                "models/FLAT_rf_model.pkl.tmp": 9,
                "models/NORTH_rf_importances.csv": 9,
                "x": 9,
            }.items()
        ],
    )


def _hourly_timestamps(end: datetime, count: int) -> list[datetime]:
    return [end - offset * HOUR for offset in range(count - 1, -1, -1)]


def _make_load_and_weather(rng: random.Random) -> tuple[list[dict], list[dict]]:
    half_hour_timestamps = [
        ts + timedelta(minutes=30)
        for ts in _hourly_timestamps(LAST_METERED - HOUR, 500)[::6]
    ]
    timestamps_by_area = {
        "NORTH": _hourly_timestamps(LAST_METERED, 1500) + half_hour_timestamps,
        "OLD": [
            *_hourly_timestamps(utc("2018-01-14 00:00"), 400),
            *_hourly_timestamps(utc("2020-03-17 00:00"), 600),
            *_hourly_timestamps(utc("2020-07-06 00:00"), 420),
            *_hourly_timestamps(utc("2024-03-12 00:00"), 400),
            *_hourly_timestamps(utc("2024-12-01 00:00"), 400),
            *_hourly_timestamps(utc("2025-11-15 00:00"), 300),
        ],
        "FLAT": _hourly_timestamps(LAST_METERED, 900),
        "SHORT": _hourly_timestamps(LAST_METERED, 300),
        "HOLLOW": _hourly_timestamps(utc("2025-03-31 00:00"), 242)
        + _hourly_timestamps(LAST_METERED, 260),
        "DRY": _hourly_timestamps(LAST_METERED, 260),
        "LOCKED": _hourly_timestamps(utc("2020-05-01 00:00"), 260),
        "RTO": _hourly_timestamps(utc("2017-01-01 12:00"), 30)
        + _hourly_timestamps(utc("2026-01-01 12:00"), 30),
        **{
            code: _hourly_timestamps(LAST_METERED, 250) for code in EDGE_CASE_AREA_CODES
        },
    }
    load, weather, ids = [], [], itertools.count(1)
    raw_timestamps = itertools.cycle(
        [*RAW_TIMESTAMPS, None, "2025-11-20 05:00:00\n", 'a,"b"\nc']
    )
    for area, timestamps in timestamps_by_area.items():
        future_timestamps = (
            _hourly_timestamps(LAST_METERED + 144 * HOUR, 144)
            if area != "SHORT"
            else []
        )
        for ts in timestamps + future_timestamps:
            temp = round(14 + 9 * math.sin(ts.timestamp() / 2e5) + rng.gauss(0, 2), 1)
            if area != "DRY" and (ts <= LAST_METERED or rng.random() > 0.1):
                reported_temp = (
                    None
                    if ts > LAST_METERED and (area == "7" or rng.random() < 0.2)
                    else temp
                )
                weather.append(
                    {
                        "obs_id": next(ids),
                        "load_area": area,
                        "time": ts,
                        "temp": reported_temp,
                    }
                    | {
                        "dwpt": rng.choice(
                            [None, NAN, -INF, 1e-7, 1.2345678901234567e21, -0.0]
                        )
                    }
                )
        for ts in timestamps:
            local_ts = ts.astimezone(EASTERN)
            mw = (
                0.1
                if area == "FLAT"
                else round(500 + 8 * local_ts.hour + rng.gauss(0, 9)) / 2
            )
            load.append(
                {
                    "reading_id": next(ids),
                    "datetime_beginning_utc": ts,
                    "datetime_beginning_ept": (
                        next(raw_timestamps) if area == "DRY" else f"{local_ts:%F %T}"
                    ),
                    "zone": rng.choice(["Z", "", None, " z,\n"]),
                    "load_area": area,
                    "mw": mw,
                    "file_year": local_ts.year,
                    "received_at": ts
                    + rng.choice([30, 36, 40, 48, 48, 48, 100]) * HOUR,
                }
            )
    noisy_areas = {"DRY", "north", "RTO"}
    rows_to_restate = [
        row
        for row in load
        if rng.random() < (0.2 if row["load_area"] in noisy_areas else 0.004)
    ]
    for row in (
        row for row in rows_to_restate if row["load_area"] not in ("FLAT", "HOLLOW")
    ):
        outliers = [1e19, -1e19] if row["load_area"] == "RTO" else []
        for _ in range(rng.choice([1, 2])):
            mw = rng.choice(
                [None, NAN, INF, 0.0, -3.5, row["mw"], row["mw"] + 1, *outliers]
            )
            restated_at = row["received_at"] + rng.choice([1, 24, 200]) * HOUR
            load.append(
                row | {"reading_id": next(ids), "mw": mw, "received_at": restated_at}
            )
    load.append(load[700] | {"reading_id": next(ids), "mw": 1.0, "file_year": 2017})
    for row in rng.sample([row for row in weather if row["load_area"] != "HOLLOW"], 30):
        weather.append(
            row | {"obs_id": next(ids), "temp": rng.choice([None, NAN, 18.0, 30.5])}
        )
    return load, weather


def _make_forecasts(rng: random.Random) -> list[dict]:
    forecast_windows = [
        ("2020-03-08 05:00", 23),
        ("2024-11-28 05:00", 24),
        ("2025-11-02 04:00", 25),
        ("2025-11-20 05:00", 20),
        ("2025-11-20 05:30", 3),
        ("2025-11-20 05:00", 26),
        ("2025-11-26 05:00", 24),
    ]
    edge_case_values = [None, NAN, INF, 2.5, 3.5, -2.5, -0.4, 0.0, 999.0, 999.0]
    rows, batch_ids = [], itertools.count(1)
    for forecaster, area, (start, count) in itertools.product(
        ["oak", "Oak ", "élm"],
        ["NORTH", "OLD", "FLAT", "", "DRY", "north"],
        forecast_windows,
    ):
        batch_id = next(batch_ids)
        start_ts = utc(start)
        fault_rate = rng.choice([0, 0, 0.3, 1])
        outliers = [2.0**63, -(2.0**63), 1e30] if start_ts > LAST_METERED else []
        for step in range(count if rng.random() < 0.8 else 0):
            inject_fault = rng.random() < fault_rate
            value = (
                rng.choice(edge_case_values + outliers)
                if inject_fault
                else round(rng.uniform(200, 400), 2)
            )
            reported_area = "SHORT" if inject_fault and rng.random() < 0.03 else area
            rows.append(
                (
                    len(rows),
                    batch_id,
                    forecaster,
                    reported_area,
                    start_ts + step * HOUR,
                    value,
                    start_ts,
                )
            )
    return rows


def _make_load_files() -> list[tuple[str, str | None]]:
    header = "datetime_beginning_utc,load_area,mw"
    timestamps = _hourly_timestamps(LAST_METERED + 48 * HOUR, 96)
    areas = ("NORTH", "FLAT", "007", "a/b=c%20")
    valid_lines = [
        f"{ts:%F %T},{area},{300 + ts.hour}.25"
        for area in areas
        for ts in timestamps
        if ts.hour != 3
    ]
    edge_case_lines = [
        *[f"{text},DRY,1" for text in RAW_TIMESTAMPS],
        *[f"2025-11-21 {h:02d}:00:00,DRY,{text}" for h, text in enumerate(RAW_NUMBERS)],
        *[
            "",
            header,
            "junk,,junk",
            "2025-11-21 00:00:00,NORTH",
            ",,,",
            " ",
            '"a,b",NORTH,1',
            "\r",
        ],
    ]
    retraction_lines = [f"{ts:%F %T},7," for ts in _hourly_timestamps(LAST_METERED, 12)]
    contents = [
        "\n".join([header, *valid_lines, "2025-11-20 10:00:00,NORTH,NaN", ""]),
        "\r\n".join([header, *edge_case_lines, "2025-11-21 23:00:00,DRY,5\r"]),
        "mw,zone,mw,load_area,datetime_beginning_utc\n1,Z,2,NORTH,2025-11-21T09:00:00Z\n"
        "3,,4,NORTH,2025-11-21 04:00:00-05:00\n5,Z,6,OLD,2024-03-01 12:00:00",
        "\n".join([header, *retraction_lines]),
        "load_area,datetime_beginning_utc\nSILENT,2025-11-21 00:00:00",
        "Load_Area,datetime_beginning_utc,mw\nNORTH,2025-11-21 00:00:00,1",
        f"\n{header}\n2025-11-21 00:00:00,NORTH,1\nalone",
        "<html>\n<body>Gone</body>\n</html>",
        header,
        "",
        None,
    ]
    return [(f"landing/{i}.csv", content) for i, content in enumerate(contents)]


def _make_weather_files() -> list[tuple[str, str | None]]:
    def make_csv(base_temp: float) -> str:
        timestamps = _hourly_timestamps(utc("2025-11-26 20:00"), 30)
        lines = [f"{ts:%F %T}+00:00,{base_temp + ts.hour},3" for ts in timestamps]
        return "\n".join(["time,temp,coco", *lines])

    boundary_timestamps = [
        f"2025-{hour}:00:00"
        for hour in ("10-31 23", "11-01 00", "12-31 00", "12-31 01")
    ]
    edge_case_lines = [
        "pres,time,temp",
        *[f"1000,{text},5" for text in RAW_TIMESTAMPS + boundary_timestamps],
        *[
            f"{text},2025-11-26 {h + 5:02d}:00:00,{text}"
            for h, text in enumerate(RAW_NUMBERS)
        ],
        "1000,2025-11-26 00:00:00",
    ]
    return [
        ("data/weather/NORTH.csv", make_csv(-5.5)),
        ("data/weather/NORTH.csv", make_csv(7.5)),
        ("data/weather/NORTH.csv.tmp", make_csv(40)),
        ("data/weather/OLD.CSV", make_csv(40)),
        ("data/weather/.csv", make_csv(1)),
        ("SILENT.csv", make_csv(2)),
        ("data/weather/no.such.csv", make_csv(3)),
        ("data/weather/FLAT.csv", "\r\n".join(edge_case_lines)),
        ("data/weather/DRY.csv", "temp\n5"),
        ("data/weather/DRY.csv", None),
    ]


def _make_submissions() -> list[tuple]:
    def make_line(day: str, first_value: str = "250", separator: str = ",") -> str:
        return separator.join(
            [day, first_value, *map(str, range(251, 298)), "23", "99", "0", "1"]
        )

    submissions = [
        ("oak", 1, make_line("2025-11-20")),
        ("oak", 1, make_line("2025-11-20", "-999999999")),
        ("oak", 1, make_line("2025-11-20", "nan")),
        ("Oak", 1, make_line(" 2025-11-20", "999999999", " ,  ")),
        ("élm", 1, make_line("2025-11-20", "")),
        ("élm", 1, make_line("2025-11-02", "  ")),
        ("oak", 1, make_line("2025-11-02", "-007")),
        ("oak", 1, make_line("2025-11-26")),
        ("ash", 1, "2025-11-20" + "," * 52),
        ("ash", 3, "2025-11-20" + ",1" * 156),
        *[
            ("yew", 1, make_line("2025-11-20", v))
            for v in ("1234567890", "-", "1 2", "1.0", "\t1", "٣")
        ],
        *[
            ("yew", 1, make_line(day))
            for day in ("2025-02-30", "2025-1-2", "", "2025-11-20x")
        ],
        *[
            ("yew", 1, text)
            for text in (None, "", make_line("2025-11-20") + ",", "2025-11-20")
        ],
        ("yew", 1, make_line("2025-11-20") + "\n"),
        ("yew", 9, make_line("2025-11-20")),
    ]
    return [
        (i, market, team, LAST_METERED, text)
        for i, (team, market, text) in enumerate(submissions)
    ]


def _make_delivery_rows(files: list[tuple[str, str | None]]) -> list[tuple]:
    return [(i, path, LAST_METERED, content) for i, (path, content) in enumerate(files)]


def _shuffle_with_duplicates(rows: list, rng: random.Random) -> list:
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 20)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))

"""End-to-end CLI tests, from CSV import to the printed submission line."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from morrowatt.cli import main
from morrowatt.queries.ingest import area_load_series
from tests.grid import make_grid_tables
from tests.support import collect_column


@pytest.fixture(scope="module")
def csv_folder(tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("csv")
    tables = {name: pd.DataFrame(rows) for name, rows in make_grid_tables().items()}
    tables["load_areas"].assign(zips="01001;02002").to_csv(
        csv_dir / "areas.csv", index=False
    )
    tables["metered_load"].to_csv(csv_dir / "load_2025.csv", index=False)
    (csv_dir / "weather").mkdir()
    for area, weather_pdf in tables["weather_hourly"].groupby("load_area"):
        weather_pdf[["time", "temp"]].to_csv(
            csv_dir / "weather" / f"{area}.csv", index=False
        )
    fresh_load_csv = "load_area,mw,datetime_beginning_utc\nEAST,900,2025-11-23 05:00:00"
    (csv_dir / "fresh.csv").write_text(fresh_load_csv)
    return csv_dir


@pytest.fixture(scope="module")
def inputs(spark, csv_folder):
    sources = {
        "inputs": "inputs",
        "areas": "areas.csv",
        "yearly-load": "load_{year}.csv",
        "weather": "weather",
        "fresh-load": "fresh.csv",
    }
    main(
        [
            "import",
            *(f"--{option}={csv_folder}/{name}" for option, name in sources.items()),
        ]
    )
    return f"{csv_folder}/inputs"


def test_run_prints_submission_lines_from_imported_files(inputs, tmp_path, capsys):
    dir_args = [f"--inputs={inputs}", f"--workspace={tmp_path}"]
    main(
        [
            "run",
            "rawdata",
            "train",
            "predictions",
            *dir_args,
            "--as-of=2025-11-25",
            "--print",
        ]
    )
    forecast, empty_forecast = (
        line.split(",") for line in capsys.readouterr().out.splitlines()
    )
    assert forecast[0] == "2025-11-26" and len(forecast) == 53
    assert all(700 < int(load) < 1400 for load in forecast[1:25])
    assert empty_forecast == ["2025-11-26"] + [""] * 52


def test_fresh_load_import_is_idempotent(inputs, csv_folder, tmp_path):
    main(["import", f"--inputs={inputs}", f"--fresh-load={csv_folder}/fresh.csv"])
    main(
        [
            "report",
            "ingest_fresh_load",
            f"--inputs={inputs}",
            f"--output={tmp_path}/readings",
        ]
    )
    assert pq.read_table(tmp_path / "readings")["mw"].to_pylist() == [900]


def test_builds_fetch_plan_and_submission_reports_from_text_files(spark, tmp_path):
    (tmp_path / "codes.csv").write_text(
        "latitude,zip,longitude,place_name\n39.4,08401,-74.4,\n"
    )
    (tmp_path / "teams" / "1").mkdir(parents=True)

    def append_submission(team, load):
        with (tmp_path / "teams" / "1" / f"{team}.txt").open(
            "a", newline="\r\n"
        ) as file:
            print(
                "2025-11-26", *[load] * (24 * 29), *[0] * (2 * 29), sep=",", file=file
            )

    def run_report(name):
        main(["report", name, inputs_arg, f"--output={tmp_path}/{name}"])
        return pq.read_table(tmp_path / name).to_pandas()

    inputs_arg = f"--inputs={tmp_path}/inputs"
    peer_lines_arg = f"--peer-lines={tmp_path}/teams"
    append_submission("Team A", 100)
    append_submission("team b", 500)
    main(
        [
            "import",
            inputs_arg,
            peer_lines_arg,
            "--default-areas",
            f"--postal-codes={tmp_path}/codes.csv",
        ]
    )
    append_submission("team b", 103)
    main(["import", inputs_arg, peer_lines_arg])

    plan_pdf = run_report("weather_fetch_plan")
    assert len(plan_pdf) == 29 and plan_pdf["load_area"][
        plan_pdf["action"] == "fetch"
    ].tolist() == ["AECO"]
    assert sorted(run_report("validate_submissions")["status"]) == [
        "current",
        "current",
        "superseded",
    ]
    diff_pdf = run_report("compare_submissions")
    assert set(diff_pdf["abs_diff"]) == {0, 3} and set(diff_pdf["forecaster_a"]) == {
        "Team A"
    }


def test_run_rejects_workspace_directory_with_unrelated_files(inputs, csv_folder):
    dir_args = [f"--inputs={inputs}", f"--workspace={csv_folder}"]
    with pytest.raises(FileExistsError, match="neither empty nor a workspace"):
        main(["run", "rawdata", *dir_args, "--as-of=2025-11-25"])


def test_area_load_series_accepts_only_registered_areas(spark, inputs):
    assert set(
        collect_column(area_load_series(spark, inputs, ["WEST"]), "load_area")
    ) == {"WEST"}
    with pytest.raises(ValueError, match="RTO"):
        area_load_series(spark, inputs, ["WEST", "RTO"])


def test_every_report_is_listed_with_a_description(capsys):
    main(["reports"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert "load_gaps" in descriptions and "None" not in descriptions.values()

"""Check that the cost of a daily incremental update is independent of stored history size."""

import pytest

from morrowatt.plans import feature_store, ingest
from morrowatt.sources.deliveries import parse_load_files
from morrowatt.streaming.readings import daily_peaks, load_with_weather, upcoming_lags
from tests import grid
from tests.support import (
    HOUR,
    collect_column,
    list_data_files,
    append_input_file,
    list_parquet_files,
    count_stored_rows,
)

NEXT_HOURS = [grid.LAST_METERED + hour * HOUR for hour in range(1, 25)]


def make_delivery_rows(file_id, file_name, header, line_template):
    content = "\n".join(
        [
            header,
            *(line_template.format(f"{ts:%Y-%m-%d %H:%M:%S}") for ts in NEXT_HOURS),
        ]
    )
    return [(file_id, file_name, NEXT_HOURS[-1], content)]


def make_load_file(file_id, mw=900):
    return make_delivery_rows(
        file_id, "load.csv", "load_area,mw,datetime_beginning_utc", f"EAST,{mw},{{}}"
    )


WEATHER_FILE = make_delivery_rows(1, "EAST.csv", "time,temp", "{},3.5")


@pytest.fixture(params=[15, 300], ids=["short history", "long history"])
def workspace(request, spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        grid, "AREAS", dict.fromkeys(["EAST", "WEST"], (1, 1000.0, request.param))
    )
    return grid.make_workspace(spark, tmp_path, **grid.make_grid_tables())


def test_incremental_jobs_write_only_new_hours(workspace):
    feature_store.rebuild_feature_table(workspace)
    ingest.initialize_load_table(workspace)
    ingest.initialize_weather_table(workspace)
    files_before = list_parquet_files(workspace.root)
    append_input_file(workspace.inputs.folder, "fresh_load_files", make_load_file(1))
    append_input_file(workspace.inputs.folder, "weather_files", WEATHER_FILE)
    for job in (
        feature_store.update,
        ingest.merge_fresh_load,
        ingest.merge_fetched_weather,
    ):
        job(workspace)
    tables = (workspace.features, workspace.load, workspace.weather)
    assert [
        count_stored_rows(table.path, besides=files_before) for table in tables
    ] == [24, 24, 24]
    assert files_before <= list_parquet_files(workspace.root)


def test_streams_write_only_rows_affected_by_micro_batch(workspace):
    # Rows per stream: the new hours; the new hours plus their daily aggregate; one area's
    # hourly rows for the last ten days and the next three.
    expected_counts = {
        load_with_weather: 24,
        daily_peaks: 24 + 1,
        upcoming_lags: 240 + 72,
    }
    for stream in expected_counts:
        stream(workspace).result()
    new_readings = [
        {
            "reading_id": 10**6 + i,
            "load_area": "EAST",
            "datetime_beginning_utc": ts,
            "mw": 900.0,
        }
        for i, ts in enumerate(NEXT_HOURS)
    ]
    append_input_file(workspace.inputs.folder, "metered_load", new_readings)
    for stream, expected_count in expected_counts.items():
        files_before = list_parquet_files(workspace.root)
        stream(workspace).result()
        assert count_stored_rows(workspace.root, besides=files_before) == expected_count


def test_rerun_parses_and_merges_only_new_files(spark, tmp_path, monkeypatch):
    workspace = grid.make_workspace(spark, tmp_path, fresh_load_files=make_load_file(5))
    parsed_file_ids = []

    def spy_parse_load_files(files):
        parsed_file_ids.append(collect_column(files, "file_id", "file_id"))
        return parse_load_files(files)

    monkeypatch.setattr(ingest, "parse_load_files", spy_parse_load_files)
    ingest.merge_fresh_load(workspace)
    append_input_file(
        workspace.inputs.folder,
        "fresh_load_files",
        make_load_file(2, mw=1) + make_load_file(7, mw=2),
    )
    ingest.merge_fresh_load(workspace)
    files_before = list_parquet_files(workspace.root)
    ingest.merge_fresh_load(workspace)
    assert (
        parsed_file_ids == [[5], [2, 7]]
        and count_stored_rows(workspace.root, besides=files_before) == 0
    )
    assert collect_column(workspace.load.read(), "mw") == [2] * 24


def test_completed_and_unfetched_partitions_are_not_rewritten_with_many_areas(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(grid, "AREAS", {"EAST": (1, 1000.0, 12)})
    tables = grid.make_grid_tables()
    other_areas = [f"A{i}" for i in range(1_001)]
    tables["load_areas"] += [
        {"load_area": area, "market_id": 2} for area in other_areas
    ]
    tables["weather_hourly"] += [
        tables["weather_hourly"][0] | {"load_area": area} for area in other_areas
    ]
    workspace = grid.make_workspace(
        spark, tmp_path, weather_files=WEATHER_FILE, **tables
    )
    completed_df = (
        feature_store.build_history_features(workspace.inputs)
        .limit(1)
        .selectExpr(
            "* EXCEPT (load_area)",
            "explode(transform(sequence(0, 1000), n -> 'A' || n)) AS load_area",
        )
    )
    workspace.features.overwrite(completed_df)
    workspace.finished_features.overwrite(completed_df)
    ingest.initialize_weather_table(workspace)
    paths = (workspace.features.path, workspace.weather.path)
    files_before = {path: list_data_files(path, "area=@A*") for path in paths}

    assert collect_column(
        feature_store.resume(workspace), "load_area", "load_area"
    ) == ["EAST"]
    ingest.merge_fetched_weather(workspace)
    assert list_data_files(workspace.features.path, "area=@EAST")
    for path, expected_files in files_before.items():
        assert (
            len(expected_files) == len(other_areas)
            and list_data_files(path, "area=@A*") == expected_files
        )

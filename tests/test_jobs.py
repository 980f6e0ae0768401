"""Test the persisted output and the rerun, resume and failure behavior of jobs on a synthetic grid."""

import csv
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from morrowatt.plans import feature_store, ingest
from morrowatt.plans.workspace import Workspace
from morrowatt.queries import features_sql, ingest_sql
from morrowatt.sources import files
from morrowatt.sources.deliveries import RECENT_WEATHER
from morrowatt.sources.inputs import Inputs
from tests.grid import AREAS, make_grid_tables, make_workspace
from tests.support import assert_matches_sql, list_data_files, to_pandas


@pytest.fixture
def awkward(spark, awkward_dir, tmp_path):
    return Workspace(Inputs(spark, awkward_dir), str(tmp_path))


def collect_by_area(df):
    return {row.load_area: row for row in df.collect()}


def test_resume_rebuilds_partially_written_areas(awkward):
    features_df = feature_store.build_history_features(
        awkward.inputs, ingest.read_fresh_load(awkward)
    )
    partial_write_filter = "load_area = 'OLD' OR (load_area = 'NORTH' AND hour < 9)"
    awkward.features.overwrite(features_df.where(partial_write_filter))
    awkward.finished_features.overwrite(awkward.spark.sql("SELECT 'OLD' AS load_area"))
    built_areas = set(collect_by_area(feature_store.resume(awkward)))
    assert "NORTH" in built_areas and "OLD" not in built_areas
    assert_matches_sql(
        awkward.features.read(), features_sql.STORED_FEATURES, awkward.inputs.folder
    )
    assert feature_store.resume(awkward).isEmpty()


@pytest.fixture
def never_applied(monkeypatch):
    """Skip writing the markers that record applied files, so the next merge reprocesses them."""
    original_add_mark = files.add_mark

    def skip_merge_markers(spark, folder, number):
        if not folder.endswith(("/features", "/load", "/weather")):
            original_add_mark(spark, folder, number)

    monkeypatch.setattr(files, "add_mark", skip_merge_markers)


@pytest.mark.usefixtures("never_applied")
def test_load_merge_is_idempotent_and_preserves_existing_files(awkward):
    ingest.initialize_load_table(awkward)
    original_files = list_data_files(awkward.load.path)
    ingest.merge_fresh_load(awkward)
    ingest.merge_fresh_load(awkward)
    stored_df = awkward.load.read().drop("file_id", "line_no")
    assert_matches_sql(stored_df, ingest_sql.MERGED_LOAD, awkward.inputs.folder)
    assert original_files and list_data_files(awkward.load.path) == original_files


@pytest.mark.usefixtures("never_applied")
def test_weather_merge_is_idempotent_and_preserves_unaffected_partitions(
    spark, awkward_dir, tmp_path
):
    workspace = Workspace(Inputs(spark, awkward_dir), str(tmp_path))
    ingest.initialize_weather_table(workspace)
    original_files = list_data_files(workspace.weather.path, "area=@OLD")
    ingest.merge_fetched_weather(workspace, RECENT_WEATHER)
    ingest.merge_fetched_weather(workspace, RECENT_WEATHER)
    stored_df = workspace.weather.read().drop("file_id", "line_no")
    assert_matches_sql(stored_df, ingest_sql.MERGED_WEATHER, awkward_dir)
    assert (
        original_files
        and list_data_files(workspace.weather.path, "area=@OLD") == original_files
    )

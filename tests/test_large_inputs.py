"""Test large-input code paths on small tables by patching the input size check."""

import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from morrowatt.operators import skew
from morrowatt.queries import (
    hourly,
    hourly_sql,
    ingest,
    ingest_sql,
    selection,
)
from morrowatt.sources.files import input_bytes
from tests.support import assert_matches_sql

TASKS = 11


@pytest.fixture
def large(monkeypatch):
    monkeypatch.setattr(skew, "input_bytes", lambda _: TASKS * skew.FILE_BYTES_PER_TASK)


def get_shuffle_partition_counts(df, capsys):
    df.explain()
    return [
        int(n)
        for n in re.findall(r"hashpartitioning\(.*, (\d+)\)", capsys.readouterr().out)
    ]


def test_input_bytes_equals_total_file_size(spark, tmp_path):
    folder = tmp_path / "a b%20c"
    spark.range(0, 100, numPartitions=3).write.parquet(str(folder))
    expected_bytes = sum(file.stat().st_size for file in folder.glob("part-*"))
    assert input_bytes(spark.read.parquet(str(folder))) == expected_bytes
    assert input_bytes(spark.range(3)) == 0


def test_weather_cache_is_compressed(spark, awkward_dir, large):
    cached_df = ingest.weather_cache_roundtrip(spark, awkward_dir)
    assert {name[-7:] for name in cached_df.inputFiles()} == {".csv.gz"}
    assert_matches_sql(cached_df, ingest_sql.CACHED_WEATHER, awkward_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (hourly.point_in_time_lags, hourly_sql.POINT_IN_TIME_LAGS),
        (hourly.fallback_cascade, hourly_sql.CASCADED_LAGS),
        (hourly.time_lags, hourly_sql.TIME_LAGS),
        (hourly.forward_back_fill, hourly_sql.NEIGHBOUR_FILLS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_window_shuffle_partitions_scale_with_input_size(
    spark, awkward_dir, large, capsys, query, statement
):
    df = query(spark, awkward_dir)
    assert get_shuffle_partition_counts(df, capsys) == [TASKS, TASKS]
    assert_matches_sql(df, statement, awkward_dir)


@pytest.mark.parametrize("name", ["part-{:02}.parquet", "day={:02}/part.parquet"])
@pytest.mark.parametrize("large_file", [0, 1])
def test_input_bytes_is_exact_with_skewed_file_sizes(spark, tmp_path, name, large_file):
    files = [tmp_path / "a b%20c" / name.format(index) for index in range(40)]
    for index, file in enumerate(files):
        file.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({"id": range(50_000 if index == large_file else 1)}), file
        )
    df = spark.read.parquet(str(tmp_path / "a b%20c"))
    assert input_bytes(df) == sum(file.stat().st_size for file in files)

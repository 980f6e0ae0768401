import pytest
from pyspark.errors import PySparkException

from morrowatt.sources import text_files
from morrowatt.sources.inputs import MEASURE_COLUMNS
from tests.support import HOUR, collect_column, list_data_files, make_df, utc


def weather(spark, *entries):
    rows = [
        (area, utc("2025-01-01 00:00") + hour * HOUR, float(hour))
        for area, hour in entries
    ]
    return make_df(spark, f"load_area string, ts timestamp, {MEASURE_COLUMNS}", rows)


def test_cache_refresh_overwrites_only_its_partition_sorted_by_time(spark, tmp_path):
    cache_path = str(tmp_path / "cache")
    text_files.write_weather_cache(weather(spark, ("A", 0), ("B", 1)), cache_path)
    area_b_files = list_data_files(cache_path, "area=@B")
    text_files.write_weather_cache(
        weather(spark, ("A", 4), ("A", 2), ("A", 3)), cache_path
    )

    assert collect_column(text_files.read_weather_cache(spark, cache_path), "temp") == [
        1,
        2,
        3,
        4,
    ]
    assert list_data_files(cache_path, "area=@B") == area_b_files
    (file,) = list_data_files(cache_path, "area=@A")
    lines = [line.split(",")[:2] for line in file.read_text().splitlines()]
    assert [temp for _, temp in lines] == ["temp", "2.0", "3.0", "4.0"]


def write_and_read_yearly_files(spark, folder, csv_by_year):
    for year, content in csv_by_year.items():
        (folder / f"{year}.csv").write_text(content)
    return text_files.read_yearly_load_files(
        spark, {y: f"{folder}/{y}.csv" for y in csv_by_year}
    )


def test_yearly_files_resolve_columns_from_their_own_headers(spark, tmp_path):
    csv_by_year = {
        2018: "datetime_beginning_utc,note,load_area,mw\n1/1/2018 5:00:00 AM,x,007,1.5\n",
        2019: "mw,load_area,datetime_beginning_utc\r\nNaN,A ,2019-01-01T05:00:00\r\n",
    }
    readings_df = write_and_read_yearly_files(spark, tmp_path, csv_by_year)
    assert collect_column(readings_df, "ts") == [
        utc("2018-01-01 05:00"),
        utc("2019-01-01 05:00"),
    ]
    assert collect_column(readings_df, "load_area") == ["007", "A "]
    assert collect_column(readings_df, "mw") == [1.5, None]
    assert collect_column(readings_df, "file_year") == [2018, 2019]


def test_malformed_yearly_files_raise_errors(spark, tmp_path):
    # These malformed files are synthetic test data.
    with pytest.raises(ValueError, match="lacks the columns"):
        write_and_read_yearly_files(spark, tmp_path, {2018: "load_area,mw\nA,1\n"})
    invalid_timestamp = {2019: "datetime_beginning_utc,load_area,mw\nsoon,A,1\n"}
    with pytest.raises(PySparkException, match="Unreadable time: soon"):
        write_and_read_yearly_files(spark, tmp_path, invalid_timestamp).collect()
    invalid_load = {
        2020: "datetime_beginning_utc,load_area,mw\n2020-01-01T05:00:00,A,lots\n"
    }
    with pytest.raises(PySparkException, match="Unreadable load: lots"):
        write_and_read_yearly_files(spark, tmp_path, invalid_load).collect()


@pytest.mark.parametrize(
    ("with_header", "text"), [(False, "1,2\n"), (True, "a,b\n1,2\n")]
)
def test_lines_are_written_with_optional_header(spark, tmp_path, with_header, text):
    records_df = make_df(spark, "header string, line string", [("a,b", "1,2")])
    text_files.write_lines(records_df, str(tmp_path / "lines"), with_header)
    assert "".join(file.read_text() for file in list_data_files(tmp_path)) == text

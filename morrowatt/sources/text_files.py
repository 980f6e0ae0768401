"""Readers and writers for the per-area CSV, yearly CSV and text files used outside these jobs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.columns import WEATHER_COLUMNS
from morrowatt.functions.numeric import finite_or_null
from morrowatt.functions.parsing import US_TIME_FORMAT, parse_instant
from morrowatt.sources.inputs import MEASURE_COLUMNS
from morrowatt.sources.layouts import AREA_FROM_PARTITION, Layout, make_area_layout
from morrowatt.sources.tables import create_empty_df

LOAD_FILE_COLUMNS = (
    "datetime_beginning_utc",
    "datetime_beginning_ept",
    "zone",
    "load_area",
    "mw",
)
_REQUIRED_LOAD_COLUMNS = {"datetime_beginning_utc", "load_area", "mw"}

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def read_csv_by_header(
    spark: SparkSession, path: str, dtypes: Mapping[str, str]
) -> DataFrame:
    """Read and cast CSV columns by header name. Fail on a missing column or malformed value."""
    df = spark.read.options(**CSV_OPTIONS, enforceSchema=False, multiLine=True).csv(
        path
    )
    if missing := set(dtypes).difference(df.columns):
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return df.selectExpr(
        *(f"{dtypes[name]}(nullif({name}, '')) AS {name}" for name in dtypes)
    )


def write_area_files(
    df: DataFrame,
    path: str,
    layout: Layout,
    replace_all: bool = False,
    compression: str = "none",
) -> None:
    """Write sorted CSV files partitioned by area, storing the area only in the partition path.

    Partitions for areas missing from `df` are preserved unless `replace_all` is set.
    """
    output_df = layout.with_folders(df).drop("load_area")
    layout.writer(output_df, replace_all).options(**CSV_OPTIONS).csv(
        path, compression=compression
    )


def read_area_files(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read `write_area_files` output with an explicit schema, restoring the area from the path."""
    reader = spark.read.schema(f"{schema_ddl}, area string").options(**CSV_OPTIONS)
    df = reader.csv(path, mode="FAILFAST")
    return df.selectExpr(f"{AREA_FROM_PARTITION} AS load_area", "* EXCEPT (area)")


def write_weather_cache(
    weather: DataFrame, path: str, compression: str = "none"
) -> None:
    """Write hourly weather per area in time order. Compression (e.g. gzip) is detected on read."""
    df = weather.selectExpr("load_area", "ts AS time", *WEATHER_COLUMNS)
    write_area_files(df, path, make_area_layout("time"), compression=compression)


def read_weather_cache(spark: SparkSession, path: str) -> DataFrame:
    weather = read_area_files(spark, path, f"time timestamp, {MEASURE_COLUMNS}")
    return weather.withColumnRenamed("time", "ts")


def write_importances(
    importances: DataFrame, path: str, replace_all: bool = True
) -> None:
    """Write each area's feature importances in descending order."""
    layout = Layout(("area",), ("-importance", "feature"), tiny_folders=True)
    df = importances.select("load_area", "feature", "importance")
    write_area_files(df, path, layout, replace_all)


def write_yearly_load_files(
    readings: DataFrame, path: str, columns: Sequence[str] = LOAD_FILE_COLUMNS
) -> None:
    """Write readings as CSV partitioned by `file_year`, overwriting only the years they cover."""
    renamed_df = readings.withColumnRenamed("ts", "datetime_beginning_utc")
    writer = (
        renamed_df.select(*columns, "file_year")
        .hint("rebalance")
        .write.partitionBy("file_year")
    )
    writer = writer.options(**CSV_OPTIONS, partitionOverwriteMode="dynamic")
    writer.csv(path, mode="overwrite", timestampFormat=US_TIME_FORMAT)


def read_yearly_load_files(
    spark: SparkSession, paths_by_year: Mapping[int, str], multi_line: bool = False
) -> DataFrame:
    """Read typed readings from each year's CSV file or directory, resolving columns by header name.

    Column order may differ between years, but not within a year. A malformed timestamp or load
    fails the job to prevent silent data loss. `multi_line` allows line breaks in quoted values,
    but prevents Spark from splitting a file across tasks.
    """
    raw_schema = ", ".join(f"{name} string" for name in LOAD_FILE_COLUMNS)
    reader = spark.read.options(
        **CSV_OPTIONS, enforceSchema=False, multiLine=multi_line
    )
    yearly_dfs = [create_empty_df(spark, f"{raw_schema}, file_year int")]
    for year, path in paths_by_year.items():
        df = reader.csv(path)
        if missing := _REQUIRED_LOAD_COLUMNS.difference(df.columns):
            raise ValueError(f"{path} lacks the columns {sorted(missing)}")
        present_columns = [name for name in LOAD_FILE_COLUMNS if name in df.columns]
        yearly_dfs.append(df.selectExpr(*present_columns, f"{year:d} AS file_year"))
    raw_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), yearly_dfs)
    time_error = F.expr(
        "raise_error(concat_ws(' ', 'Unreadable time:', datetime_beginning_utc))"
    )
    load_error_sql = "if(trim(mw) != '', raise_error('Unreadable load: ' || mw), NULL)"
    typed_columns = {
        "ts": F.coalesce(parse_instant("datetime_beginning_utc"), time_error),
        "load_area": F.expr("coalesce(load_area, '')"),
        "mw": finite_or_null(f"coalesce(try_cast(mw AS DOUBLE), {load_error_sql})"),
    }
    return raw_df.withColumns(typed_columns).drop("datetime_beginning_utc")


def write_lines(records: DataFrame, path: str, with_header: bool = False) -> None:
    """Write each record's `line` as text, optionally preceded by its `header`."""
    text_sql = r"header || '\n' || line" if with_header else "line"
    records.selectExpr(text_sql).write.mode("overwrite").text(path)

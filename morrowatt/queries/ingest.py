"""Queries that ingest source files and upsert them into the stored history."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from morrowatt.columns import HOURLY_KEY_COLUMNS, WEATHER_COLUMNS
from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.operators import series, versions
from morrowatt.operators.areas import filter_areas, of_areas
from morrowatt.plans import ingest
from morrowatt.plans.workspace import Workspace
from morrowatt.sources import text_files
from morrowatt.sources.deliveries import RECENT_WEATHER, TimeRange
from morrowatt.sources.inputs import Inputs
from morrowatt.sources.scratch import materialize


def ingest_fresh_load(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Parse the daily load files and return the stored typed readings, one per valid line."""
    return ingest.read_fresh_load(Workspace.scratch(spark, sf_dir, calendar))


def quarantine_fresh_load(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return the malformed lines in the daily load files with their rejection reasons."""
    workspace = Workspace.scratch(spark, sf_dir, calendar)
    ingest.read_fresh_load(workspace)
    return workspace.load_quarantine.read()


def ingest_weather_files(
    spark: SparkSession,
    sf_dir: str,
    recent: TimeRange = RECENT_WEATHER,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Parse the fetched weather files into typed rows, taking the area from the file name."""
    return ingest.read_fetched_weather(
        Workspace.scratch(spark, sf_dir, calendar), recent
    )


def union_load_batches(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Union historical and new readings without deduplicating, and count rows per area-hour."""
    workspace = Workspace.scratch(spark, sf_dir, calendar)
    incoming_df = ingest.read_fresh_load(workspace)
    return versions.union_batches(workspace.inputs.load_history(), incoming_df)


def upsert_fresh_load(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Upsert the daily files and return the load table with each row's merge action."""
    workspace = Workspace.scratch(spark, sf_dir, calendar)
    ingest.initialize_load_table(workspace)
    ingest.merge_fresh_load(workspace)
    return workspace.load.read().drop("file_id", "line_no")


def upsert_weather_files(
    spark: SparkSession,
    sf_dir: str,
    recent: TimeRange = RECENT_WEATHER,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Upsert the fetched files and return the weather table with each row's merge action."""
    workspace = Workspace.scratch(spark, sf_dir, calendar)
    ingest.initialize_weather_table(workspace)
    ingest.merge_fetched_weather(workspace, recent)
    return workspace.weather.read().drop("file_id", "line_no")


def weather_cache_roundtrip(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Write the per-area gzipped CSV weather cache, refresh it and read it back."""
    observations = Inputs(spark, sf_dir).table("weather_hourly")
    weather_df = materialize(versions.get_latest_weather(observations, WEATHER_COLUMNS))
    cache = Workspace.scratch(spark, sf_dir, calendar).weather_cache
    text_files.write_weather_cache(weather_df, cache, "gzip")
    text_files.write_weather_cache(weather_df, cache, "gzip")
    return text_files.read_weather_cache(spark, cache)


def area_load_series(
    spark: SparkSession,
    sf_dir: str,
    areas: Collection[str] | None = None,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Return the load history for `areas` with a per-area sequence number.

    Defaults to all registered areas. Unregistered area codes are rejected.
    """
    inputs = Inputs(spark, sf_dir, calendar)
    selected_areas = filter_areas(inputs.table("load_areas"), areas)
    load_df = materialize(
        of_areas(versions.get_latest_load(inputs.load_history()), selected_areas)
    )
    numbered_df = series.with_series_position(load_df).withColumn(
        "ts_local", inputs.calendar.wall_clock()
    )
    return numbered_df.selectExpr(
        *HOURLY_KEY_COLUMNS, "ts_local", "mw", "position AS seq_no"
    )

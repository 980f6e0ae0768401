"""Reports on registered areas: locations, submission order and missing data."""

from pyspark.sql import DataFrame, SparkSession

from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.operators import areas, submissions
from morrowatt.sources.inputs import Inputs


def geocode_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each area's coordinates from its first postal code."""
    inputs = Inputs(spark, sf_dir)
    return areas.geocode(inputs.table("load_areas"), inputs.table("postal_codes"))


def area_ordinals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each area's ordinal within its market and its field positions in a submission line."""
    return submissions.field_positions(Inputs(spark, sf_dir).table("load_areas"))


def pending_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find areas whose weather cache, features or model are missing from the file listing."""
    inputs = Inputs(spark, sf_dir)
    return areas.find_pending_areas(
        inputs.table("load_areas"), inputs.table("stored_files")
    )


def weather_coverage(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Check whether each area's weather data spans the first to the last modelled year."""
    inputs = Inputs(spark, sf_dir, calendar)
    coverage = areas.compute_weather_coverage(inputs.table("weather_hourly"), calendar)
    report = (
        inputs.table("load_areas")
        .select("load_area")
        .join(coverage, "load_area", "left")
    )
    return report.fillna({"hours": 0, "usable": False})


def weather_fetch_plan(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Report whether each area's weather cache is usable, or the range and coordinates to fetch."""
    inputs = Inputs(spark, sf_dir, calendar)
    covered_areas = areas.compute_weather_coverage(
        inputs.table("weather_hourly"), calendar
    ).filter("usable")
    areas_with_file = areas.find_areas_with_file(
        inputs.table("stored_files"), areas.WEATHER_FILE_PATTERN
    )
    cached_areas = areas.of_areas(areas_with_file, covered_areas)
    return areas.plan_weather_fetches(
        geocode_areas(spark, sf_dir), cached_areas, calendar
    )

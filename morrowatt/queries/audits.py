"""Data quality checks for the delivered load, weather and forecast data."""

from pyspark.sql import DataFrame, SparkSession

from morrowatt.columns import WEATHER_COLUMNS
from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.operators import audits, series, versions
from morrowatt.sources.inputs import Inputs


def area_consistency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing and unexpected area codes in each yearly load file, relative to `load_areas`."""
    inputs = Inputs(spark, sf_dir)
    return audits.find_mismatched_areas(
        inputs.table("metered_load"), inputs.table("load_areas")
    )


def approx_distinct_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each yearly file's row count and approximate distinct area and area-hour counts."""
    return audits.estimate_distinct_hours(Inputs(spark, sf_dir).table("metered_load"))


def normalize_local_times(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Parse each reading's local timestamp string and validate it against its UTC key."""
    return audits.validate_local_timestamps(
        Inputs(spark, sf_dir).table("metered_load"), calendar
    )


def load_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps in each area's load series, which cause missing lag features downstream."""
    return series.find_gaps(
        versions.metered_hours(Inputs(spark, sf_dir).table("metered_load"))
    )


def load_revisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the area-hours that were revised and how much their load changed."""
    return audits.find_revisions(Inputs(spark, sf_dir).table("metered_load"))


def load_delivery_delays(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Report load delivery delays per area and month, with hours too late for the shortest lag."""
    return audits.compute_delivery_delays(
        Inputs(spark, sf_dir).table("metered_load"), calendar
    )


def suspect_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find current load outliers that suggest meter faults and would corrupt labels or lags."""
    return audits.find_load_outliers(
        versions.metered_hours(Inputs(spark, sf_dir).table("metered_load"))
    )


def weather_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the completeness of each weather measure per area and year."""
    observations = Inputs(spark, sf_dir).table("weather_hourly")
    return audits.measure_completeness(
        versions.get_latest_weather(observations, WEATHER_COLUMNS)
    )


def validate_forecast_batches(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Check whether each delivered forecast batch contains one area and covers one local day."""
    return audits.validate_batches(
        Inputs(spark, sf_dir).table("peer_forecasts"), calendar
    )

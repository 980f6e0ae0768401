"""Load pattern analysis: peaks, distribution, holiday effects and temperature response."""

from pyspark.sql import DataFrame, SparkSession

from morrowatt.functions.clock import EASTERN, GridCalendar, peak_day_flag
from morrowatt.functions.numeric import whole_megawatts
from morrowatt.operators import patterns, peaks, versions
from morrowatt.queries.hourly import join_weather_left
from morrowatt.sources.inputs import Inputs


def seasonal_naive_peaks(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return each area's daily peak hour and peak load from a weekly seasonal naive forecast."""
    daily_forecasts = peaks.day_forecasts(
        peaks.forecast_seasonal_naive(_get_metered_load(spark, sf_dir)),
        calendar=calendar,
    )
    return daily_forecasts.withColumn("peak_mw", whole_megawatts("peak_mw")).select(
        "load_area", "target_date", "hours", "peak_hour", "peak_mw", "peak_day"
    )


def top_peak_days(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return each area's top three peak days per month with the rule-based peak-day flag."""
    ranked_days = peaks.with_monthly_peak_rank(
        peaks.summarize_days(_get_metered_load(spark, sf_dir), calendar=calendar)
    )
    top_days = ranked_days.filter(f"place <= {peaks.PEAK_DAYS_PER_MONTH}")
    return top_days.withColumn("peak_day", peak_day_flag("local_date")).select(
        "load_area",
        "month_start",
        "place",
        "local_date",
        "peak_mw",
        "peak_hour",
        "peak_day",
    )


def market_peaks(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return each market's daily energy and the coincident peak hour across its areas."""
    registered_areas = Inputs(spark, sf_dir).table("load_areas")
    return peaks.find_coincident_peaks(
        _get_metered_load(spark, sf_dir), registered_areas, calendar
    )


def approx_load_quantiles(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Estimate each area's annual load-duration curve using approximate quantiles."""
    return patterns.estimate_duration_curve(
        _get_metered_load(spark, sf_dir), calendar=calendar
    )


def holiday_load_effect(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Compare each area's load on each holiday with the same hours one week earlier."""
    return patterns.compute_holiday_effects(_get_metered_load(spark, sf_dir), calendar)


def temperature_response(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each area's base load and its sensitivity in MW per heating and cooling degree."""
    return patterns.fit_temperature_response(join_weather_left(spark, sf_dir))


def _get_metered_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return versions.metered_hours(Inputs(spark, sf_dir).table("metered_load"))

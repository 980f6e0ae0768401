"""Queries that build, validate, parse and compare forecast submissions."""

from pyspark.sql import DataFrame, SparkSession

from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.functions.numeric import whole_megawatts
from morrowatt.operators import comparisons, peaks, submissions, versions
from morrowatt.operators.submissions import SUBMISSION_KEY
from morrowatt.plans.workspace import Workspace
from morrowatt.sources.inputs import Inputs
from morrowatt.sources.scratch import materialize
from morrowatt.sources.text_files import write_lines

_FORECAST_DAY_KEY = ["forecaster", "load_area", "target_date"]


def round_forecasts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest hourly forecasts with `rounded_mw`, rounded half to even to whole MW."""
    forecasts = versions.get_latest_forecasts(
        Inputs(spark, sf_dir).table("peer_forecasts")
    )
    return forecasts.withColumn("rounded_mw", whole_megawatts("predicted_mw"))


def forecast_peaks(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return the forecast peak and peak-day flag for each forecaster, area and day."""
    return _daily_forecasts(spark, sf_dir, calendar).drop("loads")


def area_forecast_lines(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Write one line per forecaster, area and day: date, 24 loads, peak hour and peak-day flag."""
    daily_df = _daily_forecasts(spark, sf_dir, calendar)
    lines = materialize(
        daily_df.select(*_FORECAST_DAY_KEY, submissions.area_line().alias("line"))
    )
    write_lines(lines, Workspace.scratch(spark, sf_dir, calendar).submission_text)
    return lines


def submission_lines(
    spark: SparkSession,
    sf_dir: str,
    with_header: bool = False,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Write one wide-format submission line per forecaster, market and day."""
    load_areas = Inputs(spark, sf_dir).table("load_areas")
    daily_df = materialize(_daily_forecasts(spark, sf_dir, calendar))
    lines = submissions.forecaster_lines(daily_df, load_areas)
    key = ["forecaster", "market_id", "target_date"]
    output_df = materialize(
        lines.selectExpr(
            *key, "forecast_areas AS areas_forecast", "field_count", "header", "line"
        )
    )
    write_lines(
        output_df,
        Workspace.scratch(spark, sf_dir, calendar).submission_text,
        with_header,
    )
    return output_df


def validate_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each submission's market, date, field count and values, and return its status."""
    inputs = Inputs(spark, sf_dir)
    lines = inputs.table("peer_submissions")
    load_areas = inputs.table("load_areas")
    return submissions.check_submissions(lines, load_areas).select(
        "submission_id", *SUBMISSION_KEY, "field_count", "expected_fields", "status"
    )


def parse_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode current submissions into one row per load, peak-hour or peak-day field."""
    inputs = Inputs(spark, sf_dir)
    load_areas = inputs.table("load_areas")
    validated_df = submissions.check_submissions(
        inputs.table("peer_submissions"), load_areas
    )
    daily_df = submissions.with_values(
        submissions.submitted_days(validated_df, load_areas)
    )
    return submissions.one_row_per_field(daily_df).selectExpr(
        *SUBMISSION_KEY,
        "field_no",
        "load_area",
        "kind",
        "hour",
        "area_values[slot] AS field_value"
    )


def compare_submissions(
    spark: SparkSession,
    sf_dir: str,
    baseline: str | None = None,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Compare forecasters' submissions field by field and quarantine invalid ones with a reason."""
    inputs = Inputs(spark, sf_dir, calendar)
    load_areas = inputs.table("load_areas")
    validated_df = submissions.check_submissions(
        inputs.table("peer_submissions"), load_areas
    )
    invalid_df = validated_df.filter("status NOT IN ('current', 'superseded')")
    Workspace.scratch(spark, sf_dir, calendar).invalid_submissions.overwrite(invalid_df)
    daily_df = materialize(submissions.submitted_days(validated_df, load_areas))
    return comparisons.compare_submission_fields(daily_df, baseline)


def compare_forecasts(
    spark: SparkSession,
    sf_dir: str,
    baseline: str | None = None,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Compare pairs of forecasters hour by hour, including hours that only one side covers."""
    forecasts = versions.get_non_null_forecasts(
        Inputs(spark, sf_dir).table("peer_forecasts")
    )
    return comparisons.compare_hourly_forecasts(forecasts, baseline, calendar)


def forecast_consensus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean and spread across forecasters for each area and hour."""
    forecasts = versions.get_non_null_forecasts(
        Inputs(spark, sf_dir).table("peer_forecasts")
    )
    return comparisons.compute_consensus(forecasts)


def _daily_forecasts(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar
) -> DataFrame:
    forecasts = versions.get_non_null_forecasts(
        Inputs(spark, sf_dir).table("peer_forecasts")
    )
    return peaks.day_forecasts(forecasts, ["forecaster", "load_area"], calendar)

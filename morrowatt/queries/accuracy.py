"""Accuracy of forecasts and submissions against the metered load."""

from pyspark.sql import DataFrame, SparkSession

from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.operators import accuracy, submissions
from morrowatt.sources.inputs import Inputs
from morrowatt.sources.scratch import materialize


def forecast_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute RMSE, mean absolute error and bias per forecaster and area."""
    return accuracy.compute_errors_by_area(_get_scored_forecasts(spark, sf_dir))


def forecast_error_breakdown(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Compute each forecaster's error by local hour and day type, with subtotals."""
    return accuracy.compute_errors_by_hour_and_day_type(
        _get_scored_forecasts(spark, sf_dir), calendar
    )


def approx_error_bands(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Estimate relative error quantiles per forecaster and local hour, for prediction intervals."""
    return accuracy.estimate_error_quantiles(
        _get_scored_forecasts(spark, sf_dir), calendar
    )


def score_submissions(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Score each current submission line on its hourly loads and peak hours."""
    inputs = Inputs(spark, sf_dir, calendar)
    registered_areas = inputs.table("load_areas")
    checked_submissions = submissions.check_submissions(
        inputs.table("peer_submissions"), registered_areas
    )
    submitted_days = materialize(
        submissions.submitted_days(checked_submissions, registered_areas)
    )
    return accuracy.compute_submission_scores(
        submitted_days, inputs.table("metered_load"), calendar
    )


def _get_scored_forecasts(spark: SparkSession, sf_dir: str) -> DataFrame:
    inputs = Inputs(spark, sf_dir)
    forecasts = inputs.table("peer_forecasts")
    readings = inputs.table("metered_load")
    return accuracy.join_forecasts_with_actuals(forecasts, readings)

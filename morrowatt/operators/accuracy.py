"""Forecast error metrics computed against metered load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.columns import HOURLY_KEY_COLUMNS, lag_name
from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.functions.numeric import root_mean_square
from morrowatt.operators.peaks import summarize_days
from morrowatt.operators.skew import join_lookup_table
from morrowatt.operators.submissions import SUBMISSION_KEY
from morrowatt.operators.versions import get_latest_forecasts, metered_hours

NAIVE_LAG_HOURS = (72, 168)

# The rank error of an approximate quantile is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000


def join_forecasts_with_actuals(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Join the latest forecasts to the latest actual `mw` and add `error`; null if unmatched.

    Readings for hours with no forecast are filtered out before their versions are resolved.
    """
    matched_readings = join_lookup_table(
        readings, forecasts.select("ts").distinct(), ["ts"], spread_by="reading_id"
    )
    joined = get_latest_forecasts(forecasts).join(
        metered_hours(matched_readings), HOURLY_KEY_COLUMNS, "left"
    )
    return joined.withColumn("error", F.expr("predicted_mw - mw"))


def compute_errors_by_area(scored: DataFrame) -> DataFrame:
    """Compute RMSE, mean absolute error and bias per forecaster and area."""
    return scored.groupBy("forecaster", "load_area").agg(
        F.expr("count(*) AS forecast_hours"),
        F.expr("count(error) AS scored_hours"),
        root_mean_square("error").alias("rmse"),
        F.expr("avg(abs(error)) AS mae"),
        F.expr("avg(error) AS bias"),
    )


def compute_errors_by_day(
    scored: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Compute RMSE and bias per forecaster, area and local day."""
    with_date = scored.filter("error IS NOT NULL").withColumn(
        "local_date", calendar.date()
    )
    return with_date.groupBy("forecaster", "load_area", "local_date").agg(
        F.expr("count(*) AS scored_hours"),
        root_mean_square("error").alias("rmse"),
        F.expr("avg(error) AS bias"),
    )


def compute_errors_by_hour_and_day_type(
    scored: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Compute errors per forecaster, local hour and day type; -1 and 'all' mark subtotals."""
    day_type = (
        F.when(calendar.is_holiday("local_date"), "holiday")
        .when(F.weekday("local_date") >= 5, "weekend")
        .otherwise("workday")
    )
    with_date = scored.filter("error IS NOT NULL").withColumn(
        "local_date", calendar.date()
    )
    with_day_type = with_date.withColumns(
        {"hour": calendar.hour(), "day_type": day_type}
    )
    grouping_sets = [
        ["forecaster", *keys]
        for keys in (["hour", "day_type"], ["hour"], ["day_type"], [])
    ]
    metrics = with_day_type.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.expr("count(*) AS scored_hours"),
        root_mean_square("error").alias("rmse"),
        F.expr("avg(abs(try_divide(error, mw))) AS mape"),
    )
    return metrics.fillna({"hour": -1, "day_type": "all"})


def estimate_error_quantiles(
    scored: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Estimate p05, p50 and p95 of (load - forecast) / forecast per forecaster and local hour."""
    valid_rows = scored.filter("mw IS NOT NULL AND predicted_mw > 0").withColumn(
        "hour", calendar.hour()
    )
    relative_error = F.expr("(mw - predicted_mw) / predicted_mw")
    quantiles = valid_rows.groupBy("forecaster", "hour").agg(
        F.expr("count(*) AS pairs"),
        F.percentile_approx(relative_error, [0.05, 0.5, 0.95], QUANTILE_ACCURACY).alias(
            "band"
        ),
    )
    return quantiles.selectExpr(
        "* EXCEPT (band)", "band[0] AS p05", "band[1] AS p50", "band[2] AS p95"
    )


def compute_naive_baseline_errors(
    examples: DataFrame, lag_hours: Sequence[int] = NAIVE_LAG_HOURS
) -> DataFrame:
    """Compute the held-out RMSE of naive baselines that predict the load `lag_hours` earlier."""
    stack_args = ", ".join(f"{hours}, {lag_name('mw', hours)}" for hours in lag_hours)
    predictions = examples.filter("split != 'train'").selectExpr(
        "load_area",
        "split",
        "mw",
        f"stack({len(lag_hours)}, {stack_args}) AS (lag_hours, guess)",
    )
    return predictions.groupBy("load_area", "split", "lag_hours").agg(
        F.expr("count(*) AS row_count"), root_mean_square("mw - guess").alias("rmse")
    )


def compute_submission_scores(
    submitted_days: DataFrame, readings: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Compute the load RMSE and the number of correct peak hours for each submission."""
    with_date = readings.withColumn("target_date", calendar.date())
    target_dates = submitted_days.select("target_date").distinct()
    matched_readings = join_lookup_table(
        with_date, target_dates, ["target_date"], spread_by="reading_id"
    )
    actuals = summarize_days(
        metered_hours(matched_readings), calendar=calendar
    ).selectExpr(
        "load_area",
        "local_date AS target_date",
        "profile",
        "peak_hour AS actual_peak_hour",
    )
    compared = submitted_days.join(
        actuals, ["load_area", "target_date"], "left"
    ).selectExpr(
        *SUBMISSION_KEY,
        "array_compact(zip_with(loads, profile, (load, mw) -> load - mw)) AS errors",
        "peak_hour = actual_peak_hour AS is_hit",
    )
    sum_squared_errors = (
        "sum(aggregate(errors, 0D, (total, error) -> total + error * error))"
    )
    return compared.groupBy(*SUBMISSION_KEY).agg(
        F.expr("coalesce(sum(array_size(errors)), 0) AS scored_loads"),
        F.expr(
            f"sqrt(try_divide({sum_squared_errors}, sum(array_size(errors)))) AS rmse"
        ),
        F.expr("count(is_hit) AS scored_peaks"),
        F.expr("count_if(is_hit) AS peak_hits"),
    )

"""Predict upcoming peak days and backtest the classifier on a recent holdout period."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.functions.clock import peak_day_flag
from morrowatt.models.peak_days import (
    MIN_METERED_DAYS,
    build_daily_features,
    fit_peak_day_classifier,
    with_peak_probability,
)
from morrowatt.operators.areas import of_areas
from morrowatt.plans.workspace import Workspace
from morrowatt.sources.scratch import materialize

# One day in ten is a peak day, so flag days whose probability is well above that base rate.
PEAK_PROBABILITY_THRESHOLD = 0.25


def build_peak_outlook(
    workspace: Workspace,
    as_of: date,
    threshold: float = PEAK_PROBABILITY_THRESHOLD,
    min_metered_days: int = MIN_METERED_DAYS,
) -> DataFrame:
    """Return the peak-day probability, predicted flag and fixed-rule flag per area and day.

    `coming` days fall after `as_of` and have a weather forecast. Their model is trained on all load
    received by `as_of` and saved to the workspace. `holdout` days are the metered days since the
    start of the previous month. Their model is trained only on earlier months, so they give an
    out-of-sample estimate of performance.
    """
    inputs = workspace.inputs
    registered_areas = workspace.inputs.table("load_areas")
    _, last_hour = inputs.calendar.day_bounds(as_of)
    received_load = inputs.load_history().filter(
        F.greatest("ts", "received_at") <= last_hour
    )
    tables = (
        of_areas(df, registered_areas)
        for df in (received_load, inputs.table("weather_hourly"))
    )
    daily_features = materialize(
        build_daily_features(*tables, inputs.calendar, min_metered_days)
    )

    def predict_period(
        period: str, condition: Column, model: PipelineModel | None
    ) -> DataFrame:
        return with_peak_probability(
            daily_features.filter(condition).withColumn("period", F.lit(period)), model
        )

    day = F.col("local_date")
    is_labeled = F.col("is_peak_day").isNotNull()
    holdout_start = (as_of.replace(day=1) - timedelta(days=1)).replace(day=1)
    holdout_model = fit_peak_day_classifier(daily_features.filter(day < holdout_start))
    holdout = predict_period(
        "holdout", (day >= holdout_start) & is_labeled, holdout_model
    )
    if model := fit_peak_day_classifier(daily_features.filter(day <= as_of)):
        model.write().overwrite().save(workspace.peak_day_model)
    upcoming = predict_period("coming", day > as_of, model)
    return holdout.unionByName(upcoming).select(
        "load_area",
        "local_date",
        "period",
        "peak_probability",
        (F.col("peak_probability") >= threshold)
        .cast("int")
        .alias("predicted_peak_day"),
        peak_day_flag("local_date").alias("fixed_rule_peak_day"),
        F.col("is_peak_day").alias("actual_peak_day"),
    )

"""Load patterns per area: distribution, holiday effects and temperature response."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.columns import HOURLY_KEY_COLUMNS
from morrowatt.functions.clock import EASTERN, GridCalendar, add_hours
from morrowatt.functions.numeric import root_mean_square
from morrowatt.operators.accuracy import QUANTILE_ACCURACY
from morrowatt.operators.features import build_holiday_table, with_degree_features
from morrowatt.operators.peaks import HOURS_PER_WEEK
from morrowatt.operators.skew import join_lookup_table
from morrowatt.sources.scratch import materialize

DURATION_CURVE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)


def estimate_duration_curve(
    load_df: DataFrame,
    percents: Sequence[int] = DURATION_CURVE_PERCENTS,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Compute approximate load percentiles per area and local year, using mergeable sketches."""
    percentiles = F.percentile_approx(
        "mw", [pct / 100 for pct in percents], QUANTILE_ACCURACY
    )
    by_area_year = load_df.withColumn("local_year", calendar.year()).groupBy(
        "load_area", "local_year"
    )
    curves_df = by_area_year.agg(
        F.expr("count(*) AS hours"), percentiles.alias("approx_mw")
    )
    exploded_df = curves_df.withColumn("pct", F.lit(list(percents))).selectExpr(
        "load_area", "local_year", "hours", "inline(arrays_zip(pct, approx_mw))"
    )
    return exploded_df.select("load_area", "local_year", "pct", "hours", "approx_mw")


def compute_holiday_effects(
    load_df: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Compare mean load per area and holiday with that of the non-holiday hours a week earlier."""
    dated_df = load_df.withColumn("holiday_date", calendar.date())
    is_holiday = calendar.is_holiday("holiday_date")
    prior_week_df = dated_df.filter(~is_holiday).select(
        "load_area",
        add_hours("ts", HOURS_PER_WEEK).alias("ts"),
        F.expr("mw AS earlier_mw"),
    )
    # Filter both join sides to the few dates that can match; the filters are pushed down to the scan.
    baseline_df = prior_week_df.withColumn("holiday_date", calendar.date()).filter(
        is_holiday
    )
    paired_df = dated_df.filter(is_holiday).join(
        baseline_df.drop("holiday_date"), HOURLY_KEY_COLUMNS
    )
    holiday_load_df = paired_df.join(
        F.broadcast(build_holiday_table(load_df.sparkSession, calendar)), "holiday_date"
    )
    return holiday_load_df.groupBy("load_area", "holiday_name").agg(
        F.expr("count(*) AS hours"),
        F.expr("avg(mw) AS holiday_mw"),
        F.expr("avg(earlier_mw) AS usual_mw"),
        F.expr("try_divide(avg(mw), avg(earlier_mw)) AS load_ratio"),
    )


def fit_temperature_response(hourly_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of load on heating and cooling degrees for each area.

    Areas with fewer than three distinct temperatures are excluded, as their fit is not unique.
    """
    non_null_df = hourly_df.select(*HOURLY_KEY_COLUMNS, "mw", "temp").dropna()
    features_df = with_degree_features(materialize(non_null_df))
    coefficient_cols = ["base_mw", "heating_slope", "cooling_slope"]
    residual_sql = "mw - base_mw - heating_slope * hdd - cooling_slope * cdd"
    by_area = join_lookup_table(features_df, _solve_degree_slopes(features_df)).groupBy(
        "load_area", *coefficient_cols
    )
    fits_df = by_area.agg(
        F.expr("count(*) AS hours"),
        root_mean_square(residual_sql).alias("rmse"),
        F.expr("any(temp > coldest AND temp < warmest) AS has_third_temperature"),
    )
    return fits_df.filter("has_third_temperature").select(
        "load_area", "hours", *coefficient_cols, "rmse"
    )


def _solve_degree_slopes(df: DataFrame) -> DataFrame:
    """Solve the two normal equations. A degree column that is always 0 gets a slope of 0."""
    moments_df = df.groupBy("load_area").agg(
        *[F.expr(f"avg({name}) AS mean_{name}") for name in ("mw", "hdd", "cdd")],
        F.expr("min(temp) AS coldest"),
        F.expr("max(temp) AS warmest"),
        F.expr("if(max(hdd) = 0, 1, var_pop(hdd)) AS hdd_hdd"),
        F.expr("if(max(cdd) = 0, 1, var_pop(cdd)) AS cdd_cdd"),
        F.expr("covar_pop(hdd, cdd) AS hdd_cdd"),
        F.expr("covar_pop(hdd, mw) AS hdd_mw"),
        F.expr("covar_pop(cdd, mw) AS cdd_mw"),
    )
    determinant_sql = "hdd_hdd * cdd_cdd - hdd_cdd * hdd_cdd"
    return moments_df.selectExpr(
        "load_area",
        "coldest",
        "warmest",
        f"try_divide(hdd_mw * cdd_cdd - cdd_mw * hdd_cdd, {determinant_sql}) AS heating_slope",
        f"try_divide(cdd_mw * hdd_hdd - hdd_mw * hdd_cdd, {determinant_sql}) AS cooling_slope",
        "mean_mw - heating_slope * mean_hdd - cooling_slope * mean_cdd AS base_mw",
    )

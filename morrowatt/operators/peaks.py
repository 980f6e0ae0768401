"""Aggregate hourly loads or forecasts by local day into peaks and 24-hour profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.functions.clock import EASTERN, GridCalendar, add_hours, peak_day_flag
from morrowatt.functions.numeric import whole_megawatts

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
PEAK_DAYS_PER_MONTH = 3


def summarize_days(
    hourly_df: DataFrame,
    keys: Sequence[str] = ("load_area",),
    value_col: str = "mw",
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Aggregate to one row per key and `local_date`. Expects `value_col` to be non-null.

    The peak is the maximum value, with ties broken by earliest timestamp. `profile` holds the values
    for local hours 0 to 23: null for a missing hour, and the first value for an hour repeated by DST.
    """
    local_df = hourly_df.withColumns(
        {"local_date": calendar.date(), "hour": calendar.hour()}
    )
    profile_sql = ", ".join(
        f"min_by({value_col}, if(hour = {h}, ts, NULL))" for h in range(HOURS_PER_DAY)
    )
    daily_df = local_df.groupBy(*keys, "local_date").agg(
        F.expr("count(*) AS hours"),
        F.expr(f"sum({value_col}) AS energy_mwh"),
        F.expr(
            f"min(struct(-{value_col} AS depth, ts, {value_col} AS mw, hour)) AS peak"
        ),
        F.expr(f"array({profile_sql}) AS profile"),
    )
    return daily_df.selectExpr(
        "* EXCEPT (peak)",
        "peak.mw AS peak_mw",
        "peak.ts AS peak_ts",
        "peak.hour AS peak_hour",
    )


def day_forecasts(
    forecasts_df: DataFrame,
    keys: Sequence[str] = ("load_area",),
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Return 24 whole-MW `loads`, the unrounded peak and the peak-day flag per key and `target_date`."""
    daily_df = summarize_days(forecasts_df, keys, "predicted_mw", calendar)
    loads = F.array(
        *[whole_megawatts(f"profile[{hour}]") for hour in range(HOURS_PER_DAY)]
    )
    enriched_df = daily_df.withColumns(
        {"loads": loads, "peak_day": peak_day_flag("local_date")}
    )
    return enriched_df.drop("profile", "energy_mwh").withColumnRenamed(
        "local_date", "target_date"
    )


def forecast_seasonal_naive(load_df: DataFrame) -> DataFrame:
    """Build a seasonal naive forecast, using each load as the prediction for 168 hours later."""
    return load_df.select(
        "load_area",
        add_hours("ts", HOURS_PER_WEEK).alias("ts"),
        F.expr("mw AS predicted_mw"),
    )


def with_monthly_peak_rank(daily_df: DataFrame) -> DataFrame:
    """Rank each area's days within their month by `peak_mw`, breaking ties by earliest date."""
    window_spec = "PARTITION BY load_area, month_start ORDER BY peak_mw DESC NULLS LAST, local_date"
    with_month_df = daily_df.withColumn("month_start", F.trunc("local_date", "month"))
    return with_month_df.withColumn(
        "place", F.expr(f"row_number() OVER ({window_spec})")
    )


def find_coincident_peaks(
    load_df: DataFrame, register_df: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Find the hour with the highest total load across areas, per market and local day.

    `peak_areas` counts the areas metered in that hour, since a missing area lowers the total.
    """
    market_load_df = load_df.join(
        register_df.select("load_area", "market_id"), "load_area"
    )
    totals_df = market_load_df.groupBy("market_id", "ts").agg(
        F.expr("sum(mw) AS mw"), F.expr("count(*) AS peak_areas")
    )
    daily_df = summarize_days(totals_df, ["market_id"], calendar=calendar)
    peak_candidates_df = totals_df.withColumnRenamed("ts", "peak_ts")
    return daily_df.join(peak_candidates_df, ["market_id", "peak_ts"]).selectExpr(
        "market_id",
        "local_date",
        "hours",
        "energy_mwh",
        "peak_hour",
        "mw AS peak_mw",
        "peak_areas",
    )

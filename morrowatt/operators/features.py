"""Feature engineering: calendar, holiday, degree-hour, rolling mean and lag features per area-hour."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.columns import (
    CANDIDATE_LAGS,
    CANDIDATE_LOAD_LAGS,
    FEATURE_COLUMNS,
    HOURLY_KEY_COLUMNS,
    LAG_HOURS,
    LAG_COLUMNS,
    MAX_LAG_HOURS,
    lag_name,
)
from morrowatt.functions.clock import EASTERN, MICROS_PER_HOUR, GridCalendar
from morrowatt.functions.holidays import BLACK_FRIDAY, THANKSGIVING, THANKSGIVING_EVE
from morrowatt.functions.numeric import cooling_degrees, heating_degrees
from morrowatt.operators import fills, series
from morrowatt.operators.skew import join_lookup_table
from morrowatt.operators.versions import aggregate_by_hour

# Local hour at which the next day's forecast is made.
FORECAST_CUTOFF_HOUR = 12

# If these columns are non-null, the whole feature row is non-null.
_NULLABLE_COLUMNS = ["mw", "temp", *LAG_COLUMNS]


def build_holiday_table(
    spark: SparkSession, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Build a lookup table of `holiday_date` and `holiday_name` (under 20 rows per modelled year)."""
    holidays = calendar.holidays
    columns = {"holiday_date": list(holidays), "holiday_name": list(holidays.values())}
    return spark.createDataFrame(pa.table(columns))


def with_calendar_features(
    df: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Add the local timestamp, date, hour, weekday (Monday is 0), month, and weekend and DST flags."""
    local_df = df.withColumn("ts_local", calendar.wall_clock()).selectExpr(
        "*",
        "date(ts_local) AS local_date",
        "hour(ts_local) AS hour",
        "weekday(ts_local) AS dayofweek",
        "month(ts_local) AS month",
        "int(weekday(ts_local) >= 5) AS is_weekend",
    )
    return local_df.withColumn("is_daylight_savings", calendar.is_daylight_savings())


def with_holiday_flags(df: DataFrame, calendar: GridCalendar = EASTERN) -> DataFrame:
    """Add flags for any holiday, Thanksgiving, its eve and Black Friday, based on `local_date`."""
    return df.withColumns(
        {
            "is_holiday": calendar.is_holiday("local_date"),
            "is_thanksgiving": calendar.is_holiday("local_date", THANKSGIVING),
            "is_thanksgiving_eve": calendar.is_holiday("local_date", THANKSGIVING_EVE),
            "is_black_friday": calendar.is_holiday("local_date", BLACK_FRIDAY),
        }
    )


def with_degree_features(df: DataFrame) -> DataFrame:
    """Add heating (`hdd`) and cooling (`cdd`) degrees from `temp`."""
    return df.withColumns({"hdd": heating_degrees(), "cdd": cooling_degrees()})


def with_lags_and_rolling_means(hourly_df: DataFrame) -> DataFrame:
    """Return `mw` and `temp` with all their lags and rolling means, using a single sort."""
    window_exprs = series.rolling_mean_expressions() | series.lag_expressions()
    return series.with_window_columns(
        hourly_df.select(*HOURLY_KEY_COLUMNS, "mw", "temp"), window_exprs
    )


def build_feature_rows(
    hourly_df: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Build all feature columns from hourly `mw` and `temp`, with nulls where history is missing."""
    features_df = with_holiday_flags(
        with_calendar_features(with_lags_and_rolling_means(hourly_df), calendar),
        calendar,
    )
    return with_degree_features(features_df).selectExpr(*FEATURE_COLUMNS)


def build_complete_feature_rows(
    hourly_df: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Build the feature rows used for model training, dropping any that contain a null."""
    return build_feature_rows(hourly_df, calendar).dropna(subset=_NULLABLE_COLUMNS)


def build_target_day_features(
    hourly_df: DataFrame, day: date, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Build the feature rows for one local day, falling back to older values for late data."""
    features_df = fills.cascade(
        series.filter_local_day(build_feature_rows(hourly_df, calendar), day, calendar)
    )
    local_df = features_df.withColumn("ts_local", calendar.wall_clock())
    return local_df.selectExpr(
        *HOURLY_KEY_COLUMNS, "ts_local", "* EXCEPT (load_area, ts, ts_local)"
    )


def count_incomplete_rows_by_reason(
    hourly_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Count each area's hourly load rows by the first completeness check they fail, if any."""
    first_ts_df = readings_df.groupBy("load_area").agg(F.expr("min(ts) AS first_ts"))
    lagged_df = series.with_window_columns(
        hourly_df.select(*HOURLY_KEY_COLUMNS, "mw", "temp"), series.lag_expressions()
    )
    outcome_sql = f"""CASE
        WHEN mw IS NULL THEN 'no_mw'
        WHEN temp IS NULL THEN 'no_temp'
        WHEN unix_micros(ts) - unix_micros(first_ts) < {MAX_LAG_HOURS * MICROS_PER_HOUR}
            THEN 'warm_up'
        WHEN {_any_null_sql(LAG_COLUMNS)} THEN 'no_lag'
        ELSE 'kept'
    END"""
    outcomes = ["no_mw", "no_temp", "warm_up", "no_lag", "kept"]
    classified_df = join_lookup_table(lagged_df, first_ts_df).withColumn(
        "outcome", F.expr(outcome_sql)
    )
    return classified_df.groupBy("load_area").agg(
        F.expr("count(*) AS load_rows"),
        *[F.expr(f"count_if(outcome = '{name}') AS {name}") for name in outcomes],
        F.expr(
            f"count_if(NOT ({_any_null_sql(['mw', 'temp', *CANDIDATE_LAGS])})) AS kept_for_model"
        ),
    )


def with_availability_delay(
    readings_df: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Add `usable_after_hours`: the delay from `ts` to the first day whose forecast can use the reading."""
    arrivals_df = readings_df.withColumn("arrival_date", calendar.date("received_at"))
    received_by_cutoff = F.col("received_at") <= calendar.instant(
        "arrival_date", FORECAST_CUTOFF_HOUR
    )
    wait_days_df = arrivals_df.withColumn(
        "days_to_wait", F.when(received_by_cutoff, 1).otherwise(2)
    )
    first_usable_ts = calendar.instant("date_add(arrival_date, days_to_wait)")
    delay_hours = (
        F.unix_micros(first_usable_ts) - F.unix_micros("ts")
    ) / MICROS_PER_HOUR
    return wait_days_df.withColumn("usable_after_hours", delay_hours).drop(
        "arrival_date", "days_to_wait"
    )


def compute_point_in_time_lags(
    readings_df: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Compute each metered hour's load lags as of its `cutoff`, noon on the previous day.

    For every lag H, each hour is first resolved to the version available when forecasting the hour
    H hours later. This takes one aggregation regardless of how often the hour was restated. Regular
    lags then shift the values forward.
    """
    as_of_df = aggregate_by_hour(
        with_availability_delay(readings_df, calendar),
        HOURLY_KEY_COLUMNS,
        *[
            F.expr(
                f"max_by(mw, if(usable_after_hours <= {h}, reading_id, NULL)) AS known_{h}"
            )
            for h in LAG_HOURS["mw"]
        ],
    )
    window_exprs = {
        lag_name("mw", h): series.lag_sql(f"known_{h}", h) for h in LAG_HOURS["mw"]
    }
    lagged_df = fills.cascade(
        series.with_window_columns(as_of_df, window_exprs), [fills.LOAD_LAG_CHAIN]
    )
    cutoff = calendar.instant("date_sub(local_date, 1)", FORECAST_CUTOFF_HOUR)
    with_cutoff_df = lagged_df.withColumn("local_date", calendar.date()).withColumn(
        "cutoff", cutoff
    )
    return with_cutoff_df.select(*HOURLY_KEY_COLUMNS, "cutoff", *CANDIDATE_LOAD_LAGS)


def _any_null_sql(columns: list[str]) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)

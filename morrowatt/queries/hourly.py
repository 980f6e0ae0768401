"""Individual feature engineering steps, each applied to the full load and weather history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.columns import HOURLY_KEY_COLUMNS
from morrowatt.functions.clock import EASTERN, GridCalendar, get_target_date
from morrowatt.operators import features, fills, series, splits, versions
from morrowatt.sources.inputs import Inputs
from morrowatt.sources.scratch import materialize

# The following local day has 25 hours because daylight saving time ends.
DAY_BEFORE_DST_END = date(2025, 11, 1)


def join_weather_left(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join hourly load to temperature on area and timestamp, for use in training."""
    inputs = Inputs(spark, sf_dir)
    readings = inputs.table("metered_load")
    observations = inputs.table("weather_hourly")
    return versions.left_join_load_and_weather(readings, observations)


def join_weather_outer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full outer join load and temperature, keeping the weather-only hours needed to forecast."""
    inputs = Inputs(spark, sf_dir)
    readings = inputs.table("metered_load")
    observations = inputs.table("weather_hourly")
    return versions.outer_join_load_and_weather(readings, observations)


def calendar_features(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return the local hour, weekday, month, and weekend and DST flags for each load hour."""
    return features.with_calendar_features(
        _get_distinct_load_hours(spark, sf_dir), calendar
    ).drop("local_date")


def holiday_flags(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Add holiday, Thanksgiving, Thanksgiving Eve and Black Friday flags to each load hour."""
    hourly_df = _get_distinct_load_hours(spark, sf_dir).withColumn(
        "local_date", calendar.date()
    )
    return features.with_holiday_flags(hourly_df, calendar)


def holiday_calendar(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return each holiday in the modelled years with its count of metered area-hours."""
    hourly_df = _get_distinct_load_hours(spark, sf_dir).withColumn(
        "holiday_date", calendar.date()
    )
    by_holiday = hourly_df.filter(calendar.is_holiday("holiday_date")).groupBy(
        "holiday_date"
    )
    counts = by_holiday.agg(F.expr("count(*) AS area_hours"))
    return (
        features.build_holiday_table(spark, calendar)
        .join(counts, "holiday_date", "left")
        .fillna(0)
    )


def degree_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly heating and cooling degrees with a base temperature of 18 degrees Celsius."""
    return features.with_degree_features(_get_latest_temperatures(spark, sf_dir))


def rolling_temperature(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each area's rolling mean temperature over the trailing 24, 48 and 72 hours."""
    return series.with_window_columns(
        _get_latest_temperatures(spark, sf_dir), series.rolling_mean_expressions()
    )


def time_lags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add load and temperature lags at multiples of 24 hours to each area-hour."""
    return series.with_window_columns(
        _get_load_and_weather_hours(spark, sf_dir), series.lag_expressions()
    )


def fallback_cascade(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute all lags and rolling means, filling nulls from longer lags or wider windows."""
    return fills.cascade(
        features.with_lags_and_rolling_means(_get_load_and_weather_hours(spark, sf_dir))
    ).drop("mw", "temp")


def point_in_time_lags(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Compute each past hour's load lags as of the previous day, to avoid leakage in backtests."""
    return features.compute_point_in_time_lags(
        Inputs(spark, sf_dir).table("metered_load"), calendar
    )


def target_day_slice(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = DAY_BEFORE_DST_END,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Return hourly load and weather for the local day after `as_of`."""
    target_day_df = series.filter_local_day(
        _get_load_and_weather_hours(spark, sf_dir), get_target_date(as_of), calendar
    )
    features_df = features.with_calendar_features(target_day_df, calendar)
    return features_df.selectExpr(
        *HOURLY_KEY_COLUMNS,
        "local_date AS target_date",
        "ts_local",
        "hour",
        "mw",
        "temp",
    )


def forward_back_fill(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Forward-fill, then backward-fill, missing load and temperature per area and local day."""
    value_columns = ["mw", "temp"]
    hourly_df = _get_load_and_weather_hours(spark, sf_dir).withColumn(
        "local_date", calendar.date()
    )
    flagged_df = hourly_df.selectExpr(
        "*", *[f"{name} IS NULL AS {name}_missing" for name in value_columns]
    )
    return fills.fill_from_neighbours(flagged_df, value_columns).selectExpr(
        *HOURLY_KEY_COLUMNS,
        "local_date",
        *value_columns,
        *[
            f"{name}_missing AND {name} IS NOT NULL AS {name}_filled"
            for name in value_columns
        ],
    )


def fill_remaining_nulls(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Impute null load and temperature with the daily median, and null zones with 'missing'."""
    load_df = versions.get_latest_load(
        Inputs(spark, sf_dir).table("metered_load"), ["mw", "zone"]
    )
    joined_df = load_df.join(
        _get_latest_temperatures(spark, sf_dir), HOURLY_KEY_COLUMNS, "left"
    )
    hourly_df = joined_df.select(
        *HOURLY_KEY_COLUMNS, calendar.date().alias("local_date"), "mw", "temp", "zone"
    )
    return fills.fill_with_defaults(hourly_df, ["mw", "temp"], ["zone"])


def exclude_period(
    spark: SparkSession,
    sf_dir: str,
    period: splits.Period | None = splits.LOCKDOWN_PERIOD,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Exclude `period` (by default the 2020 lockdown months) from every load series."""
    load_df = versions.get_latest_load(Inputs(spark, sf_dir).table("metered_load"))
    filtered_df = splits.drop_period(load_df, period, calendar)
    return filtered_df.select(
        *HOURLY_KEY_COLUMNS, calendar.wall_clock().alias("ts_local"), "mw"
    )


def gapped_time_split(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Split each area's metered hours into train, val and test, separated by one-week gaps."""
    load_df = materialize(
        versions.metered_hours(Inputs(spark, sf_dir).table("metered_load"))
    )
    split_df = splits.with_split(load_df, calendar=calendar).filter(
        "split != 'excluded'"
    )
    return split_df.select(
        *HOURLY_KEY_COLUMNS, calendar.wall_clock().alias("ts_local"), "mw", "split"
    )


def _get_distinct_load_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (
        Inputs(spark, sf_dir)
        .table("metered_load")
        .select(*HOURLY_KEY_COLUMNS)
        .distinct()
    )


def _get_latest_temperatures(spark: SparkSession, sf_dir: str) -> DataFrame:
    return versions.get_latest_weather(Inputs(spark, sf_dir).table("weather_hourly"))


def _get_load_and_weather_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    return join_weather_outer(spark, sf_dir).select(*HOURLY_KEY_COLUMNS, "mw", "temp")

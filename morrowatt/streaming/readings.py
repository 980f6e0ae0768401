"""Streaming queries over metered load: the latest readings and tables derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.columns import (
    CANDIDATE_LOAD_LAGS,
    HOURLY_KEY_COLUMNS,
    LAG_HOURS,
    MAX_LAG_HOURS,
)
from morrowatt.functions.clock import GridCalendar, add_hours
from morrowatt.operators import series
from morrowatt.operators.accuracy import compute_errors_by_day
from morrowatt.operators.areas import of_areas
from morrowatt.operators.features import with_degree_features
from morrowatt.operators.fills import LOAD_LAG_CHAIN, cascade
from morrowatt.operators.peaks import summarize_days
from morrowatt.operators.skew import join_lookup_table
from morrowatt.operators.versions import (
    get_latest_load,
    get_latest_load_and_weather,
    union_load_and_weather,
    get_non_null_forecasts,
)
from morrowatt.plans.workspace import HOUR_KEY_SCHEMA, Workspace
from morrowatt.sources.layouts import BY_AREA_BUCKET, BY_LOCAL_YEAR, BY_MONTH
from morrowatt.sources.scratch import materialize
from morrowatt.sources.tables import Table
from morrowatt.streaming.runner import CATCH_UP, LiveTable, Pace, Stream

# The shortest lag limits how far ahead lag features can be computed.
LEAD_HOURS = min(LAG_HOURS["mw"])

_READING_SCHEMA = f"{HOUR_KEY_SCHEMA}, reading_id bigint, mw double"
_AREA_DAY_KEY = ["load_area", "local_date"]


def current_readings(workspace: Workspace, pace: Pace = CATCH_UP) -> LiveTable:
    """Maintain the latest reading (highest reading_id) for each area and hour."""
    stream = Stream("current_readings", workspace, pace)
    readings = stream.table(
        "readings",
        f"{_READING_SCHEMA}, received_at timestamp",
        BY_MONTH,
        HOURLY_KEY_COLUMNS,
    )
    source_df = stream.source("metered_load").select(*readings.schema.names)
    query = stream.start(source_df, lambda batch_df, _: _upsert(readings, batch_df))
    return LiveTable(query, readings.read)


def daily_peaks(workspace: Workspace, pace: Pace = CATCH_UP) -> LiveTable:
    """Maintain total energy and peak load for each area and local day.

    A restated reading can lower a peak or remove a day.
    """
    stream = Stream("daily_peaks", workspace, pace)
    calendar = workspace.inputs.calendar
    readings = stream.table("readings", _READING_SCHEMA, BY_MONTH, HOURLY_KEY_COLUMNS)
    daily_summaries = stream.table(
        "days",
        "load_area string, local_date date, hours bigint, energy_mwh double, peak_mw double,"
        " peak_hour int",
        BY_LOCAL_YEAR,
        _AREA_DAY_KEY,
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _upsert(readings, batch_df)
        affected_days_df, load_df = _get_affected_days(readings, batch_df, calendar)
        daily_summaries.replace_keys(
            affected_days_df, summarize_days(load_df, calendar=calendar)
        )

    source_df = stream.source("metered_load").select(*readings.schema.names)
    return LiveTable(stream.start(source_df, process_batch), daily_summaries.read)


def daily_errors(workspace: Workspace, pace: Pace = CATCH_UP) -> LiveTable:
    """Maintain error metrics per forecaster, area and local day for a static forecast table."""
    stream = Stream("daily_errors", workspace, pace)
    calendar = workspace.inputs.calendar
    readings = stream.table("readings", _READING_SCHEMA, BY_MONTH, HOURLY_KEY_COLUMNS)
    errors = stream.table(
        "errors",
        "forecaster string, load_area string, local_date date, scored_hours bigint, rmse double,"
        " bias double",
        BY_LOCAL_YEAR,
        _AREA_DAY_KEY,
    )
    forecasts_df = materialize(
        get_non_null_forecasts(workspace.inputs.table("peer_forecasts"))
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        matched_df = materialize(
            get_latest_load(batch_df, ["reading_id", "mw"]).join(
                forecasts_df, HOURLY_KEY_COLUMNS, "left_semi"
            )
        )
        _upsert(readings, matched_df)
        affected_days_df, load_df = _get_affected_days(readings, matched_df, calendar)
        scored_df = forecasts_df.join(load_df, HOURLY_KEY_COLUMNS).withColumn(
            "error", F.expr("predicted_mw - mw")
        )
        errors.replace_keys(
            affected_days_df, compute_errors_by_day(scored_df, calendar)
        )

    source_df = stream.source("metered_load").select(*readings.schema.names)
    return LiveTable(stream.start(source_df, process_batch), errors.read)


def load_with_weather(workspace: Workspace, pace: Pace = CATCH_UP) -> LiveTable:
    """Maintain hourly load enriched with temperature and degree features.

    Whichever side arrives first is buffered in the table until its match arrives.
    """
    stream = Stream("load_with_weather", workspace, pace)
    hourly_table = stream.table(
        "hours",
        f"{_READING_SCHEMA}, obs_id bigint, temp double",
        BY_MONTH,
        HOURLY_KEY_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        hourly_table.update(
            batch_df,
            lambda existing_df: get_latest_load_and_weather(
                existing_df.unionByName(batch_df)
            ),
        )

    def read_enriched_load() -> DataFrame:
        metered_df = hourly_table.read().filter("reading_id IS NOT NULL")
        return with_degree_features(
            metered_df.select(*HOURLY_KEY_COLUMNS, "mw", "temp")
        )

    source_df = union_load_and_weather(
        stream.source("metered_load"), stream.source("weather_hourly")
    )
    return LiveTable(stream.start(source_df, process_batch), read_enriched_load)


def upcoming_lags(workspace: Workspace, pace: Pace = CATCH_UP) -> LiveTable:
    """Maintain load lag features for the 72 hours after each area's latest reading.

    Only readings within the lookback window (ten days per area) are retained.
    """
    stream = Stream("upcoming_lags", workspace, pace)
    recent_readings = stream.table(
        "recent_readings", _READING_SCHEMA, BY_AREA_BUCKET, ["load_area"]
    )
    lag_columns = ", ".join(f"{name} double" for name in CANDIDATE_LOAD_LAGS)
    schema = f"load_area string, lead_hours int, ts timestamp, {lag_columns}"
    lags = stream.table("lags", schema, BY_AREA_BUCKET, ["load_area"])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        areas_df = materialize(batch_df.select("load_area").distinct())
        recent_readings.update(
            areas_df,
            lambda existing_df: _filter_to_lookback_window(
                existing_df.unionByName(batch_df)
            ),
        )
        lags.replace_keys(
            areas_df,
            _compute_future_lags(
                of_areas(recent_readings.read_beside(areas_df), areas_df)
            ),
        )

    source_df = stream.source("metered_load").select(*recent_readings.schema.names)
    return LiveTable(stream.start(source_df, process_batch), lags.read)


def _upsert(readings: Table, batch_df: DataFrame) -> None:
    value_columns = [
        name for name in readings.schema.names if name not in HOURLY_KEY_COLUMNS
    ]
    readings.update(
        batch_df,
        lambda existing_df: get_latest_load(
            existing_df.unionByName(batch_df), value_columns
        ),
    )


def _get_affected_days(
    readings: Table, batch_df: DataFrame, calendar: GridCalendar
) -> tuple[DataFrame, DataFrame]:
    """Return the area-day keys affected by a batch and all their current non-null readings."""
    days_df = materialize(
        batch_df.select("load_area", calendar.date().alias("local_date")).distinct()
    )
    day_bounds = F.array(
        calendar.instant("local_date"), calendar.instant("date_add(local_date, 1)")
    )
    existing_df = readings.read_beside(
        days_df.withColumn("ts", F.explode(day_bounds))
    ).filter("mw IS NOT NULL")
    return days_df, existing_df.withColumn("local_date", calendar.date()).join(
        days_df, _AREA_DAY_KEY, "left_semi"
    )


def _get_latest_timestamps(readings_df: DataFrame) -> DataFrame:
    return readings_df.groupBy("load_area").agg(F.expr("max(ts) AS newest"))


def _filter_to_lookback_window(readings_df: DataFrame) -> DataFrame:
    in_window = F.col("ts") > add_hours("newest", -MAX_LAG_HOURS)
    return get_latest_load(
        join_lookup_table(readings_df, _get_latest_timestamps(readings_df)).filter(
            in_window
        ),
        ["reading_id", "mw"],
    )


def _compute_future_lags(recent_df: DataFrame) -> DataFrame:
    leads_df = _get_latest_timestamps(recent_df).withColumn(
        "lead_hours", F.expr(f"explode(sequence(1, {LEAD_HOURS}))")
    )
    future_df = leads_df.select(
        "load_area", "lead_hours", add_hours("newest", "lead_hours").alias("ts")
    )
    hourly_df = recent_df.unionByName(future_df, allowMissingColumns=True)
    lagged_df = series.with_window_columns(
        hourly_df, series.lag_expressions({"mw": LAG_HOURS["mw"]})
    )
    return cascade(lagged_df.filter("lead_hours IS NOT NULL"), [LOAD_LAG_CHAIN])

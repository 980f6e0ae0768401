"""Deduplicate repeated, restated and newly delivered records to their latest version.

Versions are resolved by aggregation instead of a window, so duplicates of an hour are merged as they
are read. Since most hours occur only once, large inputs are first repartitioned across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.columns import HOURLY_KEY_COLUMNS
from morrowatt.operators.skew import repartition_by_input_size

FORECAST_KEY = ["forecaster", *HOURLY_KEY_COLUMNS]
_MAX_ID_SENTINEL = 2**63 - 1
# Keep adjacent hours in the same partition to improve shuffle compression.
_TWO_WEEK_BUCKET = f"unix_seconds(ts) DIV {14 * 86400}"
_MAX_SEPARATE_AGGREGATES = 3


def aggregate_by_hour(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by `keys` (including area and hour), repartitioning so no task buffers its whole scan."""
    partitioned_df = repartition_by_input_size(
        df.withColumn("fortnight", F.expr(_TWO_WEEK_BUCKET)), "load_area", "fortnight"
    )
    return partitioned_df.groupBy(*keys, "fortnight").agg(*aggregates).drop("fortnight")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_sql: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the values of the highest-version row for each key, even if they are null."""
    if len(value_cols) <= _MAX_SEPARATE_AGGREGATES:
        return aggregate_by_hour(
            df,
            keys,
            *[F.expr(f"max_by({c}, {version_sql}) AS {c}") for c in value_cols],
        )
    latest_struct = F.expr(
        f"max_by(struct({', '.join(value_cols)}), {version_sql}) AS newest"
    )
    return aggregate_by_hour(df, keys, latest_struct).select(*keys, "newest.*")


def get_latest_load(
    readings_df: DataFrame, value_cols: Sequence[str] = ("mw",)
) -> DataFrame:
    """Return the most recently received reading for each area and hour."""
    return get_latest_records(readings_df, HOURLY_KEY_COLUMNS, "reading_id", value_cols)


def metered_hours(readings_df: DataFrame) -> DataFrame:
    """Return the area-hours whose latest reading has a non-null load."""
    return get_latest_load(readings_df).filter("mw IS NOT NULL")


def get_latest_weather(
    observations_df: DataFrame, value_cols: Sequence[str] = ("temp",)
) -> DataFrame:
    """Return the most recently fetched observation for each area and hour."""
    return get_latest_records(observations_df, HOURLY_KEY_COLUMNS, "obs_id", value_cols)


def get_latest_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return the latest forecast for each forecaster, area and hour."""
    return get_latest_records(
        forecasts_df, FORECAST_KEY, "forecast_id", ["predicted_mw"]
    )


def get_non_null_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return the latest forecasts, excluding those with a null prediction."""
    return get_latest_forecasts(forecasts_df).filter("predicted_mw IS NOT NULL")


def get_latest_lines(lines_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return the latest delivered line for each area and hour, by `file_id` and then `line_no`."""
    return get_latest_records(
        lines_df, HOURLY_KEY_COLUMNS, "struct(file_id, line_no)", value_cols
    )


def union_with_overrides(
    stored_df: DataFrame, lines_df: DataFrame, version_col: str, value_col: str
) -> DataFrame:
    """Union stored versions with delivered lines, which take precedence over every stored version."""
    overrides_df = get_latest_lines(lines_df, [value_col]).withColumn(
        version_col, F.lit(_MAX_ID_SENTINEL)
    )
    return stored_df.select(*HOURLY_KEY_COLUMNS, value_col, version_col).unionByName(
        overrides_df
    )


def union_load_and_weather(
    readings_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Union load and weather versions, filling each side's missing columns with nulls."""
    return readings_df.select(*HOURLY_KEY_COLUMNS, "reading_id", "mw").unionByName(
        observations_df.select(*HOURLY_KEY_COLUMNS, "obs_id", "temp"),
        allowMissingColumns=True,
    )


def get_latest_load_and_weather(versions_df: DataFrame) -> DataFrame:
    """Reduce unioned versions to one row per area and hour, with the latest load and weather."""
    latest_exprs = [
        "max(reading_id) AS reading_id",
        "max_by(mw, reading_id) AS mw",
        "max(obs_id) AS obs_id",
        "max_by(temp, obs_id) AS temp",
    ]
    return aggregate_by_hour(
        versions_df, HOURLY_KEY_COLUMNS, *map(F.expr, latest_exprs)
    )


def outer_join_load_and_weather(
    readings_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Return the latest `mw` and `temp` per area-hour in either input; future hours have only weather.

    One aggregation deduplicates both sides and joins them in a single shuffle.
    """
    return get_latest_load_and_weather(
        union_load_and_weather(readings_df, observations_df)
    ).selectExpr(
        *HOURLY_KEY_COLUMNS,
        "mw",
        "temp",
        "reading_id IS NOT NULL AS has_load",
        "obs_id IS NOT NULL AS has_weather",
    )


def left_join_load_and_weather(
    readings_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Return the latest `mw` and `temp` for every area-hour that has a reading."""
    return (
        outer_join_load_and_weather(readings_df, observations_df)
        .filter("has_load")
        .drop("has_load")
    )


def upsert_lines(
    stored_df: DataFrame,
    lines_df: DataFrame,
    value_cols: Sequence[str],
    when_matched: str,
) -> DataFrame:
    """Upsert delivered lines into a table with one row per area and hour.

    Each row records its source line (`file_id`, `line_no`) and the resulting `action`.
    Only newer lines are applied, so the merge is idempotent and files can arrive in any order.
    `when_matched` is SQL over `stored.*` and `line.*` that gives the action for an existing hour.
    """
    update_cols = ["file_id", "line_no", *value_cols]
    is_newer_sql = (
        "line.file_id IS NOT NULL AND (stored.file_id IS NULL"
        " OR (line.file_id, line.line_no) > (stored.file_id, stored.line_no))"
    )
    action_sql = f"if(stored.action IS NULL, 'inserted', {when_matched})"
    updates_df = get_latest_lines(lines_df, update_cols).alias("line")
    joined_df = stored_df.alias("stored").join(updates_df, HOURLY_KEY_COLUMNS, "full")
    return joined_df.selectExpr(
        *HOURLY_KEY_COLUMNS,
        *[
            f"if({is_newer_sql}, line.{name}, stored.{name}) AS {name}"
            for name in update_cols
        ],
        f"if({is_newer_sql}, {action_sql}, stored.action) AS action",
    )


def union_batches(history_df: DataFrame, fresh_df: DataFrame) -> DataFrame:
    """Union both batches without deduplicating; `copies` is the row count for each area and hour."""
    combined_df = history_df.selectExpr(
        "'history' AS origin", *HOURLY_KEY_COLUMNS, "mw", "file_year"
    ).unionByName(
        fresh_df.selectExpr("'fresh' AS origin", *HOURLY_KEY_COLUMNS, "mw", "file_id"),
        allowMissingColumns=True,
    )
    duplicate_counts_df = (
        combined_df.groupBy(*HOURLY_KEY_COLUMNS).count().filter("count > 1")
    )
    # Rebalancing gives the counts their own shuffle, which lets Spark split a skewed join.
    return combined_df.join(
        duplicate_counts_df.hint("rebalance"), HOURLY_KEY_COLUMNS, "left"
    ).selectExpr(*combined_df.columns, "coalesce(count, 1) AS copies")

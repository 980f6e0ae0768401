"""Lags, rolling means, gaps and row positions for each area's time series.

All are based on elapsed time, so a missing hour does not misalign values. Windows are partitioned
by area and time block, never by area alone, so even the longest series is distributed across tasks.
The input must have at most one row per `load_area` and `ts`.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.columns import (
    LAG_HOURS,
    MAX_LAG_HOURS,
    ROLLING_WINDOW_HOURS,
    lag_name,
    rolling_column_name,
)
from morrowatt.functions.clock import EASTERN, MICROS_PER_HOUR, GridCalendar
from morrowatt.operators.skew import with_row_numbers, repartition_by_input_size

# A block plus its ten-day lookback stays below the 4,096-row in-memory window buffer limit.
BLOCK_HOURS = 160 * 24
# About four years of blocks share a task, so that the task can write them as a single file.
BLOCKS_PER_ERA = 9


def time_block_sql(offset_hours: int = 0) -> str:
    """Return SQL for the index of the time block containing `ts` plus `offset_hours`."""
    return f"floor((unix_seconds(ts) + {offset_hours * 3600}) / {BLOCK_HOURS * 3600})"


def lag_sql(column: str, hours: int) -> str:
    """Return a `with_window_columns` expression for the value exactly `hours` earlier, or null."""
    return f"max({column}) {_over_clause(hours * MICROS_PER_HOUR, hours * MICROS_PER_HOUR)}"


def trailing_aggregate_sql(aggregate: str, hours: int, skip_hours: int = 0) -> str:
    """Return a `with_window_columns` expression that aggregates over (ts - hours, ts - skip_hours]."""
    return f"{aggregate} {_over_clause(hours * MICROS_PER_HOUR - 1, skip_hours * MICROS_PER_HOUR)}"


def lag_expressions(
    lag_hours: Mapping[str, Iterable[int]] = LAG_HOURS,
) -> dict[str, str]:
    """Return lag window expressions keyed by `<column>_lag_<hours>`."""
    return {
        lag_name(c, h): lag_sql(c, h) for c, hours in lag_hours.items() for h in hours
    }


def rolling_mean_expressions(
    column: str = "temp", window_hours: Sequence[int] = ROLLING_WINDOW_HOURS
) -> dict[str, str]:
    """Return rolling mean expressions that ignore nulls, keyed by `<column>_rolling_<hours>`."""
    return {
        rolling_column_name(column, hours): trailing_aggregate_sql(
            f"avg({column})", hours
        )
        for hours in window_hours
    }


def with_window_columns(
    df: DataFrame, window_exprs: Mapping[str, str], lookback_hours: int = MAX_LAG_HOURS
) -> DataFrame:
    """Add a column for each window expression; none may look further back than `lookback_hours`.

    Rows near the end of a block are replicated into the next one, where they are used only for
    lookback. The result is partitioned by area and era.
    """
    replicated_df = df.selectExpr(
        "*",
        "unix_micros(ts) AS micros",
        f"explode(sequence({time_block_sql()}, {time_block_sql(lookback_hours)})) AS block",
    ).withColumn("era", F.expr(f"floor(block / {BLOCKS_PER_ERA})"))
    partitioned_df = repartition_by_input_size(
        replicated_df.repartition("load_area", "era"), "load_area", "era"
    )
    windowed_df = partitioned_df.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in window_exprs.items()]
    )
    return windowed_df.filter(f"block = {time_block_sql()}").drop(
        "micros", "block", "era"
    )


def with_series_position(df: DataFrame) -> DataFrame:
    """Add each row's 1-based `position` in its area's series, and the series length as `group_rows`."""
    return with_row_numbers(df, "load_area", "ts", time_block_sql())


def find_gaps(df: DataFrame) -> DataFrame:
    """Find pairs of consecutive timestamps in each area that are more than an hour apart."""
    with_block_df = df.selectExpr("load_area", "ts", f"{time_block_sql()} AS block")
    within_blocks_df = with_block_df.selectExpr(
        "load_area",
        "lag(ts) OVER (PARTITION BY load_area, block ORDER BY ts) AS last_ts",
        "ts AS next_ts",
    )
    block_bounds_df = with_block_df.groupBy("load_area", "block").agg(
        F.expr("min(ts) AS block_start"), F.expr("max(ts) AS block_end")
    )
    between_blocks_df = block_bounds_df.selectExpr(
        "load_area",
        "lag(block_end) OVER (PARTITION BY load_area ORDER BY block) AS last_ts",
        "block_start AS next_ts",
    )
    missing_hours_sql = (
        f"(unix_micros(next_ts) - unix_micros(last_ts) - 1) DIV {MICROS_PER_HOUR}"
    )
    intervals_df = within_blocks_df.unionByName(between_blocks_df).withColumn(
        "missing_hours", F.expr(missing_hours_sql)
    )
    return intervals_df.filter("missing_hours > 0")


def filter_local_day(
    df: DataFrame, day: date, calendar: GridCalendar = EASTERN, lookback_hours: int = 0
) -> DataFrame:
    """Filter to one local day, accounting for DST, plus the preceding `lookback_hours`."""
    start, end = calendar.day_bounds(day)
    return df.filter(F.col("ts").between(start - timedelta(hours=lookback_hours), end))


def _over_clause(from_micros: int, to_micros: int) -> str:
    frame = f"RANGE BETWEEN {from_micros} PRECEDING AND {to_micros} PRECEDING"
    return f"OVER (PARTITION BY load_area, era, block ORDER BY micros {frame})"

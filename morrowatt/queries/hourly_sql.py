"""DuckDB reference queries for `hourly`."""

from morrowatt.queries.shared_sql import (
    CURRENT_LOAD,
    CURRENT_WEATHER,
    HOLIDAYS,
    LOAD_HOURS,
    LOAD_LAG_HOURS,
    LOCAL_TS,
    LOCAL_DATE,
    LOCAL_HOUR,
    METERED_HOURS,
    READINGS,
    TEMP_LAG_HOURS,
    expand_template,
)

CALENDAR_COLUMNS = f"""
{LOCAL_HOUR} AS hour, (isodow({LOCAL_TS}) - 1)::INT AS dayofweek, month({LOCAL_TS})::INT AS month,
(isodow({LOCAL_TS}) > 5)::INT AS is_weekend
"""
DST_COLUMN = (
    f"{LOCAL_TS} = timezone('UTC', ts) - INTERVAL 4 HOUR AS is_daylight_savings"
)
HOLIDAY_JOIN = f"LEFT JOIN ({HOLIDAYS}) ON holiday_date = {LOCAL_DATE}"
HOLIDAY_COLUMNS = """
holiday_name IS NOT NULL AS is_holiday,
holiday_name IS NOT DISTINCT FROM 'Thanksgiving Day' AS is_thanksgiving,
holiday_name IS NOT DISTINCT FROM 'Thanksgiving Eve' AS is_thanksgiving_eve,
holiday_name IS NOT DISTINCT FROM 'Black Friday' AS is_black_friday
"""
DEGREE_COLUMNS = """
(abs(18 - temp) + (18 - temp)) / 2 AS hdd, (abs(temp - 18) + (temp - 18)) / 2 AS cdd
"""
ROLLING_COLUMNS = expand_template(
    """avg(temp) OVER (PARTITION BY load_area ORDER BY epoch_us(ts)
       RANGE {0} * 3600000000 - 1 PRECEDING) AS temp_rolling_{0}""",
    (24, 48, 72),
)
IN_LOCKDOWN = f"{LOCAL_TS} BETWEEN '2020-03-15 00:00:00' AND '2020-06-30 23:59:59'"


def with_lags(source_sql: str) -> str:
    """Build SQL that adds `mw` and `temp` lags by self-joining rows shifted 1 to 10 days ahead."""
    return f"""
    WITH hours AS ({source_sql}), offered AS (
        SELECT load_area, ts + to_hours(lag) AS ts,
               {expand_template("max(temp) FILTER (lag = {0}) AS temp_lag_{0}", TEMP_LAG_HOURS)},
               {expand_template("max(mw) FILTER (lag = {0}) AS mw_lag_{0}", LOAD_LAG_HOURS)}
        FROM (SELECT *, unnest(range(24, 241, 24)) AS lag FROM hours) GROUP BY 1, 2
    )
    SELECT load_area, ts, mw, temp, COLUMNS('_lag_')
    FROM hours LEFT JOIN offered USING (load_area, ts)
    """


def lag_fallback_sql(column: str, lag_hours: range) -> str:
    """Build a select list that coalesces each lag column with the longer lags."""
    return ", ".join(
        f"coalesce({expand_template(column + '_lag_{0}', range(lag, 241, 24))}) AS {column}_lag_{lag}"
        for lag in lag_hours
    )


def with_split(source_sql: str) -> str:
    """Build SQL that adds `split` and its time boundaries, in hundredths of a microsecond."""
    return f"""
    SELECT *, CASE
        WHEN clock IS NULL THEN 'excluded'
        WHEN span <= 0 THEN 'too_short'
        WHEN clock <= train_end THEN 'train'
        WHEN clock <= train_end + gap THEN 'gap'
        WHEN clock <= val_end THEN 'val'
        WHEN clock <= val_end + gap THEN 'gap'
        ELSE 'test'
    END AS split
    FROM (
        SELECT *, 168 * 360000000000 AS gap, latest - earliest - 2 * gap AS span,
               earliest + span // 100 * 70 AS train_end,
               train_end + gap + span // 100 * 15 AS val_end
        FROM (
            SELECT *, min(clock) OVER area AS earliest, max(clock) OVER area AS latest
            FROM (
                SELECT *, if({IN_LOCKDOWN}, NULL, epoch_us({LOCAL_TS})::HUGEINT * 100) AS clock
                FROM ({source_sql})
            )
            WINDOW area AS (PARTITION BY load_area)
        )
    )
    """


LAG_FALLBACK_COLUMNS = f"""
coalesce(temp_rolling_24, temp_rolling_48, temp_rolling_72) AS temp_rolling_24,
coalesce(temp_rolling_48, temp_rolling_72) AS temp_rolling_48, temp_rolling_72,
temp_lag_24, temp_lag_48, {lag_fallback_sql("temp", LOAD_LAG_HOURS)}, {lag_fallback_sql("mw", LOAD_LAG_HOURS)}
"""

LOAD_WITH_WEATHER = f"""
SELECT load_area, ts, mw, temp, w.ts IS NOT NULL AS has_weather
FROM ({CURRENT_LOAD}) l LEFT JOIN ({CURRENT_WEATHER}) w USING (load_area, ts)
"""

LOAD_OR_WEATHER = f"""
SELECT load_area, ts, mw, temp, l.ts IS NOT NULL AS has_load, w.ts IS NOT NULL AS has_weather
FROM ({CURRENT_LOAD}) l FULL JOIN ({CURRENT_WEATHER}) w USING (load_area, ts)
"""

CALENDAR_FEATURES = f"""
SELECT *, {LOCAL_TS} AS ts_local, {CALENDAR_COLUMNS}, {DST_COLUMN} FROM ({LOAD_HOURS})
"""

HOLIDAY_FLAGS = f"""
SELECT load_area, ts, {LOCAL_DATE} AS local_date, {HOLIDAY_COLUMNS}
FROM ({LOAD_HOURS}) {HOLIDAY_JOIN}
"""

HOLIDAY_CALENDAR = f"""
SELECT holiday_date, holiday_name, count(ts) AS area_hours
FROM ({HOLIDAYS}) LEFT JOIN ({LOAD_HOURS}) ON holiday_date = {LOCAL_DATE} GROUP BY 1, 2
"""

DEGREE_DAYS = f"SELECT load_area, ts, temp, {DEGREE_COLUMNS} FROM ({CURRENT_WEATHER})"

ROLLING_TEMPERATURE = (
    f"SELECT load_area, ts, temp, {ROLLING_COLUMNS} FROM ({CURRENT_WEATHER})"
)

TIME_LAGS = with_lags(LOAD_OR_WEATHER)

CASCADED_LAGS = f"""
SELECT load_area, ts, {LAG_FALLBACK_COLUMNS} FROM (SELECT *, {ROLLING_COLUMNS} FROM ({TIME_LAGS}))
"""

POINT_IN_TIME_LAGS = f"""
WITH wanted AS (
    SELECT *, timezone('America/New_York', {LOCAL_DATE} - INTERVAL 12 HOUR) AS cutoff,
           unnest(range(72, 241, 24)) AS lag
    FROM ({LOAD_HOURS})
), known AS (
    SELECT w.load_area, w.ts, cutoff,
           {expand_template("arg_max_null(mw, reading_id) FILTER (lag = {0}) AS mw_lag_{0}", LOAD_LAG_HOURS)}
    FROM wanted w LEFT JOIN ({READINGS}) r
      ON r.load_area = w.load_area AND r.ts = w.ts - to_hours(lag) AND received_at <= cutoff
    GROUP BY 1, 2, 3
)
SELECT load_area, ts, cutoff, {lag_fallback_sql("mw", range(72, 169, 24))} FROM known
"""

TARGET_DAY_SLICE = f"""
SELECT load_area, ts, DATE '2025-11-02' AS target_date, {LOCAL_TS} AS ts_local, {LOCAL_HOUR} AS hour,
       mw, temp
FROM ({LOAD_OR_WEATHER}) WHERE ts_local BETWEEN '2025-11-02 00:00:00' AND '2025-11-02 23:00:00'
"""

_NEIGHBOUR_FILL_TEMPLATE = """coalesce(
    last_value({0} IGNORE NULLS) OVER (day ROWS UNBOUNDED PRECEDING),
    first_value({0} IGNORE NULLS) OVER (day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
) AS new_{0}"""

NEIGHBOUR_FILLS = f"""
SELECT load_area, ts, {LOCAL_DATE} AS local_date, new_mw AS mw, new_temp AS temp,
       f.mw IS DISTINCT FROM new_mw AS mw_filled, f.temp IS DISTINCT FROM new_temp AS temp_filled
FROM (
    SELECT *, {expand_template(_NEIGHBOUR_FILL_TEMPLATE, ["mw", "temp"])} FROM ({LOAD_OR_WEATHER})
    WINDOW day AS (PARTITION BY load_area, {LOCAL_DATE} ORDER BY ts)
) f
"""

DEFAULT_FILLS = f"""
SELECT load_area, ts, {LOCAL_DATE} AS local_date, coalesce(mw, median(mw) OVER day, 0) AS mw,
       coalesce(temp, median(temp) OVER day, 0) AS temp, coalesce(zone, 'missing') AS zone
FROM ({CURRENT_LOAD}) LEFT JOIN ({CURRENT_WEATHER}) USING (load_area, ts)
WINDOW day AS (PARTITION BY load_area, {LOCAL_DATE})
"""

LOAD_OUTSIDE_LOCKDOWN = f"""
SELECT load_area, ts, {LOCAL_TS} AS ts_local, mw FROM ({CURRENT_LOAD}) WHERE NOT {IN_LOCKDOWN}
"""

GAPPED_TIME_SPLIT = f"""
SELECT load_area, ts, {LOCAL_TS} AS ts_local, mw, split
FROM ({with_split(METERED_HOURS)}) WHERE split <> 'excluded'
"""

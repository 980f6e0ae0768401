"""DuckDB reference queries for the final state of the `streams` tables after all input arrives."""

from morrowatt.queries.accuracy_sql import SCORED_FORECASTS
from morrowatt.queries.hourly_sql import (
    DEGREE_COLUMNS,
    LOAD_WITH_WEATHER,
    lag_fallback_sql,
)
from morrowatt.queries.ingest_sql import FRESH_READINGS, QUARANTINED_LINES
from morrowatt.queries.shared_sql import CURRENT_LOAD, LOAD_LAG_HOURS, expand_template

CURRENT_READINGS = (
    f"SELECT load_area, ts, reading_id, mw, received_at FROM ({CURRENT_LOAD})"
)

LOAD_WITH_DEGREES = (
    f"SELECT load_area, ts, mw, temp, {DEGREE_COLUMNS} FROM ({LOAD_WITH_WEATHER})"
)

UPCOMING_LAGS = f"""
WITH readings AS ({CURRENT_LOAD}), ahead AS (
    SELECT load_area, lead_hours, newest + to_hours(lead_hours) AS ts,
           unnest(range(72, 241, 24)) AS lag
    FROM (
        SELECT load_area, max(ts) AS newest, unnest(range(1, 73))::INT AS lead_hours
        FROM readings GROUP BY 1
    )
), lagged AS (
    SELECT a.load_area, lead_hours, a.ts,
           {expand_template("max(mw) FILTER (lag = {0}) AS mw_lag_{0}", LOAD_LAG_HOURS)}
    FROM ahead a LEFT JOIN readings r ON r.load_area = a.load_area AND r.ts = a.ts - to_hours(lag)
    GROUP BY 1, 2, 3
)
SELECT load_area, lead_hours, ts, {lag_fallback_sql("mw", range(72, 169, 24))} FROM lagged
"""

DAILY_ERRORS = f"""
SELECT forecaster, load_area, target_date AS local_date, count(*) AS scored_hours,
       sqrt(avg(error ** 2)) AS rmse, avg(error) AS bias
FROM ({SCORED_FORECASTS}) GROUP BY 1, 2, 3
"""

FRESH_FILE_LOG = f"""
SELECT file_id, count(line_no) AS accepted, coalesce(any_value(bad_lines), 0) AS rejected,
       count(DISTINCT load_area) AS areas, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(mw) AS total_mw
FROM fresh_load_files
LEFT JOIN ({FRESH_READINGS}) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS bad_lines FROM ({QUARANTINED_LINES}) GROUP BY 1)
USING (file_id)
GROUP BY file_id
"""

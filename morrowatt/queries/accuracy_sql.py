"""DuckDB reference queries for the exact (non-approximate) `accuracy` reports."""

from morrowatt.queries.hourly_sql import HOLIDAY_JOIN
from morrowatt.queries.patterns_sql import DAILY_PEAKS
from morrowatt.queries.shared_sql import (
    CURRENT_FORECASTS,
    LOCAL_DATE,
    LOCAL_HOUR,
    METERED_HOURS,
    NON_NULL_FORECASTS,
)
from morrowatt.queries.submissions_sql import SUBMITTED_FIELDS

SCORED_FORECASTS = f"""
SELECT *, predicted_mw - mw AS error
FROM ({NON_NULL_FORECASTS}) JOIN ({METERED_HOURS}) USING (load_area, ts)
"""

ERRORS_BY_AREA = f"""
SELECT forecaster, load_area, count(*) AS forecast_hours, count(predicted_mw - mw) AS scored_hours,
       sqrt(avg((predicted_mw - mw) ** 2)) AS rmse, avg(abs(predicted_mw - mw)) AS mae,
       avg(predicted_mw - mw) AS bias
FROM ({CURRENT_FORECASTS}) LEFT JOIN ({METERED_HOURS}) USING (load_area, ts) GROUP BY 1, 2
"""

ERROR_BREAKDOWN = f"""
SELECT forecaster, coalesce(local_hour, -1) AS hour, coalesce(kind, 'all') AS day_type,
       count(*) AS scored_hours, sqrt(avg(error ** 2)) AS rmse,
       avg(abs(error) / abs(mw)) FILTER (mw <> 0) AS mape
FROM (
    SELECT forecaster, hour AS local_hour, mw, error, CASE
        WHEN holiday_name IS NOT NULL THEN 'holiday'
        WHEN isodow(target_date) > 5 THEN 'weekend'
        ELSE 'workday'
    END AS kind
    FROM ({SCORED_FORECASTS}) {HOLIDAY_JOIN}
)
GROUP BY forecaster, CUBE (local_hour, kind)
"""

SUBMISSION_SCORES = f"""
WITH loads AS (
    SELECT load_area, {LOCAL_DATE} AS target_date, {LOCAL_HOUR} AS hour, arg_min(mw, ts) AS mw
    FROM ({METERED_HOURS}) GROUP BY 1, 2, 3
), peaks AS (
    SELECT load_area, local_date AS target_date, 'peak_hour' AS kind, peak_hour FROM ({DAILY_PEAKS})
)
SELECT market_id, forecaster, target_date, count(field_value - mw) AS scored_loads,
       sqrt(avg((field_value - mw) ** 2)) AS rmse, count(field_value - peak_hour) AS scored_peaks,
       count(*) FILTER (field_value = peak_hour) AS peak_hits
FROM ({SUBMITTED_FIELDS})
LEFT JOIN loads USING (load_area, target_date, hour)
LEFT JOIN peaks USING (load_area, target_date, kind)
GROUP BY 1, 2, 3
"""

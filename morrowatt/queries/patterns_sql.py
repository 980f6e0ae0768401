"""DuckDB reference queries for the exact (non-approximate) results in `patterns`."""

from morrowatt.queries.hourly_sql import HOLIDAY_JOIN
from morrowatt.queries.shared_sql import (
    LOCAL_DATE,
    LOCAL_HOUR,
    METERED_HOURS,
    peak_day,
    whole,
)

DAILY_PEAKS = f"""
SELECT load_area, {LOCAL_DATE} AS local_date, count(*) AS hours, sum(mw) AS energy_mwh,
       max(mw) AS peak_mw, first({LOCAL_HOUR} ORDER BY mw DESC, ts) AS peak_hour
FROM ({METERED_HOURS}) GROUP BY 1, 2
"""

SEASONAL_NAIVE_PEAKS = f"""
SELECT load_area, {LOCAL_DATE} AS target_date, count(*) AS hours,
       first({LOCAL_HOUR} ORDER BY mw DESC, ts) AS peak_hour, {whole("max(mw)")} AS peak_mw,
       {peak_day("target_date")} AS peak_day
FROM (SELECT load_area, ts + INTERVAL 168 HOUR AS ts, mw FROM ({METERED_HOURS})) GROUP BY 1, 2
"""

TOP_PEAK_DAYS = f"""
SELECT load_area, date_trunc('month', local_date)::DATE AS month_start,
       (row_number() OVER (
           PARTITION BY load_area, month_start ORDER BY peak_mw DESC, local_date
       ))::INT AS place,
       local_date, peak_mw, peak_hour, {peak_day("local_date")} AS peak_day
FROM ({DAILY_PEAKS}) QUALIFY place <= 3
"""

MARKET_PEAKS = f"""
SELECT market_id, {LOCAL_DATE} AS local_date, count(*) AS hours, sum(total) AS energy_mwh,
       first({LOCAL_HOUR} ORDER BY total DESC, ts) AS peak_hour, max(total) AS peak_mw,
       first(areas ORDER BY total DESC, ts) AS peak_areas
FROM (
    SELECT market_id, ts, sum(mw) AS total, count(*) AS areas
    FROM ({METERED_HOURS}) JOIN load_areas USING (load_area) GROUP BY 1, 2
)
GROUP BY 1, 2
"""

HOLIDAY_LOAD_EFFECT = f"""
WITH named AS (SELECT * FROM ({METERED_HOURS}) {HOLIDAY_JOIN})
SELECT h.load_area, h.holiday_name, count(*) AS hours, avg(h.mw) AS holiday_mw,
       avg(u.mw) AS usual_mw, holiday_mw / nullif(usual_mw, 0) AS load_ratio
FROM named h JOIN named u ON u.load_area = h.load_area AND u.ts = h.ts - INTERVAL 168 HOUR
WHERE h.holiday_name IS NOT NULL AND u.holiday_name IS NULL GROUP BY 1, 2
"""

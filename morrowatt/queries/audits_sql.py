"""DuckDB reference queries for the `audits` reports."""

from morrowatt.queries.ingest_sql import parse_timestamp_sql
from morrowatt.queries.shared_sql import (
    CURRENT_WEATHER,
    LOCAL_TS,
    LOCAL_DATE,
    MEASURES,
    METERED_HOURS,
    READINGS,
)

MISMATCHED_AREAS = """
WITH expected AS (
    SELECT unnest(range(2016, 2026))::INT AS file_year, load_area
    FROM (SELECT load_area FROM load_areas UNION SELECT 'RTO')
), seen AS (
    SELECT file_year, load_area FROM metered_load WHERE file_year BETWEEN 2016 AND 2025
)
SELECT *, 'missing' AS side FROM (FROM expected EXCEPT FROM seen)
UNION ALL
SELECT *, 'unexpected' FROM (FROM seen EXCEPT FROM expected)
"""

VALIDATED_LOCAL_TIMESTAMPS = rf"""
SELECT reading_id, load_area,
       CASE
           WHEN parsed IS NULL THEN 'unparsable'
           WHEN regexp_matches(written, '(Z|[+-]\d\d:\d\d)$') THEN 'zoned'
           ELSE 'naive'
       END AS kind,
       if(kind = 'zoned', parsed, NULL) AS ts_utc,
       timezone(if(kind = 'zoned', 'America/New_York', 'UTC'), parsed) AS ts_local,
       ts_local = {LOCAL_TS} AS agrees
FROM (
    SELECT DISTINCT reading_id, load_area, ts, datetime_beginning_ept AS written,
           {parse_timestamp_sql("datetime_beginning_ept")} AS parsed
    FROM ({READINGS})
)
"""

LOAD_GAPS = f"""
SELECT *, ceil((epoch_us(next_ts) - epoch_us(last_ts)) / 3600e6)::BIGINT - 1 AS missing_hours
FROM (
    SELECT load_area, ts AS last_ts, lead(ts) OVER (PARTITION BY load_area ORDER BY ts) AS next_ts
    FROM ({METERED_HOURS})
)
WHERE next_ts > last_ts + INTERVAL 1 HOUR
"""

LOAD_REVISIONS = f"""
SELECT load_area, ts, count(DISTINCT reading_id) AS versions, count(DISTINCT mw) AS distinct_values,
       first(mw ORDER BY reading_id) AS first_mw, last(mw ORDER BY reading_id) AS last_mw,
       last_mw - first_mw AS change_mw,
       first(received_at ORDER BY reading_id) AS first_received_at,
       last(received_at ORDER BY reading_id) AS last_received_at
FROM ({READINGS}) GROUP BY load_area, ts HAVING versions > 1
"""

DELIVERY_DELAYS = f"""
SELECT load_area, date_trunc('month', {LOCAL_TS})::DATE AS month_start, count(*) AS hours,
       avg(waited) AS mean_delay_hours, max(waited) AS max_delay_hours,
       count(*) FILTER (
           timezone('America/New_York', arrived)
           > timezone('America/New_York', ts + INTERVAL 72 HOUR)::DATE - INTERVAL 12 HOUR
       ) AS late_hours
FROM (
    SELECT load_area, ts, min(received_at) AS arrived, (epoch(arrived) - epoch(ts)) / 3600 AS waited
    FROM ({READINGS}) WHERE mw IS NOT NULL GROUP BY 1, 2
)
GROUP BY 1, 2
"""

LOAD_OUTLIERS = f"""
WITH hours AS ({METERED_HOURS}), usual AS (
    SELECT load_area, ts + to_hours(lag) AS ts, list(mw ORDER BY mw)[count(*) // 2 + 1] AS usual_mw
    FROM (SELECT *, unnest(range(24, 169, 24)) AS lag FROM hours) GROUP BY 1, 2 HAVING count(*) >= 3
)
SELECT load_area, ts, mw, usual_mw, CASE
    WHEN mw <= 0 THEN 'not_positive' WHEN mw / nullif(usual_mw, 0) > 2 THEN 'spike'
    WHEN usual_mw / mw > 2 THEN 'dip'
END AS reason
FROM hours LEFT JOIN usual USING (load_area, ts) WHERE reason IS NOT NULL
"""

WEATHER_COMPLETENESS = f"""
SELECT load_area, year(timezone('UTC', ts))::INT AS utc_year, measure, count(*) AS hours,
       count(value) AS filled_hours, min(value) AS min_value, max(value) AS max_value
FROM ({CURRENT_WEATHER}) UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(MEASURES)}))
GROUP BY 1, 2, 3
"""

VALIDATED_BATCHES = f"""
SELECT batch_id, row_count, areas, dates, filled_hours,
       if(areas = 1, some_area, NULL) AS load_area, if(dates = 1, some_date, NULL) AS target_date,
       CASE
           WHEN areas > 1 THEN 'mixed_areas'
           WHEN dates > 1 THEN 'mixed_dates'
           WHEN timezone('America/New_York', some_date::TIMESTAMP) + to_hours(filled_hours)
                < timezone('America/New_York', (some_date + 1)::TIMESTAMP) THEN 'incomplete'
           ELSE 'ok'
       END AS status
FROM (
    SELECT batch_id, count(*) AS row_count, count(DISTINCT load_area) AS areas,
           count(DISTINCT {LOCAL_DATE}) AS dates,
           count(DISTINCT ts) FILTER (isfinite(predicted_mw)) AS filled_hours,
           any_value(load_area) AS some_area, any_value({LOCAL_DATE}) AS some_date
    FROM (SELECT DISTINCT * FROM peer_forecasts) GROUP BY batch_id
)
"""

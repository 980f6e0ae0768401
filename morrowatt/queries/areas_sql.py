"""DuckDB reference queries for the `areas` reports."""

NON_EMPTY_FILE_PATHS = "SELECT path FROM stored_files WHERE size_bytes > 0"

AREA_LOCATIONS = """
SELECT load_area, zips[1] AS zip, count(p.zip) AS matches,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM load_areas
LEFT JOIN postal_codes p ON p.zip = zips[1] AND isfinite(latitude) AND isfinite(longitude)
GROUP BY 1, 2
"""

AREA_ORDINALS = """
SELECT load_area, market_id, ordinal, 24 * (ordinal - 1) + 2 AS first_load_field,
       1 + 24 * n + ordinal AS peak_hour_field, 1 + 25 * n + ordinal AS peak_day_field
FROM (
    SELECT *, (row_number() OVER (PARTITION BY market_id ORDER BY load_area))::INT AS ordinal,
           (count(*) OVER (PARTITION BY market_id))::INT AS n
    FROM load_areas
)
"""

PENDING_AREAS = f"""
SELECT * FROM (
    SELECT load_area,
           'data/weather/' || load_area || '.csv' NOT IN ({NON_EMPTY_FILE_PATHS}) AS needs_weather,
           'data/complete_dfs/' || load_area || '.csv' NOT IN ({NON_EMPTY_FILE_PATHS}) AS needs_features,
           'models/' || load_area || '_rf_model.pkl' NOT IN ({NON_EMPTY_FILE_PATHS}) AS needs_model
    FROM load_areas
)
WHERE needs_weather OR needs_features OR needs_model
"""

WEATHER_COVERAGE = """
SELECT load_area, min("time") AS first_ts, max("time") AS last_ts,
       year(timezone('UTC', first_ts))::INT AS first_year,
       year(timezone('UTC', last_ts))::INT AS last_year,
       count(DISTINCT "time") AS hours,
       coalesce(first_year = 2018 AND last_year = 2025, false) AS usable
FROM load_areas LEFT JOIN weather_hourly USING (load_area)
GROUP BY load_area
"""

WEATHER_FETCH_PLAN = f"""
WITH decided AS (
    SELECT load_area, latitude, longitude, 'data/weather/' || load_area || '.csv' AS target_path,
           CASE
               WHEN usable AND target_path IN ({NON_EMPTY_FILE_PATHS}) THEN 'keep'
               WHEN matches = 0 THEN 'no_location'
               ELSE 'fetch'
           END AS action
    FROM ({AREA_LOCATIONS}) JOIN ({WEATHER_COVERAGE}) USING (load_area)
)
SELECT load_area, action, latitude, longitude, TIMESTAMPTZ '2018-01-01 00:00:00+00' AS fetch_from,
       TIMESTAMPTZ '2025-12-31 00:00:00+00' AS fetch_to, target_path
FROM decided WHERE action = 'fetch'
UNION ALL BY NAME
SELECT load_area, action FROM decided WHERE action <> 'fetch'
"""

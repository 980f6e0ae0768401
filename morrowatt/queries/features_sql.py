"""DuckDB reference queries for the `features` reports."""

from morrowatt.columns import (
    CANDIDATE_LAGS,
    LAG_COLUMNS,
    NUMERIC_INPUTS,
    ROLLING_MEAN_COLUMNS,
)
from morrowatt.queries.areas_sql import NON_EMPTY_FILE_PATHS
from morrowatt.queries.hourly_sql import (
    CALENDAR_COLUMNS,
    LAG_FALLBACK_COLUMNS,
    DST_COLUMN,
    DEGREE_COLUMNS,
    HOLIDAY_COLUMNS,
    HOLIDAY_JOIN,
    ROLLING_COLUMNS,
    with_lags,
)
from morrowatt.queries.ingest_sql import MERGED_LOAD, MERGED_WEATHER
from morrowatt.queries.shared_sql import (
    CURRENT_HISTORY,
    CURRENT_WEATHER,
    LOCAL_TS,
    expand_template,
)

CATEGORY_COLUMNS = """
hour, dayofweek AS dow, month, is_holiday, is_weekend = 1 AS is_weekend, is_black_friday,
is_thanksgiving, is_thanksgiving_eve
"""


def _feature_rows_sql(load_sql: str, join_type: str, weather_sql: str) -> str:
    hours_sql = f"""
    SELECT * FROM (
        SELECT load_area, ts, mw, temp FROM ({load_sql}) {join_type} JOIN ({weather_sql}) USING (load_area, ts)
    ) SEMI JOIN load_areas USING (load_area)
    """
    return f"""
    SELECT load_area, ts, mw, temp, {CALENDAR_COLUMNS}, {HOLIDAY_COLUMNS}, {DST_COLUMN},
           {DEGREE_COLUMNS}, {ROLLING_COLUMNS}, COLUMNS('_lag_')
    FROM ({with_lags(hours_sql)}) {HOLIDAY_JOIN}
    """


_HISTORY_ROWS = _feature_rows_sql(CURRENT_HISTORY, "LEFT", CURRENT_WEATHER)

TRAINING_FEATURES = f"SELECT * FROM ({_HISTORY_ROWS}) WHERE COLUMNS(*) IS NOT NULL"

INCOMPLETE_ROWS = f"""
WITH classified AS (
    SELECT load_area, mw + temp + {" + ".join(CANDIDATE_LAGS)} AS model_sum, CASE
        WHEN mw IS NULL THEN 'no_mw'
        WHEN temp IS NULL THEN 'no_temp'
        WHEN ts < min(ts) OVER (PARTITION BY load_area) + INTERVAL 240 HOUR THEN 'warm_up'
        WHEN {" + ".join(LAG_COLUMNS)} IS NULL THEN 'no_lag'
        ELSE 'kept'
    END AS fate
    FROM ({_HISTORY_ROWS})
)
SELECT load_area, count(fate) AS load_rows,
       {expand_template("count(*) FILTER (fate = '{0}') AS {0}", "no_mw no_temp warm_up no_lag kept".split())},
       count(model_sum) AS kept_for_model
FROM load_areas LEFT JOIN classified USING (load_area) GROUP BY load_area
"""

STORED_FEATURES = f"""
SELECT * FROM ({_feature_rows_sql(MERGED_LOAD, "LEFT", CURRENT_WEATHER)}) WHERE COLUMNS(*) IS NOT NULL
"""

RESUMED_FEATURES = f"""
WITH areas AS (
    SELECT load_area, 'data/complete_dfs/' || load_area || '.csv' IN ({NON_EMPTY_FILE_PATHS}) AS is_done
    FROM load_areas
)
SELECT load_area, 'built' AS action, count(ts) AS feature_rows, min(ts) AS first_ts,
       max(ts) AS last_ts, sum(mw) AS total_mw
FROM areas LEFT JOIN ({STORED_FEATURES}) USING (load_area) WHERE NOT is_done GROUP BY load_area
UNION ALL BY NAME
SELECT load_area, 'kept' AS action FROM areas WHERE is_done
"""

FEATURE_CHANGES = f"""
SELECT load_area, ts,
       CASE WHEN a.mw IS NULL THEN 'inserted' WHEN b.mw IS NULL THEN 'deleted' ELSE 'updated'
       END AS action,
       a.mw AS old_mw, b.mw AS new_mw, b.mw_lag_72 AS new_mw_lag_72,
       b.temp_rolling_24 AS new_temp_rolling_24
FROM ({TRAINING_FEATURES}) a FULL JOIN ({STORED_FEATURES}) b USING (load_area, ts)
WHERE action <> 'updated'
   OR greatest({expand_template("abs(a.{0} - b.{0})", ["mw", *LAG_COLUMNS, *ROLLING_MEAN_COLUMNS])}) > 1e-9
"""

PREDICTION_FEATURES = f"""
SELECT load_area, ts, {LOCAL_TS} AS ts_local, mw, temp, hour, dayofweek, month, COLUMNS('^is_'),
       hdd, cdd, {LAG_FALLBACK_COLUMNS}
FROM ({_feature_rows_sql(MERGED_LOAD, "FULL", MERGED_WEATHER)})
WHERE ts_local BETWEEN '2025-11-26 00:00:00' AND '2025-11-26 23:00:00'
"""

_FILL_TEMPLATE = """coalesce(
    last_value({0} IGNORE NULLS) OVER (day ROWS UNBOUNDED PRECEDING),
    first_value({0} IGNORE NULLS) OVER (day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
    0
) AS {0}"""

SCORING_INPUTS = f"""
SELECT load_area, ts, {expand_template(_FILL_TEMPLATE, NUMERIC_INPUTS)}, {CATEGORY_COLUMNS}
FROM ({PREDICTION_FEATURES}) WINDOW day AS (PARTITION BY load_area ORDER BY ts)
"""

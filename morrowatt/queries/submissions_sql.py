"""DuckDB SQL equivalents of the queries in `submissions`."""

from morrowatt.queries.areas_sql import AREA_ORDINALS
from morrowatt.queries.shared_sql import (
    CURRENT_FORECASTS,
    NON_NULL_FORECASTS,
    expand_template,
    peak_day,
    whole,
)

ROUNDED_FORECASTS = (
    f"SELECT *, {whole('predicted_mw')} AS rounded_mw FROM ({CURRENT_FORECASTS})"
)

_LOAD_FIELD = (
    f"coalesce({whole('arg_min(predicted_mw, ts) FILTER (hour = {0})')}::TEXT, '')"
)

_DAILY_FORECASTS = f"""
SELECT forecaster, load_area, target_date, count(*) AS hours, max(predicted_mw) AS peak_mw,
       first(ts ORDER BY predicted_mw DESC, ts) AS peak_ts,
       first(hour ORDER BY predicted_mw DESC, ts) AS peak_hour,
       {peak_day("target_date")} AS peak_day,
       concat_ws(',', {expand_template(_LOAD_FIELD, range(24))}) AS loads
FROM ({NON_NULL_FORECASTS}) GROUP BY 1, 2, 3
"""

FORECAST_PEAKS = f"SELECT * EXCLUDE (loads) FROM ({_DAILY_FORECASTS})"

AREA_FORECAST_LINES = f"""
SELECT forecaster, load_area, target_date,
       concat_ws(',', target_date, loads, peak_hour, peak_day) AS line
FROM ({_DAILY_FORECASTS})
"""

SUBMISSION_LINES = f"""
WITH days AS ({_DAILY_FORECASTS}), areas AS ({AREA_ORDINALS}), wanted AS (
    SELECT DISTINCT forecaster, market_id, target_date FROM days JOIN areas USING (load_area)
)
SELECT forecaster, market_id, target_date, count(loads) AS areas_forecast,
       1 + 26 * count(*) AS field_count,
       concat_ws(',', 'date',
           string_agg(concat_ws(',', {expand_template("'L' || ordinal || '_{0:02d}'", range(24))})
                      ORDER BY ordinal),
           string_agg('PH_' || ordinal ORDER BY ordinal),
           string_agg('PD_' || ordinal ORDER BY ordinal)) AS header,
       concat_ws(',', target_date,
           string_agg(coalesce(loads, repeat(',', 23)) ORDER BY ordinal),
           string_agg(coalesce(peak_hour::TEXT, '') ORDER BY ordinal),
           string_agg(coalesce(peak_day::TEXT, '') ORDER BY ordinal)) AS line
FROM wanted JOIN areas USING (market_id) LEFT JOIN days USING (forecaster, load_area, target_date)
GROUP BY 1, 2, 3
"""

_VALIDATED_LINES = r"""
WITH cut AS (
    SELECT *, list_transform(string_split(line, ','), lambda field: trim(field, ' ')) AS fields
    FROM peer_submissions
    LEFT JOIN (SELECT market_id, count(*) AS n FROM load_areas GROUP BY 1) USING (market_id)
), faults AS (
    SELECT *, coalesce(len(fields), 0) AS field_count, 1 + 26 * n AS expected_fields,
           if(regexp_full_match(fields[1], '\d{4}-\d\d-\d\d'), try_cast(fields[1] AS DATE), NULL)
               AS target_date,
           CASE
               WHEN n IS NULL THEN 'unknown_market'
               WHEN target_date IS NULL THEN 'bad_date'
               WHEN field_count <> expected_fields THEN 'bad_width'
               WHEN NOT list_bool_and([regexp_full_match(f, '(-?\d{1,9})?') FOR f IN fields[2:]])
               THEN 'bad_value'
           END AS fault
    FROM cut
)
SELECT *, submission_id = max(submission_id) OVER rivals AS is_last,
       coalesce(fault, if(is_last, 'current', 'superseded')) AS status
FROM faults WINDOW rivals AS (PARTITION BY market_id, forecaster, target_date, fault)
"""

CHECKED_SUBMISSIONS = f"""
SELECT submission_id, market_id, forecaster, target_date, field_count, expected_fields, status
FROM ({_VALIDATED_LINES})
"""

SUBMITTED_FIELDS = f"""
WITH fields AS (
    SELECT market_id, forecaster, target_date, n, unnest(fields[2:]) AS field,
           unnest(range(26 * n)) AS i
    FROM ({_VALIDATED_LINES}) WHERE status = 'current'
)
SELECT f.market_id, forecaster, target_date, (i + 2)::INT AS field_no, load_area,
       if(i < 24 * n, 'load', if(i < 25 * n, 'peak_hour', 'peak_day')) AS kind,
       if(i < 24 * n, i % 24, NULL)::INT AS hour, nullif(field, '')::BIGINT AS field_value
FROM fields f JOIN ({AREA_ORDINALS}) a
  ON a.market_id = f.market_id AND ordinal = 1 + if(i < 24 * n, i // 24, i % n)
"""

SUBMISSION_DIFFERENCES = f"""
WITH submitted AS ({SUBMITTED_FIELDS})
SELECT market_id, target_date, a.forecaster AS forecaster_a, b.forecaster AS forecaster_b, field_no,
       a.load_area, a.kind, a.hour, a.field_value AS value_a, b.field_value AS value_b,
       value_a - value_b AS diff, abs(diff) AS abs_diff, diff * diff AS sq_diff
FROM submitted a JOIN submitted b USING (market_id, target_date, field_no)
WHERE a.forecaster < b.forecaster
"""

FORECAST_DIFFERENCES = f"""
WITH hours AS ({NON_NULL_FORECASTS}), facing AS (
    SELECT h.*, rival
    FROM hours h JOIN (SELECT DISTINCT forecaster AS rival, load_area, target_date FROM hours)
    USING (load_area, target_date)
)
SELECT forecaster_a, forecaster_b, load_area, ts,
       if(mw_a IS NULL, 'only_b', if(mw_b IS NULL, 'only_a', 'both')) AS side, mw_a, mw_b,
       mw_a - mw_b AS diff, abs(diff) AS abs_diff, diff * diff AS sq_diff
FROM (
    SELECT forecaster AS forecaster_a, rival AS forecaster_b, load_area, ts, predicted_mw AS mw_a
    FROM facing WHERE forecaster < rival
) FULL JOIN (
    SELECT rival AS forecaster_a, forecaster AS forecaster_b, load_area, ts, predicted_mw AS mw_b
    FROM facing WHERE forecaster > rival
) USING (forecaster_a, forecaster_b, load_area, ts)
"""

FORECAST_CONSENSUS = f"""
SELECT load_area, ts, count(*) AS forecasters, avg(predicted_mw) AS mean_mw,
       min(predicted_mw) AS min_mw, max(predicted_mw) AS max_mw,
       sqrt(var_pop(predicted_mw)) AS spread_mw
FROM ({NON_NULL_FORECASTS}) GROUP BY 1, 2
"""

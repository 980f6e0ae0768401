"""DuckDB SQL fragments shared by the other `*_sql` modules.

They favour readability over performance and deliberately use different techniques from the Spark
code, so that matching results provide an independent correctness check.
"""

MEASURES = "temp dwpt rhum prcp snow wdir wspd wpgt pres tsun coco".split()
TEMP_LAG_HOURS = range(24, 241, 24)
LOAD_LAG_HOURS = range(72, 241, 24)

LOCAL_TS = "timezone('America/New_York', ts)"
LOCAL_DATE = f"{LOCAL_TS}::DATE"
LOCAL_HOUR = f"hour({LOCAL_TS})::INT"


def expand_template(template: str, values) -> str:
    """Format the template with each value and join the results with commas."""
    return ", ".join(template.format(value) for value in values)


def peak_day(date_expr: str) -> str:
    return f"(strftime({date_expr}, '%m-%d') IN ('11-24', '11-25', '11-26'))::INT"


def whole(mw_expr: str) -> str:
    """Build SQL that rounds a double to an integer; DuckDB's cast rounds half to even."""
    return f"try_cast({mw_expr} AS BIGINT)"


READINGS = """
SELECT * REPLACE (if(isfinite(mw), mw, NULL) AS mw), datetime_beginning_utc AS ts FROM metered_load
"""

HISTORY_READINGS = f"SELECT * FROM ({READINGS}) WHERE file_year BETWEEN 2018 AND 2025"

_QUALIFY_LATEST_READING = """
QUALIFY row_number() OVER (PARTITION BY load_area, ts ORDER BY reading_id DESC) = 1
"""

CURRENT_LOAD = f"SELECT * FROM ({READINGS}) {_QUALIFY_LATEST_READING}"

CURRENT_HISTORY = f"SELECT * FROM ({HISTORY_READINGS}) {_QUALIFY_LATEST_READING}"

METERED_HOURS = f"SELECT load_area, ts, mw FROM ({CURRENT_LOAD}) WHERE mw IS NOT NULL"

LOAD_HOURS = "SELECT DISTINCT load_area, datetime_beginning_utc AS ts FROM metered_load"

CURRENT_WEATHER = f"""
SELECT load_area, "time" AS ts, {expand_template("if(isfinite({0}), {0}, NULL) AS {0}", MEASURES)}
FROM weather_hourly
QUALIFY row_number() OVER (PARTITION BY load_area, "time" ORDER BY obs_id DESC) = 1
"""

CURRENT_FORECASTS = """
SELECT forecaster, load_area, ts, if(isfinite(predicted_mw), predicted_mw, NULL) AS predicted_mw
FROM peer_forecasts
QUALIFY row_number() OVER (PARTITION BY forecaster, load_area, ts ORDER BY forecast_id DESC) = 1
"""

NON_NULL_FORECASTS = f"""
SELECT *, {LOCAL_DATE} AS target_date, {LOCAL_HOUR} AS hour
FROM ({CURRENT_FORECASTS}) WHERE predicted_mw IS NOT NULL
"""

HOLIDAYS = """
WITH days AS (
    SELECT d::DATE AS d, isodow(d) AS weekday, (day(d) + 6) // 7 AS nth,
           CASE strftime(d, '%m-%d')
               WHEN '01-01' THEN 'New Year''s Day'
               WHEN '06-19' THEN if(year(d) >= 2021, 'Juneteenth', NULL)
               WHEN '07-04' THEN 'Independence Day'
               WHEN '11-11' THEN 'Veterans Day'
               WHEN '12-25' THEN 'Christmas Day'
           END AS fixed,
           month(d) = 11 AND weekday = 4 AND nth = 4 AS is_thanksgiving
    FROM generate_series(DATE '2017-12-31', DATE '2026-01-01', INTERVAL 1 DAY) AS t(d)
), named AS (
    SELECT d AS holiday_date, coalesce(
        fixed,
        if(weekday = 5, lead(fixed) OVER in_order, NULL) || ' (observed)',
        if(weekday = 1, lag(fixed) OVER in_order, NULL) || ' (observed)',
        CASE
            WHEN is_thanksgiving THEN 'Thanksgiving Day'
            WHEN lead(is_thanksgiving) OVER in_order THEN 'Thanksgiving Eve'
            WHEN lag(is_thanksgiving) OVER in_order THEN 'Black Friday'
            WHEN weekday <> 1 THEN NULL
            WHEN month(d) = 1 AND nth = 3 THEN 'Martin Luther King Jr. Day'
            WHEN month(d) = 2 AND nth = 3 THEN 'Washington''s Birthday'
            WHEN month(d) = 5 AND month(d + 7) = 6 THEN 'Memorial Day'
            WHEN month(d) = 9 AND nth = 1 THEN 'Labor Day'
            WHEN month(d) = 10 AND nth = 2 THEN 'Columbus Day'
        END) AS holiday_name
    FROM days WINDOW in_order AS (ORDER BY d)
)
SELECT * FROM named WHERE holiday_name IS NOT NULL AND year(holiday_date) BETWEEN 2018 AND 2025
"""

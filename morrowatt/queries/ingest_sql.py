"""DuckDB reference queries for `ingest`."""

from morrowatt.queries.shared_sql import (
    CURRENT_HISTORY,
    CURRENT_WEATHER,
    HISTORY_READINGS,
    LOCAL_TS,
    MEASURES,
    expand_template,
)

_DECIMAL_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_QUALIFY_LATEST_LINE = """
QUALIFY row_number() OVER (PARTITION BY load_area, ts ORDER BY file_id DESC, line_no DESC) = 1
"""


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses a string column as a timestamp, yielding null for invalid values."""
    offset_minutes = f"""coalesce(if({column}[20] = '-', -1, 1)
        * (60 * try_cast({column}[21:22] AS INT) + try_cast({column}[24:25] AS INT)), 0)"""
    return rf"""timezone('UTC', CASE
        WHEN regexp_full_match({column}, '\d{{4}}-\d\d-\d\d[ T]{_TIME_PATTERN}(Z|[+-][01]\d:[0-5]\d)?')
        THEN try_cast({column}[1:19] AS TIMESTAMP) - to_minutes({offset_minutes})
        WHEN regexp_full_match({column}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d:\d\d [AP]M')
        THEN try_strptime({column}, '%m/%d/%Y %I:%M:%S %p')
    END)"""


def _field_sql(name: str) -> str:
    return f"coalesce(fields[list_position(header, '{name}')], '')"


def _numeric_field_sql(name: str) -> str:
    field_expr = _field_sql(name)
    return f"if(regexp_full_match({field_expr}, {_DECIMAL_PATTERN}), try_cast({field_expr} AS DOUBLE), NULL) AS {name}"


def _split_lines_sql(table: str) -> str:
    return rf"""
    SELECT file_id, file_name, line_no::INT AS line_no, raw_line, header,
           string_split(raw_line, ',') AS fields
    FROM (
        SELECT file_id, file_name, string_split(lines[1], ',') AS header,
               unnest(lines) AS raw_line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, string_split_regex(content, '\r?\n') AS lines FROM {table})
    )
    WHERE line_no > 1 AND raw_line <> ''
    """


_FRESH_LINES = f"""
SELECT file_id, line_no, file_name, raw_line, {_field_sql("load_area")} AS load_area,
       {parse_timestamp_sql("time_text")} AS ts, nullif({_field_sql("zone")}, '') AS zone, {_numeric_field_sql("mw")},
       CASE
           WHEN len(fields) <> len(header) THEN 'field_count'
           WHEN load_area = '' THEN 'no_area'
           WHEN ts IS NULL THEN 'bad_time'
           WHEN mw IS NULL AND {_field_sql("mw")} NOT IN ('', 'NaN') THEN 'bad_mw'
       END AS reason
FROM (
    SELECT *, {_field_sql("datetime_beginning_utc")} AS time_text FROM ({_split_lines_sql("fresh_load_files")})
)
"""

FRESH_READINGS = f"""
SELECT file_id, line_no, load_area, ts, zone, mw FROM ({_FRESH_LINES}) WHERE reason IS NULL
"""

QUARANTINED_LINES = f"""
SELECT file_id, line_no, file_name, reason, raw_line FROM ({_FRESH_LINES}) WHERE reason IS NOT NULL
"""

FETCHED_WEATHER = rf"""
SELECT file_id, line_no, regexp_extract(file_name, '([^/]*)\.csv$', 1) AS load_area,
       {parse_timestamp_sql("time_text")} AS ts, {", ".join(map(_numeric_field_sql, MEASURES))}
FROM (SELECT *, {_field_sql("time")} AS time_text FROM ({_split_lines_sql("weather_files")}))
WHERE file_name LIKE '%.csv' AND len(fields) = len(header)
  AND ts BETWEEN TIMESTAMPTZ '2025-11-01 00:00:00+00' AND TIMESTAMPTZ '2025-12-31 00:00:00+00'
"""

APPENDED_BATCHES = f"""
SELECT *, count(*) OVER (PARTITION BY load_area, ts) AS copies
FROM (
    SELECT 'history' AS origin, load_area, ts, mw, file_year, NULL::BIGINT AS file_id
    FROM ({HISTORY_READINGS})
    UNION ALL
    SELECT 'fresh', load_area, ts, mw, NULL, file_id FROM ({FRESH_READINGS})
)
"""

MERGED_LOAD = f"""
SELECT load_area, ts, if(f.file_id IS NULL, h.mw, f.mw) AS mw,
       CASE
           WHEN f.file_id IS NULL THEN 'kept'
           WHEN h.reading_id IS NULL THEN 'inserted'
           WHEN h.mw IS NOT DISTINCT FROM f.mw THEN 'unchanged'
           ELSE 'updated'
       END AS action
FROM ({CURRENT_HISTORY}) h
FULL JOIN (SELECT * FROM ({FRESH_READINGS}) {_QUALIFY_LATEST_LINE}) f USING (load_area, ts)
"""

MERGED_WEATHER = f"""
SELECT load_area, ts, {expand_template("if(f.file_id IS NULL, s.{0}, f.{0}) AS {0}", MEASURES)},
       CASE WHEN f.file_id IS NULL THEN 'kept' WHEN s.ts IS NULL THEN 'inserted' ELSE 'replaced'
       END AS action
FROM ({CURRENT_WEATHER}) s
FULL JOIN (SELECT * FROM ({FETCHED_WEATHER}) {_QUALIFY_LATEST_LINE}) f USING (load_area, ts)
"""

CACHED_WEATHER = CURRENT_WEATHER

AREA_LOAD_SERIES = f"""
SELECT load_area, ts, {LOCAL_TS} AS ts_local, mw,
       row_number() OVER (PARTITION BY load_area ORDER BY ts) AS seq_no
FROM ({CURRENT_HISTORY}) SEMI JOIN load_areas USING (load_area)
"""

"""Parsers for delivered CSV files, which arrive as one (file_id, file_name, content) row per file.

Fields are unquoted and column order varies, so columns are resolved from each file's header. Each
parser returns every non-empty line after the header, with a `reason` if the line is rejected.
"""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.columns import WEATHER_COLUMNS
from morrowatt.functions.parsing import is_decimal, parse_decimal, parse_instant

TimeRange = tuple[datetime, datetime]

# Default time range (inclusive) of the fetched weather that forecasts may use.
RECENT_WEATHER: TimeRange = (
    datetime(2025, 11, 1, tzinfo=UTC),
    datetime(2025, 12, 31, tzinfo=UTC),
)

_LINE_COLUMNS = ["file_id", "line_no", "file_name", "raw_line"]
_IS_WEATHER_FILE = "endswith(file_name, '.csv')"


def parse_load_files(files: DataFrame) -> DataFrame:
    """Parse daily load files into one row per line with typed `load_area`, `ts`, `zone`, `mw`."""
    lines = _split_lines(files, ["load_area", "datetime_beginning_utc", "zone", "mw"])
    lines = lines.withColumns(
        {"ts": parse_instant("datetime_beginning_utc"), "is_number": is_decimal("mw")}
    )
    reason_sql = """CASE
        WHEN NOT fits_header THEN 'field_count'
        WHEN load_area = '' THEN 'no_area'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN NOT is_number AND mw NOT IN ('', 'NaN') THEN 'bad_mw'
    END"""
    values = {
        "load_area": F.col("load_area"),
        "ts": F.col("ts"),
        "zone": F.expr("nullif(zone, '')"),
        "mw": parse_decimal("mw"),
    }
    return _build_parsed_lines(lines, reason_sql, values)


def parse_weather_files(files: DataFrame) -> DataFrame:
    """Parse `<load_area>.csv` weather files into one row per line.

    An unparseable measure becomes null and does not cause the line to be rejected.
    """
    lines = _split_lines(files.filter(_IS_WEATHER_FILE), ["time", *WEATHER_COLUMNS])
    reason_sql = "CASE WHEN NOT fits_header THEN 'field_count' WHEN ts IS NULL THEN 'bad_time' END"
    values = {
        "load_area": extract_area_from_path("file_name"),
        "ts": F.col("ts"),
        **{measure: parse_decimal(measure) for measure in WEATHER_COLUMNS},
    }
    return _build_parsed_lines(
        lines.withColumn("ts", parse_instant("time")), reason_sql, values
    )


def get_weather_file_areas(files: DataFrame) -> DataFrame:
    """Return the distinct load areas in the weather file names, regardless of file content."""
    areas = files.filter(_IS_WEATHER_FILE).select(
        extract_area_from_path("file_name").alias("load_area")
    )
    return areas.distinct()


def extract_area_from_path(path_col: str) -> Column:
    """Extract the area code from a path that ends in `<load_area>.csv`."""
    return F.expr(
        f"substring_index(left({path_col}, length({path_col}) - length('.csv')), '/', -1)"
    )


def accepted(lines: DataFrame, time_range: TimeRange | None = None) -> DataFrame:
    """Return `file_id`, `line_no` and values of valid lines, optionally within `time_range`."""
    valid_df = lines.filter("reason IS NULL").drop("file_name", "raw_line", "reason")
    return valid_df.filter(F.col("ts").between(*time_range)) if time_range else valid_df


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines with their rejection reason and raw text."""
    rejected_df = lines.filter("reason IS NOT NULL")
    return rejected_df.select("file_id", "line_no", "file_name", "reason", "raw_line")


def _split_lines(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode files into one row per data line, with `columns` as strings (empty if missing)."""
    with_header_df = files.selectExpr(
        "file_id", "file_name", r"split(content, r'\r?\n') AS lines"
    ).selectExpr("*", "split(get(lines, 0), ',') AS header")
    indexed_df = with_header_df.selectExpr(
        "* EXCEPT (header)",
        "size(header) AS width",
        *[
            f"int(array_position(header, '{name}')) - 1 AS {name}_at"
            for name in columns
        ],
    )
    lines = indexed_df.selectExpr(
        "* EXCEPT (lines)", "posexplode(lines) AS (position, raw_line)"
    )
    # Rebalance so that a very large file is not parsed by a single task.
    rebalanced_df = lines.filter("position > 0 AND raw_line != ''").hint("rebalance")
    return rebalanced_df.selectExpr(
        "*", "position + 1 AS line_no", "split(raw_line, ',') AS fields"
    ).selectExpr(
        *_LINE_COLUMNS,
        "size(fields) = width AS fits_header",
        *[f"coalesce(get(fields, {name}_at), '') AS {name}" for name in columns],
    )


def _build_parsed_lines(
    lines: DataFrame, reason_sql: str, values: Mapping[str, Column]
) -> DataFrame:
    parsed_df = lines.withColumns({"reason": F.expr(reason_sql), **values})
    # The generator blocks predicate pushdown; otherwise each filter would parse the line again.
    return parsed_df.selectExpr(
        *_LINE_COLUMNS, f"inline(array(struct(reason, {', '.join(values)})))"
    )

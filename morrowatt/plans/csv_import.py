"""Import folders of plain CSV files into the input tables that the jobs read."""

import csv
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.columns import WEATHER_COLUMNS
from morrowatt.functions.clock import add_hours
from morrowatt.functions.numeric import finite_or_null
from morrowatt.operators.skew import with_row_numbers
from morrowatt.operators.versions import get_latest_lines
from morrowatt.sources import files
from morrowatt.sources.deliveries import (
    accepted,
    parse_weather_files,
    get_rejected_lines,
)
from morrowatt.sources.inputs import SCHEMAS, Inputs
from morrowatt.sources.scratch import materialize
from morrowatt.sources.tables import Table
from morrowatt.sources.text_files import read_csv_by_header, read_yearly_load_files

# Yearly files have no arrival timestamps, so the typical delay is assumed.
METERING_DELAY_HOURS = 48

_REGISTER_COLUMN_TYPES = {
    "load_area": "string",
    "market_id": "bigint",
    "zips": "string",
}


def create_missing_tables(inputs: Inputs) -> None:
    """Create an empty table for each input that does not exist yet."""
    for table in (_table(inputs, name) for name in SCHEMAS):
        if not table.exists():
            table.overwrite(table.read())


def import_register(inputs: Inputs, path: str) -> None:
    """Import load areas from CSV files with `load_area`, `market_id` and semicolon-separated `zips`."""
    _write_register(
        inputs, read_csv_by_header(inputs.spark, path, _REGISTER_COLUMN_TYPES)
    )


def import_default_register(inputs: Inputs) -> None:
    """Import one market's 29 load areas from the CSV file bundled with the package."""
    bundled_csv = resources.files("morrowatt").joinpath("data/areas.csv")
    _, *areas = csv.reader(bundled_csv.read_text().splitlines())
    _write_register(
        inputs, inputs.spark.createDataFrame(areas, list(_REGISTER_COLUMN_TYPES))
    )


def import_postal_codes(inputs: Inputs, path: str) -> None:
    """Import postal codes from CSV files with `zip`, `place_name`, `latitude` and `longitude`."""
    column_types = dict(column.split() for column in SCHEMAS["postal_codes"].split(","))
    postal_codes_df = read_csv_by_header(inputs.spark, path, column_types)
    cleaned_df = postal_codes_df.withColumns(
        {name: finite_or_null(name) for name in ("latitude", "longitude")}
    )
    _table(inputs, "postal_codes").overwrite(cleaned_df)


def import_peer_lines(inputs: Inputs, folder: str) -> None:
    """Append lines from other teams' text files that are not yet stored, without validating them.

    Each file is `<market_id>/<forecaster>.txt` or, for names that are not path-safe, the only file in
    `market_id=<market_id>/forecaster=@<URL-encoded name>/`. Later lines count as later submissions.
    """
    reader = inputs.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    plain_regex = r"/(-?\d+)/([^/]*)\.txt$"
    encoded_regex = r"/market_id=(-?\d+)/forecaster=@([^/]*)/[^/]+$"

    def extract_from_path_sql(group_index: int) -> str:
        # Spark escapes partition directory names on write, so the name may be double-encoded.
        return f"""CASE
            WHEN path RLIKE r'{plain_regex}' THEN regexp_extract(path, r'{plain_regex}', {group_index})
            WHEN path RLIKE r'{encoded_regex}'
                THEN url_decode(replace(regexp_extract(path, r'{encoded_regex}', {group_index}), '%25', '%'))
            ELSE raise_error('No market and forecaster in ' || path)
        END"""

    lines_df = reader.load(folder).selectExpr(
        f"bigint({extract_from_path_sql(1)}) AS market_id",
        f"{extract_from_path_sql(2)} AS forecaster",
        "modificationTime AS received_at",
        r"posexplode(split(string(content), '\r?\n')) AS (at, line)",
    )
    lines_df = lines_df.filter("line != ''").selectExpr(
        "*", "at + 1L AS line_no", "0 AS source"
    )
    target_table = get_imported_lines_table(inputs)
    (last_id,) = (
        target_table.read().selectExpr("coalesce(max(submission_id), 0)").first()
    )
    dedup_keys = ["market_id", "forecaster", "line_no", "line"]
    new_lines_df = materialize(
        lines_df.join(target_table.read(), dedup_keys, "left_anti")
    )
    file_bucket_sql = "pmod(hash(market_id, forecaster), 4096)"
    numbered_df = with_row_numbers(
        new_lines_df, "source", ", ".join(dedup_keys), block=file_bucket_sql
    )
    target_table.append(
        numbered_df.withColumn("submission_id", F.col("position") + last_id)
    )


def get_imported_lines_table(inputs: Inputs) -> Table:
    """Return the `peer_submissions` table, extended with each line's `line_no` in its source file."""
    schema = f"{SCHEMAS['peer_submissions']}, line_no bigint"
    return Table(inputs.spark, inputs.path("peer_submissions"), schema)


def import_load_history(inputs: Inputs, path_template: str) -> None:
    """Import load from one CSV file per modelled year; `path_template` has a `{year}` placeholder."""
    paths = {year: path_template.format(year=year) for year in inputs.calendar.years}
    existing_paths = {
        year: path for year, path in paths.items() if files.exists(inputs.spark, path)
    }
    if not existing_paths:
        raise FileNotFoundError(
            f"No file matches {path_template} for any modelled year"
        )
    metadata_cols = {
        "reading_id": F.monotonically_increasing_id(),
        "received_at": add_hours("ts", METERING_DELAY_HOURS),
    }
    readings_df = read_yearly_load_files(inputs.spark, existing_paths).withColumns(
        metadata_cols
    )
    _table(inputs, "metered_load").overwrite(
        readings_df.withColumnRenamed("ts", "datetime_beginning_utc")
    )


def import_weather_history(inputs: Inputs, folder: str) -> None:
    """Import weather from a folder of `<load_area>.csv` files, failing on any malformed line."""
    lines_df = materialize(parse_weather_files(read_deliveries(inputs.spark, folder)))
    if rejected := get_rejected_lines(lines_df).first():
        raise ValueError(
            f"Line {rejected.line_no} of {rejected.file_name} is unreadable: {rejected.reason}"
        )
    observations_df = get_latest_lines(accepted(lines_df), WEATHER_COLUMNS).selectExpr(
        "*", "ts AS time", "monotonically_increasing_id() AS obs_id"
    )
    _table(inputs, "weather_hourly").overwrite(observations_df)


def import_deliveries(inputs: Inputs, table_name: str, path: str) -> None:
    """Append files under `path` to `fresh_load_files` or `weather_files`, skipping stored versions."""
    target_table = _table(inputs, table_name)
    existing_df = target_table.read().select("file_name", "received_at")
    (last_id,) = target_table.read().selectExpr("coalesce(max(file_id), 0)").first()
    deliveries_df = read_deliveries(inputs.spark, path, first_id=last_id + 1)
    target_table.append(
        deliveries_df.join(existing_df, existing_df.columns, "left_anti")
    )


def read_deliveries(spark: SparkSession, path: str, first_id: int = 1) -> DataFrame:
    """Read each file as one row, assigning `file_id` in order of modification time."""
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            "path AS file_name",
            "modificationTime AS received_at",
            "string(content) AS content",
        )
    )
    listing_df = files_df.selectExpr("0 AS source", "file_name", "received_at")
    numbered_df = with_row_numbers(
        listing_df, "source", "received_at, file_name", "unix_seconds(received_at)"
    )
    file_ids_df = numbered_df.selectExpr(
        "file_name", f"position + {first_id - 1} AS file_id"
    )
    return files_df.join(file_ids_df, "file_name")


def _write_register(inputs: Inputs, areas_df: DataFrame) -> None:
    zips_sql = "transform(split(zips, ';'), code -> nullif(code, '')) AS zips"
    register_df = areas_df.selectExpr(
        "load_area", "bigint(market_id) AS market_id", zips_sql
    )
    _table(inputs, "load_areas").overwrite(register_df)


def _table(inputs: Inputs, name: str) -> Table:
    return Table(inputs.spark, inputs.path(name), SCHEMAS[name])

"""Batch and streaming readers for the input tables, with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.columns import WEATHER_COLUMNS
from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.functions.numeric import finite_or_null
from morrowatt.sources.tables import Table

MEASURE_COLUMNS = ", ".join(f"{measure} double" for measure in WEATHER_COLUMNS)
_DELIVERED_FILES_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp, content string"
)

SCHEMAS = {
    "metered_load": (
        "reading_id bigint, datetime_beginning_utc timestamp, datetime_beginning_ept string, "
        "zone string, load_area string, mw double, file_year int, received_at timestamp"
    ),
    "fresh_load_files": _DELIVERED_FILES_SCHEMA,
    "weather_hourly": f"obs_id bigint, load_area string, time timestamp, {MEASURE_COLUMNS}",
    "weather_files": _DELIVERED_FILES_SCHEMA,
    "weather_vintages": (
        "obs_id bigint, load_area string, time timestamp, temp double, fetched_at timestamp"
    ),
    "load_areas": "load_area string, market_id bigint, zips array<string>",
    "postal_codes": "zip string, place_name string, latitude double, longitude double",
    "peer_forecasts": (
        "forecast_id bigint, batch_id bigint, forecaster string, load_area string, ts timestamp, "
        "predicted_mw double, issued_at timestamp"
    ),
    "peer_submissions": (
        "submission_id bigint, market_id bigint, forecaster string, received_at timestamp, "
        "line string"
    ),
    "stored_files": "path string, size_bytes bigint, modified_at timestamp",
}

_TIMESTAMP_COLUMN_RENAMES = {"datetime_beginning_utc": "ts", "time": "ts"}


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored in `folder` as `<name>.parquet` files or directories.

    The hourly timestamp column is renamed to `ts`, and NaN and infinite values become null.
    """

    spark: SparkSession
    folder: str
    calendar: GridCalendar = EASTERN

    def table(self, name: str) -> DataFrame:
        return _normalize(
            self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        )

    def optional_table(self, name: str) -> DataFrame:
        """Like `table`, but return an empty DataFrame if the table does not exist."""
        return _normalize(Table(self.spark, self.path(name), SCHEMAS[name]).read())

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A plain streaming path must be a directory, but a glob can also match a single file.
        return _normalize(reader.parquet(f"{self.folder}/{{{name}.parquet}}"))

    def load_history(self) -> DataFrame:
        """Return the metered load whose `file_year` falls within the modelled years."""
        in_year_range = F.col("file_year").between(
            self.calendar.first_year, self.calendar.last_year
        )
        return self.table("metered_load").filter(in_year_range)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def _normalize(df: DataFrame) -> DataFrame:
    finite_columns = {
        name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"
    }
    return df.withColumns(finite_columns).withColumnsRenamed(_TIMESTAMP_COLUMN_RENAMES)

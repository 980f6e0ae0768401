"""Schemas and locations of all job outputs. Jobs exchange results only through these tables."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from morrowatt.columns import FEATURE_TYPES, HOURLY_KEY_COLUMNS
from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.models.store import ModelStore
from morrowatt.sources import files
from morrowatt.sources.inputs import MEASURE_COLUMNS, Inputs
from morrowatt.sources.layouts import BY_AREA, BY_MONTH, FLAT, Layout
from morrowatt.sources.scratch import new_scratch_path
from morrowatt.sources.tables import Table

HOUR_KEY_SCHEMA = "load_area string, ts timestamp"
LINE_KEY_SCHEMA = "file_id bigint, line_no int"
FRESH_READING_SCHEMA = f"{LINE_KEY_SCHEMA}, {HOUR_KEY_SCHEMA}, zone string, mw double"
REJECTED_LINE_SCHEMA = (
    f"{LINE_KEY_SCHEMA}, file_name string, reason string, raw_line string"
)

_WORKSPACE_MARKER = "is_workspace"
_MERGE_METADATA_SCHEMA = f"action string, {LINE_KEY_SCHEMA}"
_WEATHER_SCHEMA = f"{HOUR_KEY_SCHEMA}, {MEASURE_COLUMNS}"
_FEATURE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FEATURE_TYPES.items()
)


class Workspace:
    """A directory that stores all data derived from one set of input tables.

    It must be accessible to all executors. Daily results are partitioned by `target_day`.
    """

    def __init__(self, inputs: Inputs, root: str):
        self.inputs = inputs
        self.spark = inputs.spark
        self.root = root
        self._claim_root()

        self.fresh_readings = self.table("fresh_readings", FRESH_READING_SCHEMA)
        self.fetched_weather = self.table(
            "fetched_weather", f"{LINE_KEY_SCHEMA}, {_WEATHER_SCHEMA}"
        )
        self.parsed_files = self.table("parsed_files", "file_id bigint, batch_no int")
        self.load_quarantine = self.table("load_quarantine", REJECTED_LINE_SCHEMA)
        self.weather_quarantine = self.table("weather_quarantine", REJECTED_LINE_SCHEMA)
        self.weather_cache = f"{root}/weather_cache"

        self.load = self.table(
            "load",
            f"{HOUR_KEY_SCHEMA}, mw double, {_MERGE_METADATA_SCHEMA}",
            BY_MONTH,
            HOURLY_KEY_COLUMNS,
        )
        self.weather = self.table(
            "weather",
            f"{_WEATHER_SCHEMA}, {_MERGE_METADATA_SCHEMA}",
            BY_AREA,
            HOURLY_KEY_COLUMNS,
        )
        self.features = self.table(
            "features", _FEATURE_SCHEMA, BY_AREA, HOURLY_KEY_COLUMNS
        )
        self.finished_features = self.table("finished_features", "load_area string")

        self.models = ModelStore(self.spark, f"{root}/models")
        self.importances = f"{root}/importances"
        self.pooled_model = f"{root}/pooled_model"
        self.peak_day_model = f"{root}/peak_day_model"
        self.training_report = self.table(
            "training_report",
            "load_area string, status string, rows_train bigint, rows_val bigint, rows_test bigint,"
            " selected_lags array<string>, val_rmse double, test_rmse double, mean_rmse double",
            keys=["load_area"],
        )

        self.target_rows = self.table(
            "target_rows",
            _FEATURE_SCHEMA.replace(
                HOUR_KEY_SCHEMA, f"{HOUR_KEY_SCHEMA}, ts_local timestamp_ntz"
            ),
        )
        self.areas_without_rows = self.table("areas_without_rows", "load_area string")
        self.areas_without_model = self.table("areas_without_model", "load_area string")
        self.hourly_forecasts = self.table(
            "hourly_forecasts",
            f"{HOUR_KEY_SCHEMA}, target_date date, hour int, predicted_mw double",
        )
        self.day_forecasts = self.table(
            "day_forecasts",
            "load_area string, target_date date, status string, hours bigint,"
            " loads array<bigint>, peak_hour int, peak_day int",
        )
        self.submissions = self.table(
            "submissions",
            "market_id bigint, target_date date, areas bigint, forecast_areas bigint,"
            " field_count bigint, line string",
        )
        self.submission_text = f"{root}/submission_text"
        self.invalid_submissions = self.table(
            "invalid_submissions",
            "submission_id bigint, market_id bigint, forecaster string, status string, line string",
        )

    @classmethod
    def scratch(
        cls, spark: SparkSession, input_dir: str, calendar: GridCalendar = EASTERN
    ) -> "Workspace":
        """Create a temporary workspace for the lifetime of the Spark application."""
        return cls(Inputs(spark, input_dir, calendar), new_scratch_path(spark))

    def table(
        self, name: str, schema: str, layout: Layout = FLAT, keys: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, layout, keys)

    def built_features(self) -> Table:
        """Return the feature table after completing any interrupted compaction.

        Raises `FileNotFoundError` if the table is missing or incomplete.
        """
        if not self.features.exists() or self._rebuild_stopped():
            raise FileNotFoundError(
                f"{self.features.path} is not complete; run rawdata first"
            )
        self.features.finish_pending()
        return self.features

    def _rebuild_stopped(self) -> bool:
        """Return whether a rebuild was interrupted.

        A rebuild truncates `finished_features` as its first step and repopulates it as its last.
        """
        finished_areas = self.finished_features
        registered_areas = self.inputs.table("load_areas")
        return (
            finished_areas.exists()
            and finished_areas.read().isEmpty()
            and not registered_areas.isEmpty()
        )

    def _claim_root(self) -> None:
        """Mark an empty root as a workspace, and reject a non-empty root that has no marker.

        Jobs overwrite their outputs, so the directory must not contain unrelated data.
        """
        entries = files.list_directory(self.spark, self.root)
        if not entries:
            files.set_flag(self.spark, f"{self.root}/{_WORKSPACE_MARKER}", True)
        elif _WORKSPACE_MARKER not in entries:
            raise FileExistsError(f"{self.root} is neither empty nor a workspace")

"""Ingest delivered load and weather files and merge them into the stored history."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.columns import WEATHER_COLUMNS
from morrowatt.operators.versions import (
    get_latest_load,
    get_latest_weather,
    upsert_lines,
)
from morrowatt.plans.workspace import Workspace
from morrowatt.sources import files
from morrowatt.sources.deliveries import (
    TimeRange,
    accepted,
    parse_load_files,
    parse_weather_files,
    get_rejected_lines,
)
from morrowatt.sources.scratch import materialize, materialize_with_metrics
from morrowatt.sources.tables import Table

_HISTORY_SELECT_EXPRS = [
    "*",
    "'kept' AS action",
    "bigint(NULL) AS file_id",
    "int(NULL) AS line_no",
]


def read_fresh_load(workspace: Workspace) -> DataFrame:
    """Parse new daily load files, quarantine invalid lines, and return all valid lines."""
    lines = workspace.fresh_readings
    quarantine = workspace.load_quarantine
    _parse_new_files(workspace, "fresh_load_files", parse_load_files, lines, quarantine)
    return lines.read()


def read_fetched_weather(
    workspace: Workspace, within: TimeRange | None = None
) -> DataFrame:
    """Parse new weather files, quarantine invalid lines, and return all valid lines.

    `within` optionally restricts the result to a time range.
    """
    lines = workspace.fetched_weather
    quarantine = workspace.weather_quarantine
    _parse_new_files(workspace, "weather_files", parse_weather_files, lines, quarantine)
    return lines.read().filter(F.col("ts").between(*within)) if within else lines.read()


def parsed_files(workspace: Workspace, source: str) -> Table:
    """Return the ingestion log of an input table: each parsed `file_id` and its `batch_no`."""
    return workspace.parsed_files.part("source", source)


def initialize_load_table(workspace: Workspace) -> None:
    """Initialize the load table from the yearly files with the latest reading per area and hour."""
    load = get_latest_load(workspace.inputs.load_history())
    workspace.load.overwrite(load.selectExpr(*_HISTORY_SELECT_EXPRS))


@contextmanager
def unapplied(
    workspace: Workspace, source: str, lines: DataFrame, to: Table
) -> Iterator[DataFrame]:
    """Yield the `lines` not yet applied to table `to`; mark them applied if the block succeeds."""
    spark = workspace.spark
    ingest_log = parsed_files(workspace, source)
    new_files = ingest_log.read().filter(
        f"batch_no > {files.get_latest_marker(spark, to.path)}"
    )
    yield lines.join(new_files.select("file_id"), "file_id", "left_semi")
    files.add_mark(spark, to.path, files.get_latest_marker(spark, ingest_log.path))


def merge_fresh_load(workspace: Workspace) -> None:
    """Upsert the new daily load files, writing only the hours they contain."""
    action = "if(line.mw <=> stored.mw, 'unchanged', 'updated')"
    table = workspace.load
    with unapplied(
        workspace, "fresh_load_files", read_fresh_load(workspace), table
    ) as lines:
        table.update(lines, lambda stored: upsert_lines(stored, lines, ["mw"], action))


def initialize_weather_table(workspace: Workspace) -> None:
    """Initialize the weather table with the latest observation per area and hour."""
    weather = get_latest_weather(
        workspace.inputs.table("weather_hourly"), WEATHER_COLUMNS
    )
    workspace.weather.overwrite(weather.selectExpr(*_HISTORY_SELECT_EXPRS))


def merge_fetched_weather(
    workspace: Workspace, within: TimeRange | None = None
) -> None:
    """Upsert the new weather files, writing only the hours they contain."""
    fetched_weather = read_fetched_weather(workspace, within)
    table = workspace.weather
    with unapplied(workspace, "weather_files", fetched_weather, table) as lines:
        table.update(
            lines,
            lambda stored: upsert_lines(stored, lines, WEATHER_COLUMNS, "'replaced'"),
        )


def _parse_new_files(
    workspace: Workspace,
    source: str,
    parse: Callable[[DataFrame], DataFrame],
    lines: Table,
    quarantine: Table,
) -> None:
    """Ingest all unparsed files as one batch. An interrupted batch is overwritten on retry."""
    source_files = workspace.inputs.table(source)
    ingest_log = parsed_files(workspace, source)
    batch_no = files.get_latest_marker(workspace.spark, ingest_log.path) + 1
    processed_files = ingest_log.read().filter(f"batch_no < {batch_no}")
    new_files, metrics = materialize_with_metrics(
        source_files.select("file_id").join(processed_files, "file_id", "left_anti"),
        first="min(file_id)",
    )
    if metrics["size"]:
        # The lower bound on `file_id` lets the scan skip the contents of older files.
        recent_files = source_files.filter(F.col("file_id") >= metrics["first"])
        parsed_lines = materialize(
            parse(recent_files.join(new_files, "file_id", "left_semi"))
        )
        lines.part("batch", batch_no).overwrite(accepted(parsed_lines))
        quarantine.part("batch", batch_no).overwrite(get_rejected_lines(parsed_lines))
        ingest_log.part("batch", batch_no).overwrite(
            new_files.withColumn("batch_no", F.lit(batch_no))
        )
        files.add_mark(workspace.spark, ingest_log.path, batch_no)

"""Command-line interface for importing CSV files, running tasks and generating reports."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.plans import csv_import
from morrowatt.plans.forecasting import of_target_day
from morrowatt.plans.tasks import TASKS, Run, run_tasks
from morrowatt.plans.workspace import Workspace
from morrowatt.queries import (
    accuracy,
    areas,
    audits,
    features,
    hourly,
    ingest,
    models,
    patterns,
    selection,
    streams,
    submissions,
)
from morrowatt.session import build_session
from morrowatt.sources.inputs import Inputs

_REPORT_MODULES = (
    ingest,
    areas,
    audits,
    hourly,
    features,
    selection,
    models,
    submissions,
    accuracy,
    patterns,
    streams,
)

REPORTS = {
    name: report
    for module in _REPORT_MODULES
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("morrowatt").setLevel(logging.INFO)
    options.command(options)


def _import(options: argparse.Namespace) -> None:
    inputs = _build_inputs(options)
    if options.areas:
        csv_import.import_register(inputs, options.areas)
    elif options.default_areas:
        csv_import.import_default_register(inputs)
    if options.postal_codes:
        csv_import.import_postal_codes(inputs, options.postal_codes)
    if options.peer_lines:
        csv_import.import_peer_lines(inputs, options.peer_lines)
    if options.yearly_load:
        csv_import.import_load_history(inputs, options.yearly_load)
    if options.weather:
        csv_import.import_weather_history(inputs, options.weather)
    if options.fresh_load:
        csv_import.import_deliveries(inputs, "fresh_load_files", options.fresh_load)
    if options.fresh_weather:
        csv_import.import_deliveries(inputs, "weather_files", options.fresh_weather)
    csv_import.create_missing_tables(inputs)


def _run(options: argparse.Namespace) -> None:
    workspace = Workspace(_build_inputs(options), options.workspace)
    run_tasks(options.tasks, Run(workspace, options.as_of), options.resume)
    if options.print:
        submissions_df = (
            of_target_day(workspace.submissions, options.as_of)
            .read()
            .orderBy("market_id")
        )
        for row in submissions_df.select("line").toLocalIterator():
            print(row.line)


def _report(options: argparse.Namespace) -> None:
    report = REPORTS[options.name]
    report_params = inspect.signature(report).parameters
    if options.as_of and "as_of" not in report_params:
        raise SystemExit(f"{options.name} does not depend on --as-of")
    cli_args = {
        "as_of": options.as_of,
        "calendar": _build_calendar(options),
        "recent": options.recent,
    }
    kwargs = {
        name: value
        for name, value in cli_args.items()
        if value and name in report_params
    }
    report_df = report(build_session(), options.inputs, **kwargs)
    if options.output:
        report_df.write.parquet(options.output)
    else:
        report_df.show()


def _list_reports(_: argparse.Namespace) -> None:
    for name, report in sorted(REPORTS.items()):
        print(f"{name}: {inspect.getdoc(report)}")


def _build_inputs(options: argparse.Namespace) -> Inputs:
    return Inputs(build_session(), options.inputs, _build_calendar(options))


def _build_calendar(options: argparse.Namespace) -> GridCalendar:
    return GridCalendar(options.zone, *options.years)


def _utc_midnight(day: str) -> datetime:
    return datetime.combine(date.fromisoformat(day), time(), UTC)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--inputs", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--zone", default=EASTERN.zone, help="time zone in which days are cut"
    )
    default_years = (EASTERN.first_year, EASTERN.last_year)
    common_parser.add_argument(
        "--years", nargs=2, type=int, default=default_years, metavar=("FIRST", "LAST")
    )

    parser = argparse.ArgumentParser(
        prog="morrowatt", description="Next-day load forecasts."
    )
    subparsers = parser.add_subparsers(required=True)

    import_parser = subparsers.add_parser(
        "import", parents=[common_parser], help="make input tables from CSV files"
    )
    areas_group = import_parser.add_mutually_exclusive_group()
    areas_group.add_argument(
        "--areas", help="CSV file with load_area, market_id and zips"
    )
    areas_group.add_argument(
        "--default-areas", action="store_true", help="use the 29 default areas"
    )
    import_parser.add_argument(
        "--postal-codes", help="CSV file with zip, place_name, latitude, longitude"
    )
    import_parser.add_argument(
        "--peer-lines", help="folder of other teams' <market_id>/<forecaster>.txt"
    )
    import_parser.add_argument(
        "--yearly-load", help="path of the yearly load files, with {year} in it"
    )
    import_parser.add_argument(
        "--weather", help="folder with each area's weather history"
    )
    import_parser.add_argument("--fresh-load", help="daily load files to add")
    import_parser.add_argument(
        "--fresh-weather", help="newly fetched weather files to add"
    )
    import_parser.set_defaults(command=_import)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run tasks in the given order"
    )
    run_parser.add_argument("tasks", nargs="+", choices=TASKS)
    run_parser.add_argument(
        "--workspace", required=True, help="folder for features, models and forecasts"
    )
    run_parser.add_argument(
        "--as-of", required=True, type=date.fromisoformat, help="today, as yyyy-mm-dd"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="skip tasks finished for this day"
    )
    run_parser.add_argument(
        "--print", action="store_true", help="print the submission lines"
    )
    run_parser.set_defaults(command=_run)

    report_parser = subparsers.add_parser(
        "report", parents=[common_parser], help="show or save one report"
    )
    report_parser.add_argument("name", choices=REPORTS, metavar="NAME")
    report_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="today, as yyyy-mm-dd"
    )
    report_parser.add_argument(
        "--recent",
        nargs=2,
        type=_utc_midnight,
        metavar=("FROM", "UNTIL"),
        help="UTC dates between which fetched weather counts",
    )
    report_parser.add_argument(
        "--output", help="new folder to write Parquet to, instead of showing rows"
    )
    report_parser.set_defaults(command=_report)

    subparsers.add_parser("reports", help="list the reports").set_defaults(
        command=_list_reports
    )
    return parser

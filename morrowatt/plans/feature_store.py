"""Build the stored feature table: full rebuild, resumed build, or incremental update."""

from itertools import batched, chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.columns import (
    FEATURE_COLUMNS,
    HOURLY_KEY_COLUMNS,
    LAG_COLUMNS,
    MAX_LAG_HOURS,
    ROLLING_MEAN_COLUMNS,
)
from morrowatt.operators.areas import except_areas, of_areas
from morrowatt.operators.features import build_complete_feature_rows
from morrowatt.operators.versions import (
    left_join_load_and_weather,
    union_with_overrides,
)
from morrowatt.plans.ingest import read_fresh_load, unapplied
from morrowatt.plans.workspace import Workspace
from morrowatt.sources.inputs import Inputs
from morrowatt.sources.scratch import materialize

# Smaller differences between two versions of a feature row are not reported as a change.
CHANGE_TOLERANCE = 1e-9

_MAX_LAG_DAYS = MAX_LAG_HOURS // 24
_MAX_SKIPPED_GAPS = 30
_UTC_DAY = "floor(unix_seconds(ts) / 86400)"


def build_history_hours(
    inputs: Inputs, fresh_load: DataFrame | None = None, areas: DataFrame | None = None
) -> DataFrame:
    """Return hourly load and temperature for `areas`, defaulting to all registered areas.

    Readings in `fresh_load` take precedence over the history.
    """
    readings = inputs.load_history()
    if fresh_load is not None:
        readings = union_with_overrides(readings, fresh_load, "reading_id", "mw")
    hours = left_join_load_and_weather(readings, inputs.table("weather_hourly"))
    return of_areas(hours, inputs.table("load_areas") if areas is None else areas)


def build_history_features(
    inputs: Inputs, fresh_load: DataFrame | None = None, areas: DataFrame | None = None
) -> DataFrame:
    """Build complete feature rows from the output of `build_history_hours`."""
    return build_complete_feature_rows(
        build_history_hours(inputs, fresh_load, areas), inputs.calendar
    )


def write_history_features(
    workspace: Workspace, fresh_load: DataFrame | None = None
) -> None:
    """Overwrite the feature table with `build_history_features`, without an extra shuffle."""
    workspace.features.overwrite(
        build_history_features(workspace.inputs, fresh_load), dealt=True
    )


def rebuild_feature_table(workspace: Workspace) -> None:
    """Rebuild the entire feature table from the yearly load, fresh load and weather."""
    registered_areas = workspace.inputs.table("load_areas")
    fresh_load = read_fresh_load(workspace)
    workspace.finished_features.overwrite(registered_areas.filter("false"))
    with unapplied(workspace, "fresh_load_files", fresh_load, workspace.features):
        write_history_features(workspace, fresh_load)
    workspace.finished_features.overwrite(registered_areas)


def resume(workspace: Workspace, skip_areas: DataFrame | None = None) -> DataFrame:
    """Build features for unfinished areas only, and return their codes.

    An area is marked as finished only after all its rows are written, so an area left partially
    written by an interrupted run is rebuilt. `skip_areas` lists areas that were finished elsewhere.
    """
    finished_areas = workspace.finished_features.read()
    if skip_areas is not None:
        finished_areas = finished_areas.unionByName(skip_areas)
    registered_areas = workspace.inputs.table("load_areas").select("load_area")
    pending_areas = materialize(except_areas(registered_areas, finished_areas))
    features = build_history_features(
        workspace.inputs, read_fresh_load(workspace), pending_areas
    )
    workspace.features.replace_folders(pending_areas, features)
    workspace.finished_features.append(pending_areas)
    return pending_areas


def summarize_build(workspace: Workspace, built_areas: DataFrame) -> DataFrame:
    """Report whether each registered area was built or kept, with control totals if built."""
    totals = (
        of_areas(workspace.features.read(), built_areas)
        .groupBy("load_area")
        .agg(
            F.expr("count(*) AS feature_rows"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
            F.expr("sum(mw) AS total_mw"),
        )
    )
    built_summary = built_areas.withColumn("action", F.lit("built")).join(
        totals, "load_area", "left"
    )
    registered_areas = workspace.inputs.table("load_areas").select("load_area")
    summary = registered_areas.join(
        built_summary.fillna({"feature_rows": 0}), "load_area", "left"
    )
    return summary.fillna({"action": "kept"})


def update(workspace: Workspace) -> DataFrame:
    """Incrementally update the feature table from new load files and return the changes.

    A reading affects only the following ten days, and each of those depends only on the ten days
    before it. Only those date ranges are read, and only changed rows are written.
    """
    inputs = workspace.inputs
    table = workspace.built_features()
    fresh_load = of_areas(read_fresh_load(workspace), inputs.table("load_areas"))
    with unapplied(workspace, "fresh_load_files", fresh_load, table) as new_readings:
        affected_days = materialize(
            _expand_to_nearby_days(new_readings, before=0, after=_MAX_LAG_DAYS)
        )
        input_days = _expand_to_nearby_days(
            affected_days, before=_MAX_LAG_DAYS, after=0
        )
        ts_filter = _build_pushdown_filter(input_days)
        hours = _filter_to_days(
            build_history_hours(inputs, fresh_load).filter(ts_filter), input_days
        )
        after = _filter_to_days(
            build_complete_feature_rows(hours, inputs.calendar), affected_days
        )
        before = _filter_to_days(
            table.read_beside(affected_days).filter(ts_filter), affected_days
        )
        changes = materialize(_diff_feature_rows(before, after))
        table.replace_keys(changes, changes.filter("new IS NOT NULL").select("new.*"))
    return _format_changes(changes)


def _build_pushdown_filter(days: DataFrame) -> str:
    """Build a pushdown predicate on `ts` that covers `days` and excludes the widest gaps."""
    sorted_days = sorted(day for (day,) in days.select("utc_day").distinct().collect())
    if not sorted_days:
        return "false"
    gaps = [
        (before, after) for before, after in pairwise(sorted_days) if after - before > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[:_MAX_SKIPPED_GAPS]
    range_bounds = sorted([sorted_days[0], sorted_days[-1], *chain(*widest_gaps)])
    return " OR ".join(
        f"ts >= timestamp_seconds({first * 86400}) AND ts < timestamp_seconds({(last + 1) * 86400})"
        for first, last in batched(range_bounds, 2)
    )


def _expand_to_nearby_days(df: DataFrame, before: int, after: int) -> DataFrame:
    """Return each area's distinct UTC days, extended `before` days back and `after` days forward.

    `ts` is set to the start of each day.
    """
    days = df.selectExpr("load_area", f"{_UTC_DAY} AS utc_day").distinct()
    nearby_day = F.expr(f"explode(sequence(utc_day - {before}, utc_day + {after}))")
    expanded_days = days.withColumn("utc_day", nearby_day).distinct()
    return expanded_days.withColumn("ts", F.expr("timestamp_seconds(utc_day * 86400)"))


def _filter_to_days(df: DataFrame, days: DataFrame) -> DataFrame:
    with_utc_day = df.withColumn("utc_day", F.expr(_UTC_DAY))
    return with_utc_day.join(
        days.drop("ts"), ["load_area", "utc_day"], "left_semi"
    ).drop("utc_day")


def _diff_feature_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys whose feature rows differ, with both versions as `old` and `new` structs."""
    row_struct = f"struct({', '.join(FEATURE_COLUMNS)})"
    old = before.selectExpr(*HOURLY_KEY_COLUMNS, f"{row_struct} AS old")
    new = after.selectExpr(*HOURLY_KEY_COLUMNS, f"{row_struct} AS new")
    return old.join(new, HOURLY_KEY_COLUMNS, "full").filter("NOT old <=> new")


def _format_changes(changes: DataFrame) -> DataFrame:
    abs_diffs = ", ".join(
        f"abs(old.{name} - new.{name})"
        for name in ("mw", *LAG_COLUMNS, *ROLLING_MEAN_COLUMNS)
    )
    action = f"""CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL THEN 'deleted'
        WHEN greatest({abs_diffs}) > {CHANGE_TOLERANCE} THEN 'updated'
    END"""
    return changes.selectExpr(
        *HOURLY_KEY_COLUMNS,
        f"{action} AS action",
        "old.mw AS old_mw",
        *[
            f"new.{name} AS new_{name}"
            for name in ("mw", "mw_lag_72", "temp_rolling_24")
        ],
    ).filter("action IS NOT NULL")

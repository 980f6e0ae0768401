"""Data quality checks for ingested load, weather and forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.columns import HOURLY_KEY_COLUMNS, LAG_HOURS, WEATHER_COLUMNS
from morrowatt.functions.clock import EASTERN, MICROS_PER_HOUR, UTC, GridCalendar
from morrowatt.functions.parsing import has_utc_offset, parse_instant
from morrowatt.operators.features import with_availability_delay
from morrowatt.operators.peaks import HOURS_PER_WEEK
from morrowatt.operators.series import lag_sql, with_window_columns

# Area code of the system-wide total in the yearly files.
SYSTEM_TOTAL_AREA = "RTO"
AUDITED_YEARS = range(2016, 2026)

# Weather alone cannot double or halve an area's load within a week.
OUTLIER_FACTOR = 2.0

# The theta sketch keeps the 2**14 smallest hashes. Its error is about 0.8%, and the estimate is
# unaffected by duplicates or row order.
_HLL_PRECISION_BITS = 14


def find_mismatched_areas(
    readings: DataFrame, registry: DataFrame, years: range = AUDITED_YEARS
) -> DataFrame:
    """Return the missing and unexpected area codes in each yearly file."""
    total_area = registry.sparkSession.range(1).select(
        F.lit(SYSTEM_TOTAL_AREA).alias("load_area")
    )
    expected = registry.select("load_area").unionByName(total_area)
    expected = expected.selectExpr(
        f"explode(sequence({years[0]}, {years[-1]})) AS file_year",
        "load_area",
        "false AS seen",
    )
    actual = readings.filter(F.col("file_year").between(years[0], years[-1]))
    combined = expected.unionByName(
        actual.selectExpr("file_year", "load_area", "true AS seen")
    )
    side = "CASE WHEN every(seen) THEN 'unexpected' WHEN NOT any(seen) THEN 'missing' END AS side"
    return (
        combined.groupBy("file_year", "load_area")
        .agg(F.expr(side))
        .filter("side IS NOT NULL")
    )


def compute_control_totals(readings: DataFrame) -> DataFrame:
    """Compute the row count, null count, time range and total load per yearly file and area."""
    return readings.groupBy("file_year", "load_area").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(mw IS NULL) AS null_mw"),
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        F.expr("sum(mw) AS total_mw"),
    )


def estimate_distinct_hours(readings: DataFrame) -> DataFrame:
    """Return each yearly file's row count and approximate distinct area and area-hour counts."""
    estimate_sql = f"theta_sketch_estimate(theta_sketch_agg(xxhash64({{}}), {_HLL_PRECISION_BITS}))"
    return readings.groupBy("file_year").agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"{estimate_sql.format('load_area')} AS approx_areas"),
        F.expr(f"{estimate_sql.format('load_area, ts')} AS approx_area_hours"),
    )


def validate_local_timestamps(
    readings: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Parse each reading's local timestamp string and flag whether it matches the UTC key."""
    raw_column = "datetime_beginning_ept"
    deduplicated = readings.select(
        "reading_id", *HOURLY_KEY_COLUMNS, raw_column
    ).distinct()
    parsed = deduplicated.withColumn("parsed", parse_instant(raw_column))
    kind = F.when(F.isnull("parsed"), "unparsable").when(
        has_utc_offset(raw_column), "zoned"
    )
    is_zoned = F.col("kind") == "zoned"
    naive_ts = UTC.wall_clock("parsed")
    ts_columns = {
        "ts_utc": F.when(is_zoned, F.col("parsed")),
        "ts_local": F.when(is_zoned, calendar.wall_clock("parsed")).otherwise(naive_ts),
    }
    classified = parsed.withColumn("kind", kind.otherwise("naive")).withColumns(
        ts_columns
    )
    matches_key = F.col("ts_local") == calendar.wall_clock()
    return classified.select(
        "reading_id", "load_area", "kind", *ts_columns, matches_key.alias("agrees")
    )


def find_revisions(readings: DataFrame) -> DataFrame:
    """Return the area-hours with multiple reading IDs, with their first and last versions."""
    versions = readings.select(
        *HOURLY_KEY_COLUMNS, "reading_id", "mw", "received_at"
    ).distinct()
    version_stats = versions.groupBy(*HOURLY_KEY_COLUMNS).agg(
        F.expr("count(*) AS versions"),
        F.expr("count(DISTINCT mw) AS distinct_values"),
        F.expr("min_by(mw, reading_id) AS first_mw"),
        F.expr("max_by(mw, reading_id) AS last_mw"),
        F.expr("max_by(mw, reading_id) - min_by(mw, reading_id) AS change_mw"),
        F.expr("min_by(received_at, reading_id) AS first_received_at"),
        F.expr("max_by(received_at, reading_id) AS last_received_at"),
    )
    return version_stats.filter("versions > 1")


def compute_delivery_delays(
    readings: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Summarize the delay until each hour's first non-null reading, per area and local month.

    `late_hours` counts the hours that arrived too late to be used as the shortest lag feature.
    """
    arrivals = readings.filter("mw IS NOT NULL").groupBy(*HOURLY_KEY_COLUMNS)
    first_arrivals = with_availability_delay(
        arrivals.agg(F.expr("min(received_at) AS received_at")), calendar
    )
    with_month = first_arrivals.withColumn(
        "month_start", F.trunc(calendar.date(), "month")
    )
    delay_hours = f"(unix_micros(received_at) - unix_micros(ts)) / {MICROS_PER_HOUR}"
    return with_month.groupBy("load_area", "month_start").agg(
        F.expr("count(*) AS hours"),
        F.expr(f"avg({delay_hours}) AS mean_delay_hours"),
        F.expr(f"max({delay_hours}) AS max_delay_hours"),
        F.expr(f"count_if(usable_after_hours > {min(LAG_HOURS['mw'])}) AS late_hours"),
    )


def find_load_outliers(load: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return loads that are non-positive or differ from `usual_mw` by more than a given factor.

    `usual_mw` is the upper median of the same hour over the previous seven days, and requires at
    least three values. Unlike a mean, it is robust to earlier spikes.
    """
    daily_lags = ", ".join(
        lag_sql("mw", hours) for hours in range(24, HOURS_PER_WEEK + 1, 24)
    )
    window_exprs = {"past": f"sort_array(array_compact(array({daily_lags})))"}
    median = "if(size(past) >= 3, past[size(past) DIV 2], NULL)"
    reason = f"""CASE
        WHEN mw <= 0 THEN 'not_positive'
        WHEN usual_mw > 0 AND mw > usual_mw * {factor}D THEN 'spike'
        WHEN mw < usual_mw / {factor}D THEN 'dip'
    END"""
    flagged = with_window_columns(load, window_exprs, HOURS_PER_WEEK).selectExpr(
        *HOURLY_KEY_COLUMNS, "mw", f"{median} AS usual_mw", f"{reason} AS reason"
    )
    return flagged.filter("reason IS NOT NULL")


def measure_completeness(weather: DataFrame) -> DataFrame:
    """Compute the non-null count and value range per area, UTC year and weather measure."""
    profiles = ", ".join(
        f"struct('{name}' AS measure, count(*) AS hours, count({name}) AS filled_hours,"
        f" min({name}) AS min_value, max({name}) AS max_value)"
        for name in WEATHER_COLUMNS
    )
    by_area_year = weather.withColumn("utc_year", UTC.year()).groupBy(
        "load_area", "utc_year"
    )
    return by_area_year.agg(F.expr(f"array({profiles}) AS profiles")).selectExpr(
        "load_area", "utc_year", "inline(profiles)"
    )


def validate_batches(
    forecasts: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Report whether each forecast batch covers exactly one area and one complete local day."""
    with_date = forecasts.withColumn("local_date", calendar.date())
    batches = with_date.groupBy("batch_id").agg(
        F.expr("count(DISTINCT forecast_id) AS row_count"),
        F.expr("count(DISTINCT load_area) AS areas"),
        F.expr("count(DISTINCT local_date) AS dates"),
        F.expr("count(DISTINCT if(predicted_mw IS NULL, NULL, ts)) AS filled_hours"),
        F.expr("if(count(DISTINCT load_area) = 1, min(load_area), NULL) AS load_area"),
        F.expr(
            "if(count(DISTINCT local_date) = 1, min(local_date), NULL) AS target_date"
        ),
    )
    status = (
        F.when(F.col("areas") > 1, "mixed_areas")
        .when(F.col("dates") > 1, "mixed_dates")
        .when(F.col("filled_hours") < calendar.hours_in("target_date"), "incomplete")
        .otherwise("ok")
    )
    return batches.withColumn("status", status)

"""Area registry operations: filtering, ordering within markets, geocoding and pending work."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from morrowatt.functions import clock
from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.operators.skew import join_lookup_table, with_row_numbers


@dataclass(frozen=True)
class AreaFilePattern:
    """The path pattern of a per-area file: the prefix and suffix around the area code."""

    prefix: str
    suffix: str

    def path(self) -> Column:
        return F.concat(F.lit(self.prefix), "load_area", F.lit(self.suffix))


# Path patterns of the per-area files in a listing of the working directories.
WEATHER_FILE_PATTERN = AreaFilePattern("data/weather/", ".csv")
FEATURE_FILE_PATTERN = AreaFilePattern("data/complete_dfs/", ".csv")
MODEL_FILE_PATTERN = AreaFilePattern("models/", "_rf_model.pkl")


def of_areas(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the rows whose `load_area` has an exact match in `areas`."""
    return _sift(rows, areas, "left_semi")


def except_areas(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the rows whose `load_area` has no exact match in `areas`."""
    return _sift(rows, areas, "left_anti")


def filter_areas(
    registry: DataFrame,
    codes: Collection[str] | None,
    complaint: str = "Unregistered areas",
) -> DataFrame:
    """Filter a one-row-per-area table to `codes` (all if None), raising on unknown codes."""
    if codes is None:
        return registry
    selected = registry.filter(F.col("load_area").isin(list(codes)))
    found_codes = {
        row.load_area for row in selected.select("load_area").take(len(codes))
    }
    if unknown_codes := set(codes) - found_codes:
        raise ValueError(f"{complaint}: {sorted(unknown_codes)}")
    return selected


def with_ordinals(registry: DataFrame) -> DataFrame:
    """Return each area's 1-based `ordinal` by code in its market and the market size as `areas`."""
    market_areas = registry.select("load_area", "market_id")
    numbered = with_row_numbers(
        market_areas, "market_id", order="load_area", block="left(load_area, 2)"
    )
    return numbered.selectExpr(
        "load_area", "market_id", "int(position) AS ordinal", "int(group_rows) AS areas"
    )


def geocode(registry: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Return each area's first postal code and the mean of that code's listed coordinates."""
    first_zips = registry.selectExpr("load_area", "get(zips, 0) AS zip")
    return first_zips.join(
        _compute_zip_centroids(postal_codes), "zip", "left"
    ).selectExpr(
        "load_area", "zip", "coalesce(matches, 0) AS matches", "latitude", "longitude"
    )


def with_geocoding_status(registry: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Add each area's place name, coordinates and a `status` explaining any geocoding failure."""
    places = postal_codes.groupBy("zip").agg(
        F.expr("count(*) AS listings"), F.expr("min(place_name) AS place_name")
    )
    status = """CASE
        WHEN zip IS NULL THEN 'no_zip'
        WHEN listings IS NULL THEN 'unknown_zip'
        WHEN latitude IS NULL THEN 'no_coordinates'
        ELSE 'located'
    END"""
    zip_lookup = places.join(
        _compute_zip_centroids(postal_codes).drop("matches"), "zip", "left"
    )
    geocoded = registry.withColumn("zip", F.get("zips", 0)).join(
        zip_lookup, "zip", "left"
    )
    return (
        geocoded.withColumn("status", F.expr(status))
        .fillna({"listings": 0})
        .drop("zip")
    )


def find_areas_with_file(listing: DataFrame, pattern: AreaFilePattern) -> DataFrame:
    """Return areas with a file matching `pattern`. Empty files (interrupted writes) are ignored."""
    prefix_len = len(pattern.prefix)
    suffix_len = len(pattern.suffix)
    area_code = F.expr(
        f"substring(path, {prefix_len + 1}, length(path) - {prefix_len + suffix_len})"
    )
    non_empty_files = listing.filter("size_bytes > 0").withColumn(
        "load_area", area_code
    )
    return non_empty_files.filter(F.col("path") == pattern.path()).select("load_area")


def find_pending_areas(registry: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the areas missing a weather cache, feature table or model, with a flag for each."""
    patterns_by_flag = {
        "needs_weather": WEATHER_FILE_PATTERN,
        "needs_features": FEATURE_FILE_PATTERN,
        "needs_model": MODEL_FILE_PATTERN,
    }
    areas = registry.select("load_area")
    for flag, pattern in patterns_by_flag.items():
        completed = find_areas_with_file(listing, pattern).withColumn(
            flag, F.lit(False)
        )
        areas = areas.join(completed, "load_area", "left")
    return areas.fillna(True).filter(" OR ".join(patterns_by_flag))


def compute_weather_coverage(
    observations: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Compute each area's weather range; `usable` if its first and last years match `calendar`."""
    coverage = observations.groupBy("load_area").agg(
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        F.expr("count(DISTINCT ts) AS hours"),
    )
    years = {
        "first_year": clock.UTC.year("first_ts"),
        "last_year": clock.UTC.year("last_ts"),
    }
    is_usable = (
        f"first_year = {calendar.first_year} AND last_year = {calendar.last_year}"
    )
    return coverage.withColumns(years).selectExpr(
        "* EXCEPT (hours)", "hours", f"{is_usable} AS usable"
    )


def plan_weather_fetches(
    locations: DataFrame, cached_areas: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Choose an action per area: keep its cache, fetch the modelled years or report no location."""
    action = """CASE
        WHEN is_cached THEN 'keep' WHEN latitude IS NULL THEN 'no_location' ELSE 'fetch'
    END"""
    request_columns = {
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "fetch_from": F.lit(datetime(calendar.first_year, 1, 1, tzinfo=UTC)),
        "fetch_to": F.lit(datetime(calendar.last_year, 12, 31, tzinfo=UTC)),
        "target_path": WEATHER_FILE_PATTERN.path(),
    }
    joined = locations.join(
        cached_areas.selectExpr("load_area", "true AS is_cached"), "load_area", "left"
    )
    should_fetch = F.expr("action = 'fetch'")
    return joined.withColumn("action", F.expr(action)).select(
        "load_area",
        "action",
        *[F.when(should_fetch, v).alias(name) for name, v in request_columns.items()],
    )


def _compute_zip_centroids(postal_codes: DataFrame) -> DataFrame:
    with_coordinates = postal_codes.dropna(subset=["latitude", "longitude"])
    return with_coordinates.groupBy("zip").agg(
        F.expr("count(*) AS matches"),
        F.expr("avg(latitude) AS latitude"),
        F.expr("avg(longitude) AS longitude"),
    )


def _sift(rows: DataFrame, areas: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on `load_area`. To avoid skew, never shuffle hourly rows by area alone."""
    codes = areas.select("load_area")
    if "ts" in rows.columns:
        return join_lookup_table(rows, codes, how=how, size=codes.count())
    return rows.join(codes, "load_area", how)

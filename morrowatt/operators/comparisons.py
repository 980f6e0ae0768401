"""Comparisons between different forecasters' predictions for the same area and day.

Pairwise results have rows for every pair of forecasters, so they grow quadratically with the
forecasters per area-day. Pass a `baseline` forecaster to compare against it only, at linear cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.operators.submissions import one_row_per_field, with_values

_AREA_DAY_KEY = ["load_area", "target_date"]
_PAIR_KEY = ["forecaster_a", "forecaster_b"]


def compare_hourly_forecasts(
    forecasts: DataFrame, baseline: str | None = None, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Compare hourly forecasts pairwise by timestamp, including hours present on only one side."""
    with_date = forecasts.withColumn("target_date", calendar.date())
    pairs = _build_forecaster_pairs(
        with_date.select("forecaster", *_AREA_DAY_KEY).distinct(), baseline
    )
    pair_members = pairs.selectExpr(
        "*", "explode(array(forecaster_a, forecaster_b)) AS forecaster"
    )
    pair_forecasts = pair_members.join(with_date, ["forecaster", *_AREA_DAY_KEY])
    aligned = pair_forecasts.groupBy(*_PAIR_KEY, "load_area", "ts").agg(
        F.expr("max(if(forecaster = forecaster_a, predicted_mw, NULL)) AS mw_a"),
        F.expr("max(if(forecaster = forecaster_b, predicted_mw, NULL)) AS mw_b"),
    )
    side = "CASE WHEN mw_b IS NULL THEN 'only_a' WHEN mw_a IS NULL THEN 'only_b' ELSE 'both' END"
    return aligned.selectExpr(
        *_PAIR_KEY,
        "load_area",
        "ts",
        f"{side} AS side",
        *_difference_expressions("mw_a", "mw_b"),
    )


def compare_submission_fields(
    submitted_days: DataFrame, baseline: str | None = None
) -> DataFrame:
    """Compare submitted days field by field. Forecasters are paired before fields are exploded."""
    packed = with_values(submitted_days)
    left = packed.withColumnsRenamed(
        {"forecaster": "forecaster_a", "area_values": "values_a"}
    )
    right = packed.selectExpr(
        *_AREA_DAY_KEY, "forecaster AS forecaster_b", "area_values AS values_b"
    )
    pairs = _build_forecaster_pairs(
        submitted_days.select("forecaster", *_AREA_DAY_KEY), baseline
    )
    joined = pairs.join(left, ["forecaster_a", *_AREA_DAY_KEY]).join(
        right, ["forecaster_b", *_AREA_DAY_KEY]
    )
    fields = one_row_per_field(joined).selectExpr(
        "*", "values_a[slot] AS value_a", "values_b[slot] AS value_b"
    )
    return fields.selectExpr(
        "market_id",
        "target_date",
        *_PAIR_KEY,
        "field_no",
        "load_area",
        "kind",
        "hour",
        *_difference_expressions("value_a", "value_b"),
    )


def compute_consensus(forecasts: DataFrame) -> DataFrame:
    """Compute the mean and spread of all forecasts per area-hour, without a pairwise join."""
    return forecasts.groupBy("load_area", "ts").agg(
        F.expr("count(*) AS forecasters"),
        F.expr("avg(predicted_mw) AS mean_mw"),
        F.expr("min(predicted_mw) AS min_mw"),
        F.expr("max(predicted_mw) AS max_mw"),
        F.expr("stddev_pop(predicted_mw) AS spread_mw"),
    )


def _build_forecaster_pairs(
    forecaster_days: DataFrame, baseline: str | None
) -> DataFrame:
    """Pair forecasters on keys only. Values are joined per forecaster to reduce area-day skew."""
    others = forecaster_days.withColumnRenamed("forecaster", "other")
    if baseline is None:
        pairs = forecaster_days.join(others, _AREA_DAY_KEY).filter("forecaster < other")
    else:
        baseline_days = forecaster_days.filter(F.col("forecaster") == baseline)
        pairs = baseline_days.join(others, _AREA_DAY_KEY).filter("forecaster != other")
    return pairs.selectExpr(
        *_AREA_DAY_KEY,
        "least(forecaster, other) AS forecaster_a",
        "greatest(forecaster, other) AS forecaster_b",
    )


def _difference_expressions(a: str, b: str) -> list[str]:
    diff = f"({a} - {b})"
    return [
        a,
        b,
        f"{diff} AS diff",
        f"abs({diff}) AS abs_diff",
        f"{diff} * {diff} AS sq_diff",
    ]

"""A classifier for peak days: the days on which an area's load is among the month's highest.

Features use only data available the day before: the weather forecast relative to the past four
weeks, load readings received by noon of the previous day, and the calendar. None of these depends
on an area's size, so a single logistic regression covers all areas.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.operators.features import with_degree_features
from morrowatt.operators.hindsight import peaks_as_known
from morrowatt.operators.peaks import PEAK_DAYS_PER_MONTH, with_monthly_peak_rank
from morrowatt.operators.series import trailing_aggregate_sql, with_window_columns
from morrowatt.operators.versions import outer_join_load_and_weather

# Peak ranks are not reliable labels in months with fewer metered days than this.
MIN_METERED_DAYS = 15

_LOOKBACK_DAYS = 28
_LOOKBACK_HOURS = _LOOKBACK_DAYS * 24


def _feature_expressions() -> dict[str, str]:
    """Map each feature name to a SQL expression over a day and its recent history."""
    features = {
        "is_day_off": "double(weekday(local_date) >= 5 OR is_holiday)",
        "latest_peak": "tanh(try_divide(last_known_peak - usual_peak, 2 * peak_spread))",
        "week_ago_peak": "tanh(try_divide(peak_7_days_ago - usual_peak, 2 * peak_spread))",
    }
    for degree_col in ("hdd", "cdd"):
        features[f"{degree_col}_above_usual"] = f"{degree_col} - usual_{degree_col}"
        features[f"{degree_col}_above_record"] = f"{degree_col} - record_{degree_col}"
        features[f"{degree_col}_late_in_month"] = (
            f"usual_{degree_col} * (day(local_date) / 31 - 0.5)"
        )
    return features


def build_daily_features(
    readings_df: DataFrame,
    observations_df: DataFrame,
    calendar: GridCalendar = EASTERN,
    min_metered_days: int = MIN_METERED_DAYS,
) -> DataFrame:
    """Return the features and `is_peak_day` label for each area and day with weather data.

    The label is null except on metered days in months with at least `min_metered_days` of them.
    """
    hourly_df = with_degree_features(
        outer_join_load_and_weather(readings_df, observations_df)
    )
    daily_df = hourly_df.groupBy("load_area", calendar.date().alias("local_date")).agg(
        F.expr("max(mw) AS peak_mw"),
        F.expr("avg(hdd) AS hdd"),
        F.expr("avg(cdd) AS cdd"),
    )
    known_peaks_df = peaks_as_known(readings_df, _LOOKBACK_DAYS, calendar)
    peak_stats_df = known_peaks_df.groupBy("load_area", "local_date").agg(
        F.expr("avg(peak_mw) AS usual_peak"),
        F.expr("stddev_pop(peak_mw) AS peak_spread"),
        F.expr("min_by(peak_mw, days_ago) AS last_known_peak"),
        F.expr("max(peak_mw) FILTER (WHERE days_ago = 7) AS peak_7_days_ago"),
    )
    daily_df = daily_df.join(peak_stats_df, ["load_area", "local_date"], "left")
    window_exprs = {}
    for degree_col in ("hdd", "cdd"):
        window_exprs[f"usual_{degree_col}"] = trailing_aggregate_sql(
            f"avg({degree_col})", _LOOKBACK_HOURS, 24
        )
        window_exprs[f"record_{degree_col}"] = trailing_aggregate_sql(
            f"max({degree_col})", _LOOKBACK_HOURS, 24
        )
    # Space dates exactly 24 hours apart so that DST transitions do not shift the lags.
    timestamped_df = daily_df.withColumn(
        "ts", F.expr("timestamp_seconds(unix_date(local_date) * 86400L)")
    )
    ranked_df = with_monthly_peak_rank(
        with_window_columns(timestamped_df, window_exprs, _LOOKBACK_HOURS)
    )
    metered_days_sql = "count(peak_mw) OVER (PARTITION BY load_area, month_start)"
    has_label_sql = (
        f"peak_mw IS NOT NULL AND {metered_days_sql} >= {min_metered_days:d}"
    )
    features_df = ranked_df.withColumn(
        "is_holiday", calendar.is_holiday("local_date")
    ).selectExpr(
        "load_area",
        "local_date",
        "hdd IS NOT NULL AS has_weather",
        f"if({has_label_sql}, int(place <= {PEAK_DAYS_PER_MONTH}), NULL) AS is_peak_day",
        *[
            f"coalesce({expr}, 0) AS {name}"
            for name, expr in _feature_expressions().items()
        ],
    )
    return features_df.filter("has_weather").drop("has_weather")


def fit_peak_day_classifier(features_df: DataFrame) -> PipelineModel | None:
    """Fit the classifier on the labeled days. Return None unless both classes are present."""
    labeled_df = features_df.filter("is_peak_day IS NOT NULL")
    if labeled_df.select("is_peak_day").distinct().count() < 2:
        return None
    assembler = VectorAssembler(
        inputCols=list(_feature_expressions()), outputCol="features"
    )
    classifier = LogisticRegression(labelCol="is_peak_day", regParam=1e-3, tol=1e-5)
    return Pipeline(stages=[assembler, classifier]).fit(labeled_df)


def with_peak_probability(
    features_df: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add a `peak_probability` column, which is null if `model` is None."""
    if model is None:
        return features_df.withColumn("peak_probability", F.lit(None).cast("double"))
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(features_df).select(
        *features_df.columns, probability.alias("peak_probability")
    )

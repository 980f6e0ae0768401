"""Preparation for random forest training: splits, model inputs, lag selection and baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.columns import CANDIDATE_LAGS, HOURLY_KEY_COLUMNS
from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.functions.numeric import root_mean_square
from morrowatt.models import encoding, ridge, selection
from morrowatt.operators import accuracy, splits
from morrowatt.operators.examples import build_split_examples
from morrowatt.plans.training import materialize_history_model_columns
from morrowatt.plans.workspace import HOUR_KEY_SCHEMA, Workspace
from morrowatt.queries.features import training_features
from morrowatt.sources.inputs import Inputs
from morrowatt.sources.scratch import materialize

_IS_TRAIN = "split = 'train'"


def split_summary(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return the time range, split cutoffs and row counts for each area's feature rows."""
    hourly_keys = materialize(
        training_features(spark, sf_dir, calendar).select(*HOURLY_KEY_COLUMNS)
    )
    return splits.summarize_split(hourly_keys, calendar=calendar)


def model_inputs(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return the labelled train, validation and test rows, restricted to the model columns."""
    features = materialize_history_model_columns(Inputs(spark, sf_dir, calendar))
    examples = build_split_examples(features, calendar=calendar)
    return examples.filter("split IN ('train', 'val', 'test')")


def standardize_lags(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Standardize the training set's candidate lags to z-scores within each area."""
    features = training_features(spark, sf_dir, calendar)
    lags = materialize(features.select(*HOURLY_KEY_COLUMNS, "mw", *CANDIDATE_LAGS))
    return selection.standardize(
        build_split_examples(lags, calendar=calendar).filter(_IS_TRAIN)
    )


def top_correlated_lags(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return each area's two lags most correlated with load, the fallback if none is selected."""
    return selection.get_top_correlated_lags(_get_train_rows(spark, sf_dir, calendar))


def elastic_net_cv_errors(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return each area's elastic net cross-validation error at all 300 penalty grid points."""
    return _with_decimal_l1_ratio(
        selection.cross_validate(_get_train_rows(spark, sf_dir, calendar))
    )


def elastic_net_select(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return each area's lag coefficients at its best penalty, and which lags are selected."""
    return _with_decimal_l1_ratio(
        selection.select_lags(_get_train_rows(spark, sf_dir, calendar))
    )


def encode_features(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Fit and save per-area encoders, then write a feature vector for each row.

    Returns each vector's size and its active one-hot indicators.
    """
    examples = model_inputs(spark, sf_dir, calendar)
    workspace = Workspace.scratch(spark, sf_dir, calendar)
    encoders_table = workspace.table("encoders", encoding.ENCODER_SCHEMA)
    encoders_table.overwrite(encoding.fit_encoders(examples.filter(_IS_TRAIN)))
    vectors_table = workspace.table(
        "vectors", f"{HOUR_KEY_SCHEMA}, split string, {encoding.VECTOR_SCHEMA}"
    )
    vectors_table.overwrite(
        encoding.with_feature_vector(examples, encoders_table.read())
    )
    return vectors_table.read().selectExpr(
        *HOURLY_KEY_COLUMNS,
        "split",
        "size(vector) AS vector_size",
        "one_positions",
        "one_names",
    )


def naive_baseline_rmse(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return the holdout RMSE of naive baselines that repeat the load from 3 or 7 days earlier."""
    return accuracy.compute_naive_baseline_errors(model_inputs(spark, sf_dir, calendar))


def ridge_baseline(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Fit a ridge regression on each area's training set and return its holdout RMSE."""
    examples = model_inputs(spark, sf_dir, calendar)
    models = ridge.RidgeModels.fit(examples.filter(_IS_TRAIN))
    predictions = models.predict(examples.filter(f"NOT {_IS_TRAIN}"), "split", "mw")
    return predictions.groupBy("load_area", "split").agg(
        F.expr("count(*) AS row_count"),
        root_mean_square("predicted_mw - mw").alias("rmse"),
    )


def _get_train_rows(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar
) -> DataFrame:
    return model_inputs(spark, sf_dir, calendar).filter(_IS_TRAIN)


def _with_decimal_l1_ratio(rows: DataFrame) -> DataFrame:
    return rows.withColumn("l1_ratio", F.expr("CAST(l1_ratio AS DECIMAL(2, 1))"))

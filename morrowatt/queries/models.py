"""Random forest training, feature importances and scoring, from input tables to submissions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.columns import HOURLY_KEY_COLUMNS
from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.functions.numeric import root_mean_square
from morrowatt.models import area_models, pooled
from morrowatt.operators import areas, drift
from morrowatt.plans import backtest, contest, forecasting, peak_outlook, training
from morrowatt.plans.tasks import FULL_RUN, Run, run_tasks
from morrowatt.plans.training import Training
from morrowatt.plans.workspace import Workspace
from morrowatt.queries import DEFAULT_AS_OF
from morrowatt.queries.features import prediction_features, training_features
from morrowatt.sources.inputs import Inputs
from morrowatt.sources.scratch import materialize
from morrowatt.sources.text_files import write_importances

# Relative tolerance within which two predictions are considered equal.
PREDICTION_TOLERANCE = 1e-9


def train_all_areas(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Write the historical features, run the `train` task and return its per-area report."""
    workspace = Workspace.scratch(spark, sf_dir, calendar)
    workspace.features.overwrite(training_features(spark, sf_dir, calendar), dealt=True)
    run_tasks(["train"], Run(workspace, DEFAULT_AS_OF))
    return workspace.training_report.read()


def resume_training(
    spark: SparkSession,
    sf_dir: str,
    force: bool = False,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Train only the areas with no model in the file listing, or all areas if `force` is set."""
    workspace = Workspace.scratch(spark, sf_dir, calendar)
    inputs = workspace.inputs
    trained_areas = areas.find_areas_with_file(
        inputs.table("stored_files"), areas.MODEL_FILE_PATTERN
    )
    return training.resume(
        Training.from_history(inputs), workspace, trained_areas, force
    )


def forest_holdout_predictions(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return out-of-sample random forest predictions for every validation and test hour."""
    pipeline = Training.from_history(Inputs(spark, sf_dir, calendar))
    return pipeline.val_predictions().unionByName(pipeline.test_predictions())


def feature_importances(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return encoded feature importances for each area's saved forest and write them to CSV."""
    workspace = Workspace.scratch(spark, sf_dir, calendar)
    training.fit_and_save_history_models(workspace)
    importances = materialize(workspace.models.load().importances())
    write_importances(importances, workspace.importances)
    return importances


def top_importances(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Return the 20 most important encoded features for each area's forest."""
    models = Training.from_history(Inputs(spark, sf_dir, calendar)).fit_final(
        single_use=True
    )
    return area_models.get_top_features(models.importances())


def grouped_importances(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Sum each area's feature importances by source column, combining one-hot indicators."""
    models = Training.from_history(Inputs(spark, sf_dir, calendar)).fit_final(
        single_use=True
    )
    return area_models.importance_by_column(models.importances())


def model_store_roundtrip(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Save and reload each area's model, and count the test predictions that change."""
    workspace = Workspace.scratch(spark, sf_dir, calendar)
    pipeline = Training.from_history(workspace.inputs)
    model_store = workspace.models
    original_predictions = pipeline.test_predictions().withColumnRenamed(
        "predicted_mw", "before_mw"
    )
    model_store.save(pipeline.final_models)
    loaded_models = model_store.load()
    within_tolerance = (
        f"abs(predicted_mw - before_mw) <= {PREDICTION_TOLERANCE} * abs(before_mw)"
    )
    comparison_df = original_predictions.join(
        loaded_models.predict(pipeline.rows("test")), HOURLY_KEY_COLUMNS, "left"
    )
    counts = comparison_df.groupBy("load_area").agg(
        F.expr("count(*) AS rows_checked"),
        F.expr(f"count_if(({within_tolerance}) IS NOT TRUE) AS rows_changed"),
    )
    summary_df = loaded_models.encoders.selectExpr(
        "load_area", "'loaded' AS status", "numeric_inputs", "categorical_inputs"
    ).join(counts, "load_area")
    registered_areas = workspace.inputs.table("load_areas").select("load_area")
    return registered_areas.join(summary_df, "load_area", "left").fillna(
        {"status": "missing"}
    )


def score_hourly(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = DEFAULT_AS_OF,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Return the unrounded day-ahead hourly forecast from each area's saved model."""
    workspace = Workspace.scratch(spark, sf_dir, calendar)
    training.fit_and_save_history_models(workspace)
    return forecasting.score(workspace, as_of)


def forecast_all_areas(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = DEFAULT_AS_OF,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Run the `predictions` task and return each area's 24 loads, peak hour and peak-day flag."""
    workspace = Workspace.scratch(spark, sf_dir, calendar)
    training.fit_and_save_history_models(workspace)
    run_tasks(["predictions"], Run(workspace, as_of))
    return forecasting.of_target_day(workspace.day_forecasts, as_of).read()


def run_all_tasks(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = DEFAULT_AS_OF,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Run `rawdata`, `train` and `predictions` in turn and return each market's submission line."""
    workspace = Workspace.scratch(spark, sf_dir, calendar)
    run_tasks(FULL_RUN, Run(workspace, as_of))
    return forecasting.of_target_day(workspace.submissions, as_of).read()


def pooled_forest(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Fit and save a single random forest across all areas, and return its test RMSE per area."""
    workspace = Workspace.scratch(spark, sf_dir, calendar)
    pipeline = Training.from_history(workspace.inputs)
    model_path = workspace.pooled_model
    pooled.fit_pooled(pipeline.rows("train", "val")).save(model_path)
    predictions = pooled.PooledModel.load(spark, model_path).predict(
        pipeline.rows("test"), "mw"
    )
    return predictions.groupBy("load_area").agg(
        F.expr("count(*) AS rows_test"),
        F.expr("max(scale_mw) AS scale_mw"),
        root_mean_square("predicted_mw - mw").alias("test_rmse"),
        root_mean_square("scale_mw - mw").alias("mean_rmse"),
    )


def best_model_per_area(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Select each area's best model by validation error, then refit, save and test it.

    The candidates are the per-area forest, ridge regression and the pooled forest.
    """
    workspace = Workspace.scratch(spark, sf_dir, calendar)
    return contest.hold_contest(Training.from_history(workspace.inputs), workspace)


def scoring_input_drift(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = DEFAULT_AS_OF,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Report which day-ahead features were imputed or fall outside the training range."""
    pipeline = Training.from_history(Inputs(spark, sf_dir, calendar))
    training_df = areas.of_areas(pipeline.rows("train", "val"), pipeline.trainable)
    scoring_df = prediction_features(spark, sf_dir, as_of, calendar=calendar)
    return drift.compute_input_drift(scoring_df, training_df, calendar)


def rolling_origin_backtest(
    spark: SparkSession, sf_dir: str, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Backtest with retraining every four weeks and return each day's error and peak hour."""
    return backtest.daily_scores(backtest.replay(Inputs(spark, sf_dir, calendar)))


def peak_day_model(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = DEFAULT_AS_OF,
    calendar: GridCalendar = EASTERN,
) -> DataFrame:
    """Predict the probability that each upcoming or recent day is a top-three monthly peak."""
    return peak_outlook.build_peak_outlook(
        Workspace.scratch(spark, sf_dir, calendar), as_of
    )

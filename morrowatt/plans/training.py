"""Training pipeline: split, select lags, fit, evaluate and save models for all areas at once."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.functions.numeric import clamped_mean, root_mean_square
from morrowatt.models.area_models import AreaModels, fit_area_models
from morrowatt.models.elastic_net import PenaltyGrid
from morrowatt.models.forest import DEFAULT_FOREST_SETTINGS
from morrowatt.models.selection import DEFAULT_PENALTY_GRID, get_selected_lag_lists
from morrowatt.models.trees import ForestSettings
from morrowatt.operators.areas import except_areas, of_areas
from morrowatt.operators.examples import select_model_columns, materialize_examples
from morrowatt.operators.splits import DEFAULT_SPLIT_RULE, SplitRule
from morrowatt.plans.feature_store import build_history_features
from morrowatt.plans.workspace import Workspace
from morrowatt.sources.inputs import Inputs
from morrowatt.sources.scratch import materialize
from morrowatt.sources.text_files import write_importances


@dataclass(frozen=True)
class TrainingSettings:
    split: SplitRule = DEFAULT_SPLIT_RULE
    grid: PenaltyGrid = DEFAULT_PENALTY_GRID
    forest: ForestSettings = DEFAULT_FOREST_SETTINGS


DEFAULT_TRAINING_SETTINGS = TrainingSettings()


def materialize_history_model_columns(inputs: Inputs) -> DataFrame:
    """Materialize the historical feature rows, keeping only the columns that models use."""
    return materialize(
        select_model_columns(build_history_features(inputs), inputs.calendar)
    )


@dataclass(frozen=True)
class Training:
    """Training steps for a feature table. Intermediate results are computed lazily and cached."""

    features: DataFrame
    calendar: GridCalendar = EASTERN
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS

    @classmethod
    def from_history(cls, inputs: Inputs) -> "Training":
        """Create a `Training` directly from the input tables, without a stored feature table."""
        return cls(build_history_features(inputs), inputs.calendar)

    def only(self, areas: DataFrame) -> "Training":
        return Training(of_areas(self.features, areas), self.calendar, self.settings)

    def rows(self, *splits: str) -> DataFrame:
        """Return the complete rows of the given splits, with the label and model inputs."""
        return self._examples.filter(F.col("split").isin(*splits))

    @property
    def trainable(self) -> DataFrame:
        """The areas that have rows in every split."""
        return self._areas.filter("status = 'trained'")

    @cached_property
    def selection(self) -> DataFrame:
        """The lags selected for each trainable area, computed once from the train split only."""
        lags = get_selected_lag_lists(self.rows("train"), self.settings.grid)
        return materialize(of_areas(lags, self.trainable))

    @cached_property
    def final_models(self) -> AreaModels:
        """The models to save, fitted on the train and val splits but never on test."""
        return self.fit_final()

    def fit_final(self, single_use: bool = False) -> AreaModels:
        """Fit the `final_models`. With `single_use`, skip materializing their trees."""
        train_val = self.rows("train", "val")
        return fit_area_models(
            train_val, self.selection, self.settings.forest, single_use
        )

    def val_predictions(self) -> DataFrame:
        """Predict the val split using models fitted on the train split only."""
        train = self.rows("train")
        forest_settings = self.settings.forest
        models = fit_area_models(
            train, self.selection, forest_settings, single_use=True
        )
        return models.predict(self.rows("val"), "split", "mw")

    def test_predictions(self) -> DataFrame:
        return self.final_models.predict(self.rows("test"), "split", "mw")

    def report(self, areas: DataFrame) -> DataFrame:
        """Return each area's status and split sizes, plus selected lags and RMSE if trained."""
        predictions = self.test_predictions().unionByName(self.val_predictions())
        rmse_by_area = predictions.groupBy("load_area").agg(
            *[
                root_mean_square(f"if(split = '{s}', predicted_mw - mw, NULL)").alias(
                    f"{s}_rmse"
                )
                for s in ("val", "test")
            ]
        )
        report = self.statuses(areas).join(self.selection, "load_area", "left")
        return report.join(rmse_by_area, "load_area", "left")

    def statuses(self, areas: DataFrame) -> DataFrame:
        """Return each area's training status, split sizes and baseline `mean_rmse`."""
        defaults = {
            "status": "no_features",
            "rows_train": 0,
            "rows_val": 0,
            "rows_test": 0,
        }
        return (
            areas.select("load_area")
            .join(self._areas, "load_area", "left")
            .fillna(defaults)
        )

    @cached_property
    def _examples(self) -> DataFrame:
        return materialize_examples(self.features, self.settings.split, self.calendar)

    @cached_property
    def _areas(self) -> DataFrame:
        """Per-area split sizes, status, and test RMSE of always predicting the train + val mean."""
        split_stats = self._examples.groupBy("load_area").agg(
            *[
                F.expr(f"count_if(split = '{s}') AS rows_{s}")
                for s in ("train", "val", "test")
            ],
            clamped_mean("if(split IN ('train', 'val'), mw, NULL)").alias(
                "fitted_mean"
            ),
            clamped_mean("if(split = 'test', mw, NULL)").alias("test_mean"),
            F.expr("stddev_pop(if(split = 'test', mw, NULL)) AS test_deviation"),
        )
        status = """CASE
            WHEN rows_train + rows_val + rows_test = 0 THEN 'too_short'
            WHEN least(rows_train, rows_val, rows_test) = 0 THEN 'empty_split'
            ELSE 'trained'
        END"""
        baseline_rmse = "if(status = 'trained', hypot(test_deviation, test_mean - fitted_mean), NULL)"
        return materialize(
            split_stats.selectExpr(
                "*", f"{status} AS status", f"{baseline_rmse} AS mean_rmse"
            )
        )


def train_models(
    training: Training, areas: DataFrame, workspace: Workspace, replace_all: bool = True
) -> DataFrame:
    """Train `areas`, save their models, feature importances and report, and return the report.

    Areas that cannot be trained are reported without failing the job. If `replace_all` is false,
    other areas keep their models and their rows in the stored report.
    """
    training = training.only(areas)
    report = materialize(training.report(areas))
    if replace_all:
        workspace.training_report.overwrite(report)
    else:
        workspace.training_report.replace_keys(report, report)
    write_importances(
        training.final_models.importances(), workspace.importances, replace_all
    )
    workspace.models.save(training.final_models, replace_all)
    return report


def fit_and_save_history_models(workspace: Workspace) -> None:
    """Fit and save the final models directly from the input history, without evaluating them."""
    models = Training.from_history(workspace.inputs).fit_final(single_use=True)
    workspace.models.save(models, replace_all=True)


def resume(
    training: Training,
    workspace: Workspace,
    skip_areas: DataFrame | None = None,
    force: bool = False,
) -> DataFrame:
    """Train only the areas that have no model yet, or all areas if `force` is set.

    `skip_areas` lists areas whose models are stored elsewhere.
    """
    pending_areas = registered_areas = workspace.inputs.table("load_areas").select(
        "load_area"
    )
    if not force:
        pending_areas = except_areas(pending_areas, workspace.models.manifest())
        pending_areas = (
            pending_areas
            if skip_areas is None
            else except_areas(pending_areas, skip_areas)
        )
    report = train_models(
        training, materialize(pending_areas), workspace, replace_all=force
    )
    return registered_areas.join(report, "load_area", "left").selectExpr(
        "load_area",
        "coalesce(status, 'skipped') AS status",
        "if(status = 'trained', rows_train + rows_val, NULL) AS rows_fitted",
        "test_rmse",
    )

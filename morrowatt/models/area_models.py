"""Per-area load models, each consisting of a feature encoder and a random forest."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.columns import CATEGORICAL_INPUTS, HOURLY_KEY_COLUMNS
from morrowatt.models.encoding import fit_encoders, indicator_name_sql, with_inputs
from morrowatt.models.forest import DEFAULT_FOREST_SETTINGS, Forests, fit_forests
from morrowatt.models.trees import ForestSettings
from morrowatt.operators.examples import get_existing_columns
from morrowatt.sources.scratch import materialize_with_metrics

NUM_TOP_FEATURES = 20


@dataclass(frozen=True)
class AreaModels:
    """Fitted models for multiple areas. `encoders` has one row per area that has a model."""

    encoders: DataFrame
    forests: Forests
    areas: int | None = None

    def predict(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return `predicted_mw` and `passthrough_cols`, dropping rows of areas without a model."""
        encoded_df = with_inputs(df, self.encoders, self.areas).select(
            *HOURLY_KEY_COLUMNS, *passthrough_cols, "inputs"
        )
        return self.forests.predict(encoded_df).withColumnRenamed(
            "prediction", "predicted_mw"
        )

    def importances(self) -> DataFrame:
        """Return the importance and zero-based `feature_no` of every encoded feature per area."""
        category_sql = "categorical_inputs[input - size(numeric_inputs)]"
        name_sql = f"if(level IS NULL, numeric_inputs[input], {indicator_name_sql(category_sql, 'level')})"
        joined_df = self.forests.importances().join(self.encoders, "load_area")
        importances_df = joined_df.selectExpr(
            "load_area", f"{name_sql} AS feature", "importance"
        )
        features_df = self.encoders.selectExpr(
            "load_area", "posexplode(feature_names) AS (feature_no, feature)"
        )
        return features_df.join(
            importances_df, ["load_area", "feature"], "left"
        ).fillna({"importance": 0.0})


def fit_area_models(
    df: DataFrame,
    selection_df: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    single_use: bool = False,
) -> AreaModels:
    """Fit an encoder and a forest for each area in `selection_df`, using its `selected_lags`."""
    encoders_df, (num_areas,) = materialize_with_metrics(fit_encoders(df, selection_df))
    training_df = with_inputs(df, encoders_df, num_areas).withColumnRenamed(
        "mw", "label"
    )
    num_categorical = len(get_existing_columns(df, CATEGORICAL_INPUTS))
    forests = fit_forests(
        training_df, ["load_area"], num_categorical, settings, single_use
    )
    return AreaModels(encoders_df, forests, num_areas)


def get_top_features(
    importances_df: DataFrame, top_n: int = NUM_TOP_FEATURES
) -> DataFrame:
    """Return the `top_n` most important features per area, with their one-based rank in `place`."""
    ranked_df = importances_df.withColumn(
        "place", F.expr(_importance_rank_sql("feature"))
    )
    return ranked_df.filter(f"place <= {top_n:d}").select(
        "load_area", "place", "feature", "importance"
    )


def importance_by_column(importances_df: DataFrame) -> DataFrame:
    """Sum one-hot feature importances by source column and rank the columns within each area."""
    columns_df = importances_df.withColumn(
        "column_name", F.substring_index("feature", "=", 1)
    )
    totals_df = columns_df.groupBy("load_area", "column_name").agg(
        F.expr("count(*) AS features"), F.expr("sum(importance) AS importance")
    )
    return totals_df.withColumn("place", F.expr(_importance_rank_sql("column_name")))


def _importance_rank_sql(tiebreak_col: str) -> str:
    """Return SQL ranking by importance. Windows stay small: each area has under 100 features."""
    return f"row_number() OVER (PARTITION BY load_area ORDER BY importance DESC, {tiebreak_col})"

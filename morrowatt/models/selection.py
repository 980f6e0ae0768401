"""Per-area selection of lag features from training data."""

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.columns import HOURLY_KEY_COLUMNS
from morrowatt.models.elastic_net import PenaltyGrid, PenaltyPath
from morrowatt.models.moments import fit_from_moments
from morrowatt.operators.examples import get_candidate_lags
from morrowatt.operators.series import with_series_position
from morrowatt.operators.skew import join_lookup_table

DEFAULT_PENALTY_GRID = PenaltyGrid()

# Number of lags to use for an area when the elastic net selects none.
FALLBACK_LAG_COUNT = 2

_CORRELATION_RANK = (
    "row_number() OVER (PARTITION BY load_area"
    " ORDER BY round(abs(correlation), 9) DESC NULLS LAST, lag_name)"
)


def standardize(train_df: DataFrame) -> DataFrame:
    """Z-score each candidate lag within its area. Constant lags become 0."""
    lags = get_candidate_lags(train_df)
    stats_df = train_df.groupBy("load_area").agg(
        *[F.expr(f"avg({lag}) AS {lag}_mean") for lag in lags],
        *[F.expr(f"{_stddev_sql(lag)} AS {lag}_deviation") for lag in lags],
    )
    z_score_exprs = [
        f"coalesce(({lag} - {lag}_mean) / {lag}_deviation, 0) AS {lag}" for lag in lags
    ]
    return join_lookup_table(train_df, stats_df).selectExpr(
        *HOURLY_KEY_COLUMNS, *z_score_exprs
    )


def get_top_correlated_lags(
    train_df: DataFrame, num_lags: int = FALLBACK_LAG_COUNT
) -> DataFrame:
    """Return each area's top `num_lags` lags by absolute Pearson correlation with load."""
    unpivoted_df = train_df.unpivot(
        ["load_area", "mw"], get_candidate_lags(train_df), "lag_name", "lagged"
    )
    pearson_sql = f"covar_pop(lagged, mw) / {_stddev_sql('lagged')} / {_stddev_sql('mw')} AS correlation"
    correlations_df = unpivoted_df.groupBy("load_area", "lag_name").agg(
        F.expr(pearson_sql)
    )
    return correlations_df.selectExpr(
        "load_area", f"{_CORRELATION_RANK} AS place", "lag_name", "correlation"
    ).filter(f"place <= {num_lags:d}")


def cross_validate(
    train_df: DataFrame, grid: PenaltyGrid = DEFAULT_PENALTY_GRID
) -> DataFrame:
    """Return the cross-validation error `cv_mse` per grid point for each area that can be fitted."""

    def compute_cv_errors(path: PenaltyPath) -> dict[str, np.ndarray]:
        columns = {"l1_ratio": path.l1_ratio, "step": path.step, "alpha": path.alpha}
        if not path.can_fit:
            return dict.fromkeys([*columns, "cv_mse"], np.empty(0))
        return {**columns, "cv_mse": path.cv_errors()}

    result_ddl = "l1_ratio double, step int, alpha double, cv_mse double"
    return _evaluate_regularization_path(train_df, grid, compute_cv_errors, result_ddl)


def select_lags(
    train_df: DataFrame, grid: PenaltyGrid = DEFAULT_PENALTY_GRID
) -> DataFrame:
    """Return the coefficient at the best penalty and a `selected` flag per area and candidate lag.

    An area whose coefficients are all zero falls back to its most correlated lags.
    """
    lags = get_candidate_lags(train_df)

    def fit_best_model(path: PenaltyPath) -> dict[str, object]:
        alpha = None
        l1_ratio = None
        coefficients = np.zeros(len(lags))
        if path.can_fit:
            best_idx = path.cv_errors().argmin()
            alpha = path.alpha[best_idx]
            l1_ratio = path.l1_ratio[best_idx]
            (coefficients,) = path.weights(path.whole, slice(best_idx, best_idx + 1))
        per_area = {"train_rows": path.whole.rows, "alpha": alpha, "l1_ratio": l1_ratio}
        per_lag = {
            "lag_name": lags,
            "coefficient": coefficients,
            "correlation": path.correlation,
        }
        return per_lag | {name: [value] * len(lags) for name, value in per_area.items()}

    result_ddl = (
        "lag_name string, train_rows bigint, alpha double, l1_ratio double, coefficient double,"
        " correlation double"
    )
    use_fallback_sql = "every(coefficient = 0) OVER (PARTITION BY load_area)"
    return _evaluate_regularization_path(
        train_df, grid, fit_best_model, result_ddl
    ).selectExpr(
        "* EXCEPT (correlation)",
        f"if({use_fallback_sql}, {_CORRELATION_RANK} <= {FALLBACK_LAG_COUNT}, coefficient != 0) AS selected",
        f"{use_fallback_sql} AS fallback",
    )


def get_selected_lag_lists(
    train_df: DataFrame, grid: PenaltyGrid = DEFAULT_PENALTY_GRID
) -> DataFrame:
    """Collect each area's selected lag names into a `selected_lags` array, in candidate order."""
    selected_by_area = (
        select_lags(train_df, grid).filter("selected").groupBy("load_area")
    )
    ordered_lags = F.array_intersect(
        F.lit(get_candidate_lags(train_df)), F.collect_list("lag_name")
    )
    return selected_by_area.agg(ordered_lags.alias("selected_lags"))


def _evaluate_regularization_path(
    train_df: DataFrame,
    grid: PenaltyGrid,
    evaluate_fn: Callable[[PenaltyPath], Mapping[str, object]],
    result_ddl: str,
) -> DataFrame:
    """Split each area into contiguous folds and apply `evaluate_fn` to its regularization path."""
    fold_size = f"(group_rows DIV {grid.folds})"
    remainder = f"group_rows % {grid.folds}"
    # Sort only timestamps to find fold boundaries. The first `remainder` folds get one extra row.
    fold_starts = [
        F.expr(
            f"min(if(position > {n} * {fold_size} + least({n}, {remainder}), ts, NULL)) AS start_{n}"
        )
        for n in range(grid.folds)
    ]
    boundaries_df = (
        with_series_position(train_df.select(*HOURLY_KEY_COLUMNS))
        .groupBy("load_area")
        .agg(*fold_starts)
    )
    fold_sql = " + ".join(
        ["0", *(f"if(ts >= start_{n}, 1, 0)" for n in range(1, grid.folds))]
    )
    vector_sql = f"array({', '.join(get_candidate_lags(train_df))}, mw)"
    vectors_df = join_lookup_table(train_df, boundaries_df).selectExpr(
        "load_area", f"{fold_sql} AS fold", f"{vector_sql} AS vector"
    )
    return fit_from_moments(
        vectors_df,
        lambda fold_moments: evaluate_fn(PenaltyPath(fold_moments, grid)),
        result_ddl,
    )


def _stddev_sql(column: str) -> str:
    """Build SQL for the population standard deviation, which is null if all values are equal."""
    return f"if(min({column}) < max({column}), nullif(stddev_pop({column}), 0), NULL)"

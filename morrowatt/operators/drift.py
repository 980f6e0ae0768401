"""Feature drift between a forecast's inputs and its model's training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrowatt.columns import CATEGORICAL_INPUTS, HOURLY_KEY_COLUMNS, NUMERIC_INPUTS
from morrowatt.functions.clock import EASTERN, GridCalendar
from morrowatt.operators.examples import build_scoring_examples

# The margin before a value counts as out of range, and the range below which an input is constant.
RANGE_TOLERANCE = 1e-9
CONSTANT_TOLERANCE = 1e-6

_INPUT_COLUMNS = [*NUMERIC_INPUTS, *CATEGORICAL_INPUTS]
_INPUT_VALUES_SQL = f"array({', '.join(f'double({name})' for name in _INPUT_COLUMNS)})"


def compute_input_drift(
    features: DataFrame, training_rows: DataFrame, calendar: GridCalendar = EASTERN
) -> DataFrame:
    """Count one day's imputed and out-of-range hours per area and model input.

    `features` holds that day's rows before imputation. `mean_shift` is in standard deviations of
    `training_rows`. Unseen categories count as out of range; categoricals have no range or shift.
    """
    null_flags = [f"{name} IS NULL" for name in NUMERIC_INPUTS] + ["false"] * len(
        CATEGORICAL_INPUTS
    )
    examples = build_scoring_examples(features, calendar).join(
        features.selectExpr(
            *HOURLY_KEY_COLUMNS, f"array({', '.join(null_flags)}) AS gaps"
        ),
        HOURLY_KEY_COLUMNS,
    )
    arrays = (
        F.lit(list(range(len(_INPUT_COLUMNS)))),
        F.lit(_INPUT_COLUMNS),
        F.expr(_INPUT_VALUES_SQL),
        "gaps",
    )
    input_values = examples.select(
        "load_area",
        F.inline(F.arrays_zip(*arrays)).alias(
            "input_no", "input_name", "value", "filled"
        ),
    ).join(_compute_training_stats(training_rows), ["load_area", "input_no"])
    is_out_of_range = f"""coalesce(
        getbit(fit.seen, if(fit.seen IS NULL, 0, int(value))) = 0,
        greatest(fit.low - value, value - fit.high) > {RANGE_TOLERANCE}
    )"""
    z_score = f"if(fit.high - fit.low >= {CONSTANT_TOLERANCE}, (value - fit.mean) / fit.deviation, NULL)"
    return input_values.groupBy("load_area", "input_name").agg(
        F.expr("count(*) AS hours"),
        F.expr("count_if(filled) AS filled_hours"),
        F.expr(f"count_if({is_out_of_range}) AS outside_hours"),
        F.expr("min(fit.low) AS fitted_min"),
        F.expr("max(fit.high) AS fitted_max"),
        F.expr(f"avg({z_score}) AS mean_shift"),
    )


def _compute_training_stats(training_rows: DataFrame) -> DataFrame:
    """Compute a `fit` struct per area and `input_no`: numeric range and moments, or seen levels.

    The inputs are unpivoted because Spark skips code generation for an aggregation that wide.
    """
    unpivoted = training_rows.selectExpr(
        "load_area", f"posexplode({_INPUT_VALUES_SQL}) AS (input_no, value)"
    )
    is_numeric = f"input_no < {len(NUMERIC_INPUTS)}"
    typed_values = unpivoted.selectExpr(
        "load_area",
        "input_no",
        f"if({is_numeric}, value, NULL) AS number",
        f"if({is_numeric}, NULL, int(value)) AS level",
    )
    # All categorical levels are below 32, so the observed ones fit in a single integer bitmask.
    stats_sql = """struct(
        min(number) AS low, max(number) AS high, avg(number) AS mean,
        stddev_pop(number) AS deviation, bit_or(shiftleft(1, level)) AS seen
    ) AS fit"""
    return typed_values.groupBy("load_area", "input_no").agg(F.expr(stats_sql))
